"""The order-line fact: lines joined to orders, products and customers.

Join order is chosen for scale. Orders meet their customers first; Spark splits the
hot keys of this join, a few very active customers. Lines meet orders on ``order_id``
while they are narrow, and their products after that: the catalogue is broadcast
while its size allows it, so product texts are not shuffled with every line, and the
basket and distinct-order aggregates downstream reuse the partitioning by order.

Nothing is de-duplicated: a key repeated k times in a dimension yields k fact
lines, exactly as the joins define. Orders without a customer meet every customer
without an id, and both grow with the data, so these lines are multiplied last,
after all shuffles. Jobs that only count or collect need not multiply them at all:
see :func:`count_customers`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import SilverTables

REVENUE_TYPE = "decimal(38,4)"
# How many equal lines a fact line stands for, in facts made with count_customers.
COPIES = "line_copies"
MEASURES = ("quantity", "unit_price", "order_total", "line_revenue")

FACT_COLUMNS = (
    "order_id", "product_id", "quantity", "unit_price", "customer_id", "ordered_at",
    "order_total", "status", "product_name", "category", "price", "customer_name",
    "state", "registered_at", "line_revenue",
)


def without_clashes(right: DataFrame, table: str, taken: Iterable[str], keys: Iterable[str] = ()) -> DataFrame:
    """Put ``table`` in front of those columns of ``right`` whose names are ``taken``, except join ``keys``.

    Names compare without case, as Spark resolves them.
    """
    used, kept = {c.lower() for c in taken}, {c.lower() for c in keys}
    own, renames = {c.lower() for c in right.columns}, {}
    for column in right.columns:
        if column.lower() in used - kept:
            name = f"{table}_{column}"
            while name.lower() in used | own:
                name = f"{table}_{name}"
            renames[column] = name
            own.add(name.lower())
    return right.withColumnsRenamed(renames)


def join_items_orders(items: DataFrame, orders: DataFrame, few_orders: bool = False) -> DataFrame:
    """Inner equi-join of lines and orders on ``order_id``; NULL never matches.

    These are the two largest tables, so the join is planned as a sort-merge
    join: compressed Parquet can make the lines look small enough to
    broadcast, and building a hash table of every line in one place is slower
    than shuffling both sides, which the basket aggregate on ``order_id``
    then reuses. Adaptive execution still splits skewed partitions. A column that
    both have besides the key stays the line's; the order's is renamed. With
    ``few_orders`` the lines are not sorted but looked up among the orders.
    """
    orders = without_clashes(orders, "orders", items.columns, ["order_id"])
    if few_orders:
        return items.join(orders.hint("shuffle_hash"), "order_id", "inner")
    return items.hint("merge").join(orders, "order_id", "inner")


def enrich_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join on ``product_id``: lines of unknown products stay, once."""
    products = without_clashes(products, "products", lines.columns, ["product_id"])
    return lines.join(products, "product_id", "left")


def enrich_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join on ``customer_id`` where NULL matches NULL.

    Lines of orders without a customer meet the NULL-id placeholder.
    """
    right = without_clashes(customers.withColumnRenamed("customer_id", "_customer_key"), "customers", lines.columns)
    joined = lines.join(right, lines["customer_id"].eqNullSafe(right["_customer_key"]), "left")
    return joined.drop("_customer_key")


def zero_fill_measures(lines: DataFrame) -> DataFrame:
    """Replace NULL quantity, unit price and order total by 0 (where present)."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(lines.schema[c].dataType))
             for c in ("quantity", "unit_price", "order_total") if c in lines.columns}
    return lines.withColumns(fills) if fills else lines


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add ``line_revenue``, choosing the formula from the columns present.

    An existing ``line_revenue`` column is kept. Otherwise, with quantity and
    unit price: their exact product. Otherwise the order total, repeated on
    every line of the order, which overcounts multi-line orders. Otherwise 0.
    The choice is made per schema, never per row.
    """
    if "line_revenue" in lines.columns:
        return lines.withColumn("line_revenue", F.col("line_revenue").cast(REVENUE_TYPE))
    if "quantity" in lines.columns and "unit_price" in lines.columns:
        value = F.col("quantity") * F.col("unit_price")
    elif "order_total" in lines.columns:
        value = F.col("order_total")
    else:
        value = F.lit(0)
    return lines.withColumn("line_revenue", value.cast(REVENUE_TYPE))


def widened_lines(items: DataFrame, orders: DataFrame, products: DataFrame | None = None,
                  customers: DataFrame | None = None,
                  measure: Callable[[DataFrame], DataFrame] = lambda lines: lines) -> DataFrame:
    """Lines with their orders', products' and customers' columns; dimensions are optional.

    Of tables that share a column name besides their keys, the first of lines,
    orders, products and customers keeps it; the others' get their table's name
    in front, such as ``orders_note``. ``measure`` may change or add :data:`MEASURES`;
    it runs before lines are repeated for each customer without an id.
    """
    taken = [*items.columns, *orders.columns]
    if products is not None:
        products = without_clashes(products, "products", taken, ["product_id"])
        taken += products.columns
    left = ["order_id", *(["product_id", *items.columns, *products.columns] if products is not None else items.columns)]

    def lines_of(some_orders: DataFrame, few_orders: bool = False) -> DataFrame:
        lines = join_items_orders(items, without_clashes(some_orders, "orders", left, ["order_id"]), few_orders)
        lines = enrich_products(lines, products) if products is not None else lines
        return lines.select(*dict.fromkeys([*left, *lines.columns]))

    if customers is None:
        return measure(lines_of(orders))
    customers = without_clashes(customers, "customers", taken, ["customer_id"])
    if COPIES in customers.columns:
        return measure(lines_of(enrich_customers(orders, customers).fillna(1, [COPIES])))
    known = lines_of(enrich_customers(orders.where("customer_id IS NOT NULL"), customers.where("customer_id IS NOT NULL")))
    without_id, unknown = lines_of(orders.where("customer_id IS NULL"), few_orders=True), customers.where("customer_id IS NULL")
    if {c.lower() for c in customers.columns} & set(MEASURES):
        return measure(known.unionByName(_repeat_for_each(without_id, unknown)))
    return measure(known).unionByName(_repeat_for_each(measure(without_id), unknown))


def _repeat_for_each(lines: DataFrame, unknown: DataFrame) -> DataFrame:
    """Pair each of the ``lines`` with each of the ``unknown`` customers, all without a customer id.

    The customers are sent to every task: a result that holds each of them once per
    line is out of reach long before their own number is. The lines are dealt out
    evenly first, as each becomes many rows. These rows follow each other in the
    result, apart from other lines, so that files store their equal values once.
    """
    tasks = 4 * lines.sparkSession.sparkContext.defaultParallelism
    return enrich_customers(lines.repartition(tasks), F.broadcast(unknown))


def count_customers(customers: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """``(customer_id, *columns, line_copies)``: customers that are alike in these columns as one row.

    A fact built with them has one line for ``line_copies`` equal ones, so its size
    does not grow with the repeats of a customer id. Sets of its values are the same;
    counts and sums take each line ``line_copies`` times.
    """
    return customers.groupBy("customer_id", *columns).agg(F.count(F.lit(1)).alias(COPIES))


def order_line_fact(items: DataFrame, orders: DataFrame, products: DataFrame | None = None,
                    customers: DataFrame | None = None) -> DataFrame:
    """Build the fact from silver tables; dimensions are optional.

    Measures are zero-filled and ``line_revenue`` added. Columns follow
    :data:`FACT_COLUMNS`, less any the inputs do not have, and then all others,
    named as in :func:`widened_lines`.
    """
    lines = widened_lines(items, orders, products, customers, lambda found: line_revenue(zero_fill_measures(found)))
    ordered = [c for c in FACT_COLUMNS if c in lines.columns]
    rest = [c for c in lines.columns if c not in FACT_COLUMNS]
    return lines.select(*ordered, *rest)


def fact_from_silver(silver: SilverTables) -> DataFrame:
    """The full fact over a silver table set."""
    return order_line_fact(silver.items, silver.orders, silver.products, silver.customers)


def counted_fact(silver: SilverTables, customer_columns: Sequence[str] = ()) -> DataFrame:
    """The fact with only these customer columns, equal lines counted in ``line_copies`` by :func:`count_customers`."""
    return order_line_fact(silver.items, silver.orders, silver.products, count_customers(silver.customers, customer_columns))
