"""Monthly revenue as running totals that a new delivery can take back from.

Only what a run changes is computed. Its files bring order lines and orders, and
take back those of the deliveries they replace. The orders concerned are summed
once with the files that counted before and once with those that count now, and
the difference is added to the totals. Of the files stored earlier only those
are read whose range of order ids meets that of the changed files, so the work
follows the size of a change, not of the history.

Repeated rows count as often as in the order-line fact: a line counts once for
each row of its order, of the order's customer and of its product. Totals are
kept per month and product, so a product catalogue that arrives again changes
the trend without reading any order. A customer whose number of rows changes
does concern all orders of that customer; these are looked up in all files.
Customer and product ids are the only columns read in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning
from basketry.operators.fact import REVENUE_TYPE
from basketry.operators.metrics import order_month
from basketry.sources import export_store
from basketry.sources.tables import RAW_CUSTOMERS, RAW_ITEMS, RAW_ORDERS, RAW_PRODUCTS, write_table

TREND = "monthly_revenue_trend"
TOTALS = "_monthly_totals"
_TOTALS_SCHEMA = f"month date, product_id long, revenue {REVENUE_TYPE}, orders long, run string"
_KEY = ["run", "lote", "file_name", "recebido_em"]


class _Files:
    """The files that count at one moment, and the raw tables they make up."""

    def __init__(self, lines: DataFrame, current: DataFrame):
        self._lines, self.current = lines, current

    def table(self, name: str) -> DataFrame:
        return export_store.raw_table(self._lines, self.current, name)

    def near(self, ranges: list[tuple[int, int]]) -> _Files:
        """Only files with an order id inside one of ``ranges``."""
        at = F.array_position("header", F.lit("id_pedido")).cast("int") - 1
        spans = F.array(*[F.struct(F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"))
                          for low, high in ranges]).cast("array<struct<low:long,high:long>>")
        low, high = F.get("lowest", at), F.get("highest", at)
        files = self.current.where(F.exists(spans, lambda s: (s["low"] <= high) & (s["high"] >= low)))
        runs = [row.run for row in files.select("run").distinct().collect()]
        return _Files(self._lines.where(F.col("run").isin(runs)), files)

    def copies(self, name: str, key: str) -> DataFrame:
        """``(key, copies)``: how many rows each id has."""
        return self.table(name).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))


def _times(copies: str) -> Column:
    """How often a left join repeats a row that meets ``copies`` others."""
    return F.greatest(F.lit(1).cast("long"), F.col(copies))


def _totals(files: _Files, ids: DataFrame, customers: DataFrame) -> DataFrame:
    """``(month, product_id, revenue, orders)`` of the orders in ``ids``.

    Order counts stand in rows of their own, without a product.
    """
    orders = cleaning.silver_orders(files.table(RAW_ORDERS)).where("status IS NOT NULL AND ordered_at IS NOT NULL")
    customers = customers.withColumnRenamed("id_cliente", "_customer")
    known = orders.join(ids, "order_id", "left_semi")
    dated = (known.join(customers, known["customer_id"].eqNullSafe(customers["_customer"]), "left")
             .groupBy("order_id", order_month().alias("month")).agg(F.sum(_times("copies")).alias("_times")))
    amount = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)).cast(REVENUE_TYPE)
    lines = (cleaning.silver_order_items(files.table(RAW_ITEMS)).join(ids, "order_id", "left_semi")
             .groupBy("order_id", "product_id").agg(F.sum(amount).alias("_amount")))
    both = dated.join(lines, "order_id")
    revenue = both.groupBy("month", "product_id").agg(
        F.sum((F.col("_amount") * F.col("_times")).cast(REVENUE_TYPE)).cast(REVENUE_TYPE).alias("revenue"))
    counts = both.groupBy("month").agg(F.count_distinct("order_id").alias("orders"))
    return revenue.withColumn("orders", F.lit(0).cast("long")).unionByName(counts.select(
        "month", F.lit(None).cast("long").alias("product_id"), F.lit(0).cast(REVENUE_TYPE).alias("revenue"), "orders"))


def _changed_customers(changed: _Files, before: _Files, after: _Files) -> DataFrame:
    """Customers whose orders now count more or less often."""
    ids = changed.table(RAW_CUSTOMERS).select("id_cliente").distinct()
    counted = [f.copies(RAW_CUSTOMERS, "id_cliente").withColumnsRenamed({"id_cliente": "_id", "copies": name})
               for f, name in ((before, "_before"), (after, "_after"))]
    for table in counted:
        ids = ids.join(table, ids["id_cliente"].eqNullSafe(table["_id"]), "left").drop("_id")
    return ids.where(_times("_before") != _times("_after")).select("id_cliente")


def update_monthly_revenue(spark: SparkSession, root: str, run: str) -> None:
    """Bring ``<root>/monthly_revenue_trend`` up to date with the files stored as ``run``.

    Takes the totals of the run before and stores its own, so running it again
    gives the same result.
    """
    root = root.rstrip("/")
    lines = export_store.stored_lines(spark, root).where(F.col("run") <= run)
    outcomes = export_store.stored_outcomes(spark, root)
    # Lists of files and ids are small beside the rows they choose, and every plan below reads them.
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist())
        return df

    before = _Files(lines, keep(export_store.latest_files(outcomes.where(F.col("run") < run))))
    after = _Files(lines, keep(export_store.latest_files(outcomes.where(F.col("run") <= run))))
    replaced = before.current.join(after.current, _KEY, "left_anti")
    changed = _Files(lines, keep(replaced.unionByName(after.current.join(before.current, _KEY, "left_anti"))))

    ids = [changed.table(name).select(F.col("id_pedido").alias("order_id")) for name in (RAW_ORDERS, RAW_ITEMS)]
    customers = keep(_changed_customers(changed, before, after))
    old, new = before, after
    if customers.isEmpty():
        at = F.array_position("header", F.lit("id_pedido")).cast("int") - 1
        # As many ranges as the run has files.
        ranges = changed.current.select(F.get("lowest", at).alias("low"), F.get("highest", at).alias("high")).na.drop()
        spans = [tuple(row) for row in ranges.collect()]
        old, new = before.near(spans), after.near(spans)
    else:
        for files in (before, after):
            orders = files.table(RAW_ORDERS)
            match = orders["id_cliente"].eqNullSafe(customers["id_cliente"])
            ids.append(orders.join(customers, match, "left_semi").select(F.col("id_pedido").alias("order_id")))
    concerned = ids[0]
    for more in ids[1:]:
        concerned = concerned.union(more)
    concerned = keep(concerned.distinct())

    gained = _totals(new, concerned, after.copies(RAW_CUSTOMERS, "id_cliente"))
    lost = _totals(old, concerned, before.copies(RAW_CUSTOMERS, "id_cliente")).withColumns(
        {"revenue": -F.col("revenue"), "orders": -F.col("orders")})
    parts = gained.unionByName(lost)
    earlier = outcomes.where(F.col("run") < run).agg(F.max("run")).first()[0]
    if earlier is not None:
        stored = spark.read.schema(_TOTALS_SCHEMA).parquet(f"{root}/{TOTALS}")
        parts = parts.unionByName(stored.where(F.col("run") == earlier).drop("run"))
    totals = parts.groupBy("month", "product_id").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"), F.sum("orders").alias("orders")).where("revenue != 0 OR orders != 0")
    totals.write.mode("overwrite").parquet(f"{root}/{TOTALS}/run={run}")

    current = spark.read.schema(_TOTALS_SCHEMA).parquet(f"{root}/{TOTALS}").where(F.col("run") == run)
    products = after.copies(RAW_PRODUCTS, "id_produto").withColumnRenamed("id_produto", "product_id")
    trend = current.join(products, "product_id", "left").groupBy("month").agg(
        F.sum((F.col("revenue") * _times("copies")).cast(REVENUE_TYPE)).cast(REVENUE_TYPE).alias("revenue"),
        F.sum("orders").alias("orders")).where("orders > 0")
    write_table(trend, f"{root}/{TREND}")
    for df in kept:
        df.unpersist()
