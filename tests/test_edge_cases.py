"""Edge cases of the audit, the fact, the filters and the rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import write_raw_tables
from basketry.functions.dates import parse_date_text
from basketry.operators import baskets as mining
from basketry.operators import fact as facts
from basketry.operators import filters, integrity, metrics
from basketry.plans import silver
from basketry.sources.tables import SILVER_SCHEMAS, read_raw_tables

AS_OF = dt.date(2030, 1, 1)


def _raw(spark, scratch, **tables):
    base = {"clientes": [(1, "A", "SP", "1/1/2024")], "pedidos": [], "produtos": [], "itens_pedido": []}
    base.update(tables)
    return read_raw_tables(spark, write_raw_tables(spark, scratch, base))


def test_null_customer_orders_get_one_placeholder(spark, scratch):
    raw = _raw(spark, scratch, pedidos=[(10, None, "1/2/2024", "1", "Entregue"), (11, None, "1/3/2024", "1", "Entregue")])
    assert integrity.orphan_count(raw.orders, raw.customers, "id_cliente").first().orphan_keys == 0
    once = integrity.backfill_unknown_customers(raw.customers, raw.orders, AS_OF)
    twice = integrity.backfill_unknown_customers(once, raw.orders, AS_OF)
    assert once.where(F.col("id_cliente").isNull()).count() == 1
    assert twice.count() == once.count() == 2


def test_null_key_placeholder_meets_null_customer_lines(spark, scratch):
    raw = _raw(spark, scratch,
               pedidos=[(10, None, "1/2/2024", "1", "Entregue")],
               produtos=[(100, "Café", "Bebidas", "1")],
               itens_pedido=[(10, 100, 1, "2.50")])
    built = silver.build_silver(raw, AS_OF)
    fact = facts.fact_from_silver(built).collect()
    assert len(fact) == 1 and fact[0].customer_name == "Desconhecido" and fact[0].state == "DC"
    # Customers meet first orders by plain equality, so the NULL-id
    # placeholder keeps its own registration date.
    placeholder = built.customers.where(F.col("customer_id").isNull()).first()
    assert placeholder.registered_at == dt.datetime(2030, 1, 1)


def test_repeated_product_id_doubles_lines(spark, scratch):
    raw = _raw(spark, scratch,
               pedidos=[(10, 1, "1/2/2024", "1", "Entregue")],
               produtos=[(100, "Café", "Bebidas", "1"), (100, "Café", "Bebidas", "2")],
               itens_pedido=[(10, 100, 1, "2.50")])
    assert facts.fact_from_silver(silver.build_silver(raw, AS_OF)).count() == 2


def test_total_fallback_repeats_order_total(spark, scratch):
    raw = _raw(spark, scratch,
               pedidos=[(10, 1, "1/2/2024", "30", "Entregue")],
               itens_pedido=[(10, 100, 1, "1"), (10, 101, 1, "1")])
    built = silver.build_silver(raw, AS_OF)
    fact = facts.order_line_fact(built.items.drop("quantity"), built.orders, built.products, built.customers)
    assert metrics.kpis(fact).first().total_revenue == Decimal("60.0000")


def test_no_measure_columns_give_zero_revenue(spark):
    lines = spark.createDataFrame([(1, 2)], "order_id bigint, product_id bigint")
    assert facts.line_revenue(lines).first().line_revenue == Decimal("0.0000")


def test_shared_column_names_keep_rows_and_columns(spark):
    items = spark.createDataFrame([(1, 5, "line"), (1, 6, "other")], "order_id bigint, product_id bigint, note string")
    orders = spark.createDataFrame([(1, 8, "order", "o")], "order_id bigint, customer_id bigint, Note string, tag string")
    products = spark.createDataFrame([(5, "product", "p")], "product_id bigint, note string, tag string")
    customers = spark.createDataFrame([(8, "customer", "c")], "customer_id bigint, note string, customers_note string")
    fact = facts.order_line_fact(items, orders, products, customers)
    rows = {r.product_id: r.asDict() for r in fact.collect()}
    assert rows[5] == {"order_id": 1, "product_id": 5, "customer_id": 8, "line_revenue": 0, "note": "line", "orders_Note": "order",
                       "tag": "o", "products_note": "product", "products_tag": "p", "customers_customers_note": "customer",
                       "customers_note": "c"}
    assert (rows[6]["note"], rows[6]["products_note"], rows[6]["customers_note"]) == ("other", None, "c")


def test_numeric_category_codes_compare_as_text(spark):
    fact = spark.createDataFrame([(1, 7, None), (2, 8, None)], "order_id bigint, category int, status string")
    assert filters.filter_by_category(fact, ["7"]).count() == 1


def test_status_filter_meanings(spark):
    fact = spark.createDataFrame([(1, " Entregue\t"), (2, None), (3, "entregue")], "order_id bigint, status string")
    assert filters.filter_by_status(fact).count() == 2
    assert filters.filter_by_status(fact, []).count() == 3
    assert filters.filter_by_status(fact, ["Entregue"]).count() == 1


def test_empty_fact_gives_zero_kpis(spark):
    empty = spark.createDataFrame([], "order_id bigint, line_revenue decimal(38,4), status string")
    row = metrics.kpis(empty).first()
    assert (row.order_count, row.line_count, row.total_revenue, row.average_ticket, row.lines_per_basket) == (
        0, 0, Decimal("0.0000"), 0.0, 0.0)


def test_shared_names_merge_into_one_item(spark):
    fact = spark.createDataFrame([(1, "Café"), (1, "Café"), (1, None)], "order_id bigint, product_name string")
    assert mining.order_baskets(fact).first().items == ["Café"]


def test_single_item_baskets_give_no_rules_but_full_schema(spark):
    fact = spark.createDataFrame([(1, "Café"), (2, "Chá")], "order_id bigint, product_name string")
    multi = mining.multi_item_baskets(mining.order_baskets(fact))
    rules = mining.ranked_rules(multi)
    assert rules.count() == 0
    assert rules.columns == ["rank", "antecedent", "consequent", "pair_count", "support_pct", "confidence_pct"]


def test_completeness_leaves_out_empty_tables(spark):
    empty = spark.createDataFrame([], SILVER_SCHEMAS["orders"])
    one = spark.createDataFrame([(1, None, None, None)], SILVER_SCHEMAS["products"])
    rows = metrics.completeness({"orders": empty, "products": one}).collect()
    assert [(r.table_name, r.rows, r.null_cells, r.fill_rate_pct) for r in rows] == [("products", 1, 3, 25.0)]


def test_nan_counts_as_null_in_completeness(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    assert metrics.completeness({"t": df}).first().null_cells == 1


def test_kpi_summary_has_two_rows_without_lines(spark):
    fact = spark.createDataFrame([], "order_id long, status string, line_revenue decimal(38,4)")
    rows = {r.selection: r for r in metrics.kpi_summary(fact).collect()}
    assert set(rows) == {"all", "default"}
    assert all(r.order_count == r.line_count == r.total_revenue == 0 for r in rows.values())


def test_dates_with_a_trailing_line_break_are_null(spark):
    df = spark.createDataFrame([("1/5/2023\n",), ("2023-01-05\n",)], "t string")
    assert [r.d for r in df.select(parse_date_text("t").alias("d")).collect()] == [None, None]
