"""The whole pipeline on the hand-built data set, against hand-worked results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from conftest import write_raw_tables
from basketry.operators import baskets as mining
from basketry.operators import fact as facts
from basketry.operators import filters, metrics
from basketry.plans import analysis, silver
from basketry.plans.silver import build_silver_tables_at, silver_from_root


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_raw_tables(spark, str(tmp_path_factory.mktemp("golden")), golden.TABLES)


@pytest.fixture(scope="module")
def fact(spark, root):
    return facts.fact_from_silver(silver_from_root(spark, root))


def _rules(fact_df, statuses=None, categories=None):
    selected = filters.apply_filters(fact_df, statuses=statuses, categories=categories)
    ranked = mining.ranked_rules(mining.multi_item_baskets(mining.order_baskets(selected)))
    return {(r.antecedent, r.consequent): (r.rank, r.pair_count, round(r.support_pct, 2), round(r.confidence_pct, 2))
            for r in ranked.collect()}


def test_orphan_report(spark, root):
    rows = {r.relationship: r.orphan_keys for r in silver.orphan_report(spark, root).collect()}
    assert rows == {"itens_pedido.id_produto -> produtos": 1, "itens_pedido.id_pedido -> pedidos": 1,
                    "pedidos.id_cliente -> clientes": 1}


def test_registration_dates(spark, root):
    got = {r.customer_id: r.registered_at for r in silver.silver_customers(spark, root).collect()}
    assert got == {1: dt.datetime(2023, 1, 5), 2: dt.datetime(2024, 1, 20), 3: dt.datetime(2024, 2, 3),
                   4: None, 9: dt.datetime(2024, 4, 15)}


def test_placeholder_row(spark, root):
    rows = [r for r in silver.backfill_unknown_customers(spark, root).collect() if r.id_cliente == 9]
    assert [tuple(r) for r in rows] == [(9, "Desconhecido", "DC", "01/01/2030")]


def test_products_repaired(spark, root):
    rows = {r.product_id: (r.product_name, r.category, r.price) for r in silver.silver_products(spark, root).collect()}
    assert rows == {100: ("Café", "Bebidas", Decimal("10.0000")), 101: ("Chá", "Bebidas", Decimal("5.0000")),
                    102: ("Bolo", "Promoção", None)}


def test_completeness(spark, root):
    rows = {r.table_name: (r.rows, r.null_cells, round(r.fill_rate_pct, 2))
            for r in analysis.table_completeness(spark, root).collect()}
    assert rows == {"customers": (5, 1, 95.0), "orders": (6, 3, 90.0), "products": (3, 1, 91.67),
                    "order_items": (14, 1, 98.21)}


def test_build_silver_tables_stores_four_tables(spark, root, scratch):
    sizes = {r.table_name: (r.rows, r.columns) for r in build_silver_tables_at(spark, root, scratch).collect()}
    assert sizes == {"customers": (5, 4), "orders": (6, 5), "products": (3, 4), "order_items": (14, 4)}
    again = {r.table_name: (r.rows, r.columns) for r in build_silver_tables_at(spark, root, scratch).collect()}
    assert again == sizes
    assert silver.orphan_report(spark, root).count() == 3


def test_kpis_both_status_meanings(fact):
    rows = {r.selection: r for r in metrics.kpi_summary(fact).collect()}
    everything, default = rows["all"], rows["default"]
    assert (everything.order_count, everything.line_count, everything.total_revenue) == (6, 13, Decimal("105.0000"))
    assert round(everything.average_ticket, 2) == 17.5 and round(everything.lines_per_basket, 2) == 2.17
    assert (default.order_count, default.line_count, default.total_revenue) == (5, 11, Decimal("90.0000"))
    assert round(default.average_ticket, 2) == 18.0 and round(default.lines_per_basket, 2) == 2.2


def test_kpis_by_filter_functions_agree(fact):
    assert metrics.kpis(filters.filter_by_status(fact, [])).first().line_count == 13
    assert metrics.kpis(filters.filter_by_status(fact)).first().line_count == 11
    assert metrics.kpis(filters.filter_by_status(fact, ["Entregue"])).first().line_count == 9


def test_multi_item_baskets(fact):
    def count(statuses):
        return mining.multi_item_baskets(mining.order_baskets(filters.filter_by_status(fact, statuses))).count()
    assert count([]) == 4 and count(None) == 3


def test_rules_without_status_filter(fact):
    rules = _rules(fact, statuses=[])
    assert rules[("Bolo", "Café")][1:] == (2, 50.0, 100.0)
    assert rules[("Chá", "Café")][1:] == (3, 75.0, 100.0)
    assert rules[("Café", "Chá")][1:] == (3, 75.0, 75.0)
    assert rules[("Café", "Bolo")][1:] == (2, 50.0, 50.0)


def test_rules_default_ranked_with_tie_order(fact):
    rules = _rules(fact)
    assert rules[("Bolo", "Café")] == (1, 2, 66.67, 100.0)
    assert rules[("Chá", "Café")] == (2, 2, 66.67, 100.0)
    assert rules[("Café", "Bolo")] == (3, 2, 66.67, 66.67)
    assert rules[("Café", "Chá")] == (4, 2, 66.67, 66.67)


def test_rules_within_one_category(fact):
    rules = _rules(fact, statuses=[], categories=["Bebidas"])
    assert {k: v[1:] for k, v in rules.items()} == {("Café", "Chá"): (3, 100.0, 100.0),
                                                    ("Chá", "Café"): (3, 100.0, 100.0)}


def test_monthly_trend(fact):
    def trend(statuses):
        out = metrics.monthly_trend(filters.filter_by_status(fact, statuses))
        return {r.month: (r.revenue, r.orders) for r in out.collect()}
    assert trend([]) == {dt.date(2024, 1, 1): (Decimal("55.0000"), 2), dt.date(2024, 2, 1): (Decimal("10.0000"), 1),
                         dt.date(2024, 4, 1): (Decimal("30.0000"), 2)}
    assert trend(None)[dt.date(2024, 4, 1)] == (Decimal("15.0000"), 1)


def test_status_values_are_stripped(fact):
    assert sorted(r.status for r in filters.status_values(fact).collect()) == ["Cancelado", "Entregue"]


def test_top_rules_match_ranked_rules(fact):
    multi = mining.multi_item_baskets(mining.order_baskets(filters.filter_by_status(fact)))
    top = [(r.rank, r.antecedent, r.consequent) for r in mining.top_rules(multi, 3).orderBy("rank").collect()]
    ranked = mining.ranked_rules(multi).where(F.col("rank") <= 3).orderBy("rank")
    assert top == [(r.rank, r.antecedent, r.consequent) for r in ranked.collect()]
