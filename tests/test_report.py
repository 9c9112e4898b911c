"""The order-analysis report on the hand-worked data set, and on incomplete silver tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import write_raw_tables
from golden import TABLES

from basketry.plans import analysis
from basketry.plans.report import REPORT_OUTPUTS, basket_insights
from basketry.plans.silver import silver_from_root
from basketry.sources.tables import read_stored, write_table


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def store(spark, scratch):
    """Store the silver tables but for those named, and return the folder of each step."""
    root = write_raw_tables(spark, scratch, TABLES)

    def store_without(*missing: str) -> str:
        for name, df in silver_from_root(spark, root).as_dict().items():
            if name not in missing:
                write_table(df, f"{root}/silver/{name}")
        return root

    return store_without


def test_every_output_is_stored(spark, store):
    root = store()
    (kpis,) = basket_insights(spark, f"{root}/silver", f"{root}/out").collect()
    assert kpis.asDict() == {"order_count": 5, "line_count": 11, "total_revenue": Decimal(90), "average_ticket": 18.0,
                             "lines_per_basket": 2.2}
    for name in REPORT_OUTPUTS:
        stored = read_stored(spark, f"{root}/out/{name}")
        assert _rows(stored) == _rows(getattr(analysis, name)(spark, root)) != [], name


def test_without_products_there_are_kpis_but_no_rules(spark, store):
    root = store("products")
    assert basket_insights(spark, f"{root}/silver", f"{root}/out").first().line_count == 11
    assert read_stored(spark, f"{root}/out/top_rules").count() == 0
    assert {r.table_name for r in read_stored(spark, f"{root}/out/table_completeness").collect()} == {
        "customers", "orders", "order_items"}


def test_without_lines_the_report_is_empty(spark, store):
    root = store("order_items")
    kpis = basket_insights(spark, f"{root}/silver", f"{root}/out").first()
    assert (kpis.order_count, kpis.line_count, kpis.total_revenue, kpis.average_ticket) == (0, 0, 0, 0.0)
    assert all(read_stored(spark, f"{root}/out/{name}").count() == 0 for name in REPORT_OUTPUTS[:4])
