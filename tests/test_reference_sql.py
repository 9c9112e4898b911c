"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from comparison import duckdb_rows, first_difference, register_raw_views, spark_rows
from basketry.plans import analysis, silver
from basketry.plans.reference_sql import REFERENCE_SQL

RAW = ["clientes", "pedidos", "produtos", "itens_pedido"]
# A cross-section for the dirty copy of the tables, which is ten times larger.
DIRTY_SUBSET = ["coerce_numeric_columns", "standardize_date_columns", "silver_customers", "order_line_fact",
                "kpi_summary", "kpis_by_state", "monthly_trend_by_status", "cascading_facets", "ranked_rules",
                "rules_by_product_id", "bundle_rules", "customer_suggestions", "rule_lift",
                "next_order_rules", "rule_backtest", "quarantine_bad_rows",
                "order_total_reconciliation", "repeat_customer_rate", "table_completeness", "raw_table_completeness", "orphan_report"]


def _job(name):
    return getattr(silver, name, None) or getattr(analysis, name)


def _check(spark, root, name):
    con = duckdb.connect()
    register_raw_views(con, root, RAW)
    diff = first_difference(spark_rows(_job(name)(spark, root)), duckdb_rows(con, REFERENCE_SQL[name]))
    assert diff is None, f"{name}: {diff}"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small_scale(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", DIRTY_SUBSET)
def test_dirty_tables(spark, data_dir, name):
    _check(spark, f"{data_dir.rstrip('/')}/odd", name)
