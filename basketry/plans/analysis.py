"""Analysis jobs over the order-line fact: filters, KPIs, trends, rules.

Each function of ``(spark, root)`` reads the raw tables under ``root``, cleans
them lazily into silver tables (placeholder date 2030-01-01) and returns the
named result as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as mining
from basketry.operators import fact as facts
from basketry.operators import bundles, filters, metrics, order_reports, sequences, suggestions
from basketry.operators.ranking import stage_table
from basketry.plans.silver import silver_from_root
from basketry.sources.tables import read_raw_tables

JOINED_COLUMNS = ("order_id", "product_id", "quantity", "unit_price", "customer_id",
                  "ordered_at", "order_total", "status")
PRODUCT_COLUMNS = ("product_name", "category", "price")
BACKTEST_CUTOFF = dt.datetime(2024, 7, 1)
CUSTOMER_COLUMNS = ("customer_name", "state", "registered_at")


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return facts.fact_from_silver(silver_from_root(spark, root))


def _default_fact(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_by_status(_fact(spark, root))


def _lines(spark: SparkSession, root: str, *customer_columns: str) -> DataFrame:
    """The fact for jobs that count or collect: equal lines are one row with their number."""
    return facts.counted_fact(silver_from_root(spark, root), customer_columns)


def _default_lines(spark: SparkSession, root: str, *customer_columns: str) -> DataFrame:
    return filters.filter_by_status(_lines(spark, root, *customer_columns))


# Fact stages.

def join_items_orders(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_from_root(spark, root)
    return facts.join_items_orders(silver.items, silver.orders).select(*JOINED_COLUMNS)


def enrich_products(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_from_root(spark, root)
    lines = facts.enrich_products(facts.join_items_orders(silver.items, silver.orders), silver.products)
    return lines.select(*JOINED_COLUMNS, *PRODUCT_COLUMNS)


def _widened(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_from_root(spark, root)
    lines = facts.widened_lines(silver.items, silver.orders, silver.products, silver.customers)
    return lines.select(*JOINED_COLUMNS, *PRODUCT_COLUMNS, *CUSTOMER_COLUMNS)


def enrich_customers(spark: SparkSession, root: str) -> DataFrame:
    return _widened(spark, root)


def zero_fill_measures(spark: SparkSession, root: str) -> DataFrame:
    return facts.zero_fill_measures(_widened(spark, root))


def line_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root).select("order_id", "product_id", "quantity", "unit_price", "line_revenue")


def order_line_fact(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root).select(*facts.FACT_COLUMNS)


def order_month(spark: SparkSession, root: str) -> DataFrame:
    fact = _lines(spark, root)
    return (fact.where(F.col("ordered_at").isNotNull())
            .select("order_id", metrics.order_month().alias("order_month")).distinct())


# Filters and facets.

def status_values(spark: SparkSession, root: str) -> DataFrame:
    return filters.status_values(_lines(spark, root))


def filter_by_status(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_by_status(_fact(spark, root))


def filter_by_state(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_by_state(_default_fact(spark, root), ["SP", "RJ"])


def filter_by_category(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_by_category(_default_fact(spark, root), ["Bebidas"])


def apply_filters(spark: SparkSession, root: str) -> DataFrame:
    return filters.apply_filters(_fact(spark, root), statuses=["Entregue", "Cancelado"],
                                 states=["SP"], categories=["Bebidas", "Padaria"])


def cascading_facets(spark: SparkSession, root: str) -> DataFrame:
    return filters.cascading_facets(_lines(spark, root, "state"), statuses=None, states=["SP"])


# KPIs.

def _default_kpis(spark: SparkSession, root: str) -> DataFrame:
    return metrics.kpis(_default_lines(spark, root))


def kpi_order_count(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_from_root(spark, root)
    # Products and customers neither add nor remove orders, so they are not read.
    fact = filters.filter_by_status(facts.order_line_fact(silver.items, silver.orders))
    return metrics.kpis(fact).select("order_count")


def kpi_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _default_kpis(spark, root).select("total_revenue")


def kpi_line_count(spark: SparkSession, root: str) -> DataFrame:
    return _default_kpis(spark, root).select("line_count")


def kpi_average_ticket(spark: SparkSession, root: str) -> DataFrame:
    return _default_kpis(spark, root).select("average_ticket")


def kpi_lines_per_basket(spark: SparkSession, root: str) -> DataFrame:
    return _default_kpis(spark, root).select("lines_per_basket")


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.kpi_summary(_lines(spark, root))


def kpis_by_state(spark: SparkSession, root: str) -> DataFrame:
    return metrics.kpis(_default_lines(spark, root, "state"), ["state"])


def kpis_by_category(spark: SparkSession, root: str) -> DataFrame:
    return metrics.kpis(_default_lines(spark, root), ["category"])


def kpis_by_state_and_month(spark: SparkSession, root: str) -> DataFrame:
    dated = _default_lines(spark, root, "state").where(F.col("ordered_at").isNotNull())
    return metrics.kpis(dated.withColumn("month", metrics.order_month()), ["state", "month"])


# Trends and completeness.

def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_trend(_default_lines(spark, root)).orderBy("month")


def monthly_trend_all_statuses(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_trend(filters.filter_by_status(_lines(spark, root), [])).orderBy("month")


def monthly_trend_by_status(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_trend_by_status(_lines(spark, root))


def approx_monthly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_monthly_orders(_default_lines(spark, root))


def table_completeness(spark: SparkSession, root: str) -> DataFrame:
    return metrics.completeness(silver_from_root(spark, root).as_dict())


def raw_table_completeness(spark: SparkSession, root: str) -> DataFrame:
    return metrics.completeness(read_raw_tables(spark, root).as_dict())


# Baskets and rules.

def _multi(fact: DataFrame, item_col: str = "product_name", group_cols=()) -> DataFrame:
    return mining.multi_item_baskets(mining.order_baskets(fact, item_col, group_cols))


def order_baskets(spark: SparkSession, root: str) -> DataFrame:
    return mining.order_baskets(_default_lines(spark, root))


def multi_item_baskets(spark: SparkSession, root: str) -> DataFrame:
    return _multi(_default_lines(spark, root))


def item_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return mining.item_frequencies(_multi(_default_lines(spark, root)))


def pair_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return mining.pair_frequencies(_multi(_default_lines(spark, root)))


def frequent_pairs(spark: SparkSession, root: str) -> DataFrame:
    return mining.frequent_pairs(mining.pair_frequencies(_multi(_default_lines(spark, root))))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return mining.association_rules(_multi(_default_lines(spark, root)))


def ranked_rules(spark: SparkSession, root: str) -> DataFrame:
    return mining.ranked_rules(_multi(_default_lines(spark, root)))


def cross_sell_matrix(spark: SparkSession, root: str) -> DataFrame:
    top = mining.top_rules(_multi(_default_lines(spark, root)), 30)
    return top.select("rank", "antecedent", "consequent", "pair_count", "confidence_pct")


def top_rules(spark: SparkSession, root: str) -> DataFrame:
    top = mining.top_rules(_multi(_default_lines(spark, root)), 10)
    return top.select("rank", "antecedent", "consequent", "confidence_pct")


def rules_by_product_id(spark: SparkSession, root: str) -> DataFrame:
    ranked = mining.ranked_rules(_multi(_default_lines(spark, root), item_col="product_id"))
    return ranked.select("rank", F.col("antecedent").alias("antecedent_id"),
                         F.col("consequent").alias("consequent_id"),
                         "pair_count", "support_pct", "confidence_pct")


def rules_all_statuses(spark: SparkSession, root: str) -> DataFrame:
    return mining.ranked_rules(_multi(filters.filter_by_status(_lines(spark, root), [])))


def rules_for_category(spark: SparkSession, root: str) -> DataFrame:
    fact = filters.filter_by_category(_default_lines(spark, root), ["Bebidas"])
    return mining.ranked_rules(_multi(fact))


def rules_by_state(spark: SparkSession, root: str) -> DataFrame:
    fact = _default_lines(spark, root, "state").where(F.col("state").isNotNull())
    return mining.ranked_rules(_multi(fact, group_cols=["state"]), group_cols=["state"])


def rule_lift(spark: SparkSession, root: str) -> DataFrame:
    return mining.rules_by_lift(_multi(_default_lines(spark, root)))


def bundle_rules(spark: SparkSession, root: str) -> DataFrame:
    return bundles.bundle_rules(_multi(_default_lines(spark, root)))


def customer_suggestions(spark: SparkSession, root: str) -> DataFrame:
    lines = stage_table(_default_lines(spark, root).select("order_id", "customer_id", "ordered_at", "product_name"), "lines")
    orders = mining.order_baskets(lines)
    rules = mining.ranked_rules(mining.multi_item_baskets(orders))
    return suggestions.suggest_products(suggestions.latest_baskets(lines, orders), rules)


def next_order_rules(spark: SparkSession, root: str) -> DataFrame:
    return sequences.next_order_rules(_default_lines(spark, root))


def rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    return sequences.backtest_rules(_default_lines(spark, root), BACKTEST_CUTOFF)


# Orders and customers.

def order_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    return order_reports.order_value_distribution(silver_from_root(spark, root).orders)


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_from_root(spark, root)
    return order_reports.order_total_reconciliation(silver.orders, silver.items)


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_from_root(spark, root)
    return order_reports.repeat_customer_rate(silver.customers, silver.orders)
