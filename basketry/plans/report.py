"""The order-analysis report: KPIs, rules, cross-sell cells, trend and completeness.

The filtered fact is written once and every output reads that table, so the
joins run a single time however many outputs the report delivers, and a lost
executor costs a re-read instead of a re-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import scratch_dir
from basketry.operators import baskets as mining
from basketry.operators import fact as facts
from basketry.operators import filters, metrics
from basketry.plans.silver import build_silver_tables_at
from basketry.sources.tables import load_silver_tables, read_stored, write_table

REPORT_OUTPUTS = ("ranked_rules", "cross_sell_matrix", "top_rules", "monthly_revenue_trend", "table_completeness")


def basket_insights(spark: SparkSession, silver_root: str, out_root: str,
                    statuses: Sequence[str] | None = None, states: Sequence[str] | None = None,
                    categories: Sequence[str] | None = None,
                    min_support: int = mining.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Run the analysis on the silver tables under ``silver_root``.

    A missing silver table is read as empty. Writes the outputs named in
    :data:`REPORT_OUTPUTS` under ``out_root`` and returns the one-row KPIs of
    the filtered fact: ``order_count, line_count, total_revenue,
    average_ticket, lines_per_basket``.
    """
    root = out_root.rstrip("/")
    silver = load_silver_tables(spark, silver_root)
    fact = filters.apply_filters(facts.counted_fact(silver, ["state"]), statuses, states, categories)
    write_table(fact, f"{root}/_filtered_fact")
    stored = read_stored(spark, f"{root}/_filtered_fact")

    multi = mining.multi_item_baskets(mining.order_baskets(stored))
    write_table(mining.ranked_rules(multi, min_support), f"{root}/ranked_rules")
    ranked = read_stored(spark, f"{root}/ranked_rules")
    write_table(ranked.where(F.col("rank") <= 30)
                .select("rank", "antecedent", "consequent", "pair_count", "confidence_pct"),
                f"{root}/cross_sell_matrix")
    write_table(ranked.where(F.col("rank") <= 10)
                .select("rank", "antecedent", "consequent", "confidence_pct"), f"{root}/top_rules")
    write_table(metrics.monthly_trend(stored), f"{root}/monthly_revenue_trend")
    write_table(metrics.completeness(silver.as_dict()), f"{root}/table_completeness")
    write_table(metrics.kpis(stored), f"{root}/kpis")
    return read_stored(spark, f"{root}/kpis")


def basket_insights_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw tables under ``root`` into silver, then run the default report."""
    work = scratch_dir(spark, "report")
    build_silver_tables_at(spark, root, f"{work}/silver").collect()
    return basket_insights(spark, f"{work}/silver", f"{work}/report")
