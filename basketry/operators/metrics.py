"""Headline KPIs, monthly trends and completeness reports.

All KPIs of one selection come from a single aggregate. Grouped KPIs (by
state, category, status) are ordinary grouped aggregates: Spark combines them
partially before the shuffle, so a state holding a third of the lines costs
one pre-aggregated row per task, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.fact import COPIES, REVENUE_TYPE
from basketry.operators.filters import stripped_status

KPI_COLUMNS = ("order_count", "line_count", "total_revenue", "average_ticket", "lines_per_basket")


def _copies(fact: DataFrame) -> Column:
    """How many lines a row stands for: one, unless the fact counts equal lines."""
    return F.col(COPIES) if COPIES in fact.columns else F.lit(1).cast("bigint")


def _kpi_aggregates(fact: DataFrame) -> list[Column]:
    return [
        F.count_distinct("order_id").alias("order_count"),
        F.coalesce(F.sum(_copies(fact)), F.lit(0)).alias("line_count"),
        F.coalesce(_revenue(fact), F.lit(0)).cast(REVENUE_TYPE).alias("total_revenue"),
    ]


def _revenue(fact: DataFrame) -> Column:
    counted = COPIES in fact.columns
    return F.sum(F.col("line_revenue") * _copies(fact) if counted else F.col("line_revenue"))


def _with_ratios(df: DataFrame) -> DataFrame:
    orders = F.col("order_count")
    return df.withColumns({
        "average_ticket": F.coalesce(F.try_divide(F.col("total_revenue").cast("double"), orders), F.lit(0.0)),
        "lines_per_basket": F.coalesce(F.try_divide(F.col("line_count").cast("double"), orders), F.lit(0.0)),
    })


def kpis(fact: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The five headline KPIs, overall or per ``group_cols``.

    ``order_count`` is the exact number of distinct orders, ``line_count`` the
    number of lines (not units), ``total_revenue`` the exact decimal sum of
    line revenue (0 for no lines); the two ratios are doubles, 0 without orders.
    A NULL group value forms its own group.
    """
    grouped = fact.groupBy(*group_cols) if group_cols else fact.groupBy()
    out = _with_ratios(grouped.agg(*_kpi_aggregates(fact)))
    return out.select(*group_cols, *KPI_COLUMNS)


def kpi_summary(fact: DataFrame) -> DataFrame:
    """KPIs for the default status selection and for no status filter: always two rows.

    Each line is counted under 'all', and also under 'default' when its status
    is non-null, so the fact is scanned once. A selection without lines has zeros.
    """
    selection = F.explode(F.when(F.col("status").isNotNull(), F.array(F.lit("default"), F.lit("all")))
                          .otherwise(F.array(F.lit("all"))))
    tagged = fact.select("order_id", "line_revenue", _copies(fact).alias(COPIES), selection.alias("selection"))
    both = fact.sparkSession.sql("SELECT explode(array('all', 'default')) AS selection")
    return both.join(kpis(tagged, ["selection"]), "selection", "left").na.fill(0)


def order_month(col: str = "ordered_at") -> Column:
    """First day of the timestamp's calendar month, as a date (time-zone free)."""
    return F.trunc(F.col(col).cast("date"), "month")


def monthly_trend(fact: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``month, revenue, orders`` per calendar month with at least one dated line.

    Undated lines are left out, so revenues can sum to less than the KPI total.
    """
    dated = fact.where(F.col("ordered_at").isNotNull()).withColumn("month", order_month())
    return (dated.groupBy(*group_cols, "month")
            .agg(_revenue(fact).cast(REVENUE_TYPE).alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def monthly_trend_by_status(fact: DataFrame) -> DataFrame:
    """The monthly trend per stripped status, over lines with a status."""
    with_status = (fact.where(F.col("status").isNotNull())
                   .withColumn("status", stripped_status()))
    return monthly_trend(with_status, ["status"]).select("status", "month", "revenue", "orders")


def approx_monthly_orders(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``month, approx_orders``: distinct orders per month by HyperLogLog++.

    With ``relative_error`` 0.01 the standard error is 1%, so a 5% bound holds
    with a wide margin; the sketch is a fixed-size aggregate buffer, so the
    cost does not grow with the number of distinct orders. Months are exact.
    """
    dated = fact.where(F.col("ordered_at").isNotNull()).withColumn("month", order_month())
    return (dated.groupBy("month")
            .agg(F.approx_count_distinct("order_id", relative_error).cast("double").alias("approx_orders")))


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rows, null_cells, fill_rate_pct`` for each non-empty table.

    NULL cells are counted over every column (NaN counts as NULL in floating
    columns); fill rate = 100 - null_cells / (rows x columns) x 100. Each table
    is one global aggregate.
    """
    parts = []
    for name, df in tables.items():
        nulls = []
        for field in df.schema.fields:
            missing = F.col(field.name).isNull()
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                missing = missing | F.isnan(field.name)
            nulls.append(F.sum(missing.cast("bigint")))
        null_sum = nulls[0] if len(nulls) == 1 else sum(nulls[1:], nulls[0])
        n_cols = len(df.columns)
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(null_sum, F.lit(0)).cast("bigint").alias("null_cells"))
        parts.append(agg.where(F.col("rows") > 0).select(
            F.lit(name).alias("table_name"), "rows", "null_cells",
            (F.lit(100.0) - F.col("null_cells").cast("double") / (F.col("rows") * n_cols) * 100).alias("fill_rate_pct"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
