"""Reports at the grain of orders and customers: value percentiles, reconciliation, repeat customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.fact import REVENUE_TYPE
from basketry.operators.filters import stripped_status
from basketry.operators.metrics import order_month

PERCENTILES = (10, 25, 50, 75, 90)
# Spark's sketch errs by at most one in so many ranks, a tenth of the 1 % that the report allows.
SKETCH_ACCURACY = 1000


def order_value_distribution(orders: DataFrame) -> DataFrame:
    """Estimated percentiles of the order total per month and stripped status.

    ``month, status, order_values, p10, p25, p50, p75, p90``, from silver orders.
    Each distinct pair of order and total counts once. The ranks of the estimates
    are within 1 % of the number of values. Every task sketches its own orders
    and only the sketches meet, so a month or status with most orders is no
    hot group.
    """
    columns = ["order_id", "ordered_at", "order_total", "status"]
    pairs = (orders.select(*columns).na.drop(subset=columns)
             .select(order_month().alias("month"), stripped_status().alias("status"), "order_id", "order_total")
             .distinct())
    sketched = pairs.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("order_values"),
        F.percentile_approx("order_total", [p / 100 for p in PERCENTILES], SKETCH_ACCURACY).alias("_values"))
    return sketched.select("month", "status", "order_values",
                           *[F.col("_values")[k].alias(f"p{p}") for k, p in enumerate(PERCENTILES)])


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's billed total beside the sum of its lines.

    ``order_id, order_total, line_count, unpriced_lines, lines_total,
    difference``, one row per distinct order and total. Lines are summed per
    order before they meet the orders, so an order with two totals or repeated
    rows does not multiply them. A line without quantity or price is unpriced
    and adds 0; an order without lines has zeros; the difference of a missing
    total is missing.
    """
    amount = (F.col("quantity") * F.col("unit_price")).cast(REVENUE_TYPE)
    lines = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(amount.isNull()).alias("unpriced_lines"),
        F.sum(amount).cast(REVENUE_TYPE).alias("lines_total"))
    billed = orders.where(F.col("order_id").isNotNull()).select("order_id", "order_total").distinct()
    joined = billed.join(lines, "order_id", "left").withColumns({
        "line_count": F.coalesce("line_count", F.lit(0).cast("long")),
        "unpriced_lines": F.coalesce("unpriced_lines", F.lit(0).cast("long")),
        "lines_total": F.coalesce("lines_total", F.lit(0).cast(REVENUE_TYPE)),
    })
    return joined.select("order_id", "order_total", "line_count", "unpriced_lines", "lines_total",
                         (F.col("order_total") - F.col("lines_total")).cast(REVENUE_TYPE).alias("difference"))


def repeat_customer_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per registration month, the share of customers who ordered in two or more calendar months.

    ``cohort_month, customers, repeat_customers, repeat_rate_pct``, from silver
    tables. Customers are distinct ids, by their earliest registration. A
    customer's first and last order month differ exactly when there are two or
    more, so each customer needs two values, not a set of months.
    """
    known = (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min("registered_at").alias("_first")).where(F.col("_first").isNotNull()))
    active = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.min("ordered_at").alias("_from"), F.max("ordered_at").alias("_to"))
              .select("customer_id", (order_month("_from") != order_month("_to")).alias("_repeats")))
    cohorts = (known.join(active, "customer_id", "left").groupBy(order_month("_first").alias("cohort_month"))
               .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_repeats")).alias("repeat_customers")))
    return cohorts.withColumn("repeat_rate_pct", F.col("repeat_customers").cast("double") / F.col("customers") * 100)
