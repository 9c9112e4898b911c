"""Rules over time: what customers buy in their next order, and whether old rules still hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import baskets as mining
from basketry.operators.ranking import global_rank, stage_table

# Steps with more pairs of products than this are spread over several tasks.
LARGE_STEP = 4096


def next_order_rules(fact: DataFrame, min_steps: int = 2) -> DataFrame:
    """``(antecedent, consequent, step_count, confidence_pct)`` over each order and its customer's next one.

    ``step_count`` counts the steps from an order with the antecedent to one with
    the consequent, which may be the same product; confidence is their share of
    all steps from an order with the antecedent. An order on several dates or of
    several customers counts by its earliest line. Lines without customer or date
    are left out; an order without products still comes between its neighbours.

    Orders are numbered by a distributed sort and joined by number, so a customer
    with very many orders is spread over many tasks. So are the products of two very
    large orders that follow each other.
    """
    lines = fact.where("order_id IS NOT NULL AND customer_id IS NOT NULL AND ordered_at IS NOT NULL")
    orders = (lines.groupBy("order_id")
              .agg(F.collect_set("product_name").alias("items"), F.min(F.struct("ordered_at", "customer_id")).alias("_first"))
              .select("order_id", "items", "_first.*"))
    ranked = global_rank(orders, [F.col("ordered_at"), F.col("order_id")], ["customer_id"], "position")
    following = ranked.select("customer_id", (F.col("position") - 1).alias("position"), F.col("items").alias("next_items"))
    step = ["customer_id", "position"]
    steps = stage_table(ranked.join(following, step).select(*step, "items", "next_items"), "order-steps")
    totals = steps.select(F.explode("items").alias("antecedent")).groupBy("antecedent").agg(F.count(F.lit(1)).alias("_steps"))
    is_large = F.size("items") * F.size("next_items") > LARGE_STEP
    small, large = (steps.where(part).select(*step, F.explode("items").alias("antecedent"), "next_items")
                    for part in (~is_large, is_large))
    bought = small.unionByName(large.repartition(*step, "antecedent"))
    pairs = (bought.select("antecedent", F.explode("next_items").alias("consequent"))
             .groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("step_count"))
             .where(F.col("step_count") >= min_steps))
    return pairs.join(totals, "antecedent").select(
        "antecedent", "consequent", "step_count",
        (F.col("step_count").cast("double") / F.col("_steps") * 100).alias("confidence_pct"))


def backtest_rules(fact: DataFrame, cutoff: dt.datetime, min_support: int = mining.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Rules mined from lines before ``cutoff``, each with its confidence in the baskets from then on.

    Every rule is returned: ``later_baskets`` hold its antecedent, ``later_hits``
    both products, and ``later_confidence_pct`` is NULL without later baskets.
    Lines without a date count in neither part.
    """
    lines = stage_table(fact.select("order_id", "ordered_at", "product_name").where("ordered_at IS NOT NULL"), "dated-lines")
    moment = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    past, later = (mining.multi_item_baskets(mining.order_baskets(lines.where(part)))
                   for part in (F.col("ordered_at") < moment, F.col("ordered_at") >= moment))
    later = stage_table(later, "later-baskets")
    rules = mining.association_rules(past, min_support).select(
        "antecedent", "consequent", F.col("confidence_pct").alias("past_confidence_pct"),
        F.least("antecedent", "consequent").alias("item_a"), F.greatest("antecedent", "consequent").alias("item_b"))
    counts = mining.item_frequencies(later).select(F.col("item").alias("antecedent"), F.col("basket_count").alias("_baskets"))
    tested = (rules.join(counts, "antecedent", "left").join(mining.pair_frequencies(later), ["item_a", "item_b"], "left")
              .withColumns({"later_baskets": F.coalesce("_baskets", F.lit(0)), "later_hits": F.coalesce("pair_count", F.lit(0))}))
    share = F.when(F.col("later_baskets") > 0, F.col("later_hits").cast("double") / F.col("later_baskets") * 100)
    return tested.select("antecedent", "consequent", "past_confidence_pct", "later_baskets", "later_hits",
                         share.alias("later_confidence_pct"))
