"""Suggestions: products that go with a customer's latest order.

A popular product is in many baskets and has a rule for nearly every other
product, so joining the two would multiply them. But of one antecedent's rules,
best first, a customer with n items in the basket can need only the first
``k + n - 1``: at most n - 1 of them lead to items already there. So rules are
packed into numbered blocks, a basket asks for as many blocks as its size calls
for, and the first blocks, which everyone asks for, are stored under several keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUGGESTIONS = 10
RULES_PER_BLOCK = 16
SHARED_BLOCKS = 2
KEYS_PER_BLOCK = 16


def latest_baskets(fact: DataFrame, baskets: DataFrame) -> DataFrame:
    """``(customer_id, items)``: the items of each customer's latest dated order; ties go to the greatest order id."""
    latest = (fact.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
              .groupBy("customer_id").agg(F.max(F.struct("ordered_at", "order_id")).alias("_last")))
    return (latest.select("customer_id", F.col("_last.order_id").alias("order_id"))
            .join(baskets, "order_id").select("customer_id", "items"))


def _key(block: str, spread: Column) -> Column:
    return F.when(F.col(block) < SHARED_BLOCKS, spread)


def _rule_blocks(rules: DataFrame) -> DataFrame:
    """Each antecedent's rules, best first, in blocks; shared blocks are repeated for each key."""
    place = F.row_number().over(Window.partitionBy("antecedent").orderBy("rank"))
    packed = (rules.withColumn("_block", F.floor((place - 1) / RULES_PER_BLOCK).cast("int"))
              .groupBy("antecedent", "_block")
              .agg(F.collect_list(F.struct("rank", "consequent", "confidence_pct")).alias("_rules")))
    keys = F.sequence(F.lit(0), F.lit(KEYS_PER_BLOCK - 1))
    return packed.withColumn("_key", F.explode(F.coalesce(_key("_block", keys), F.array(F.lit(0)))))


def suggest_products(latest: DataFrame, rules: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """``(customer_id, position, suggestion, because_of, confidence_pct)``: up to ``k`` products per customer.

    ``latest`` comes from :func:`latest_baskets`, ``rules`` are ranked rules. A
    suggestion is the consequent of a rule whose antecedent is in the basket,
    and is not in the basket itself. Each product is suggested once, because of
    its best-ranked rule, and the ``k`` best of these are kept.
    """
    blocks = F.sequence(F.lit(0), F.floor((F.size("items") + (k - 2)) / RULES_PER_BLOCK).cast("int"))
    asked = (latest.select("customer_id", F.explode("items").alias("antecedent"), blocks.alias("_blocks"))
             .select("customer_id", "antecedent", F.explode("_blocks").alias("_block"))
             .withColumn("_key", F.coalesce(_key("_block", F.pmod(F.hash("customer_id"), F.lit(KEYS_PER_BLOCK))), F.lit(0))))
    found = (asked.join(_rule_blocks(rules), ["antecedent", "_block", "_key"])
             .select("customer_id", "antecedent", F.inline("_rules"))
             .select("customer_id", F.col("consequent").alias("suggestion"),
                     F.struct("rank", "antecedent", "confidence_pct").alias("_rule")))
    # Items of the basket take part without a rule, and rule themselves out.
    held = latest.select("customer_id", F.explode("items").alias("suggestion"), F.lit(True).alias("_held"))
    best = (found.unionByName(held, allowMissingColumns=True).repartition("customer_id")
            .groupBy("customer_id", "suggestion").agg(F.min("_rule").alias("_rule"), F.max("_held").alias("_held"))
            .where("_held IS NULL"))
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("_rule.rank"))
    return (best.withColumn("position", position).where(F.col("position") <= k)
            .select("customer_id", "position", "suggestion", F.col("_rule.antecedent").alias("because_of"),
                    "_rule.confidence_pct"))
