"""Bundles: which third item goes with two items already in the basket.

Trios are mined level by level. A trio cannot be bought more often than any of
its pairs, so pairs are counted first and trios are built only from pairs that
are frequent enough. A pair must be in at least one of ``baskets_per_bundle``
baskets, so there are at most ``baskets_per_bundle`` times as many frequent
pairs as an average basket has, however many baskets there are; that table is
broadcast.

Each basket is cut by its items: a row holds one item and the later items that
form a frequent pair with it. So the trios of a basket of several hundred items
are spread over as many rows, and no basket is capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import (
    DEFAULT_BLOCK_SIZE,
    DEFAULT_MIN_SUPPORT,
    basket_pairs,
    basket_totals,
    pair_frequencies,
)
from basketry.operators.ranking import stage_table

BASKETS_PER_BUNDLE = 2000
BUNDLE_COLUMNS = ("antecedent_a", "antecedent_b", "consequent", "trio_count", "support_pct", "confidence_pct")


def trio_frequencies(multi: DataFrame, frequent: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(item_a, item_b, item_c, trio_count)``, in item order, for trios whose three pairs are in ``frequent``."""
    known = F.broadcast(frequent.select("item_a", "item_b"))
    partners = (basket_pairs(multi, (), block_size).join(known, ["item_a", "item_b"], "left_semi")
                .groupBy("order_id", "item_a").agg(F.array_sort(F.collect_set("item_b")).alias("_partners"))
                .where(F.size("_partners") > 1))
    anchored = partners.select("item_a", "_partners", F.posexplode("_partners").alias("_pos", "item_b"))
    trios = anchored.select("item_a", "item_b", F.explode(
        F.slice("_partners", F.col("_pos") + 2, F.size("_partners"))).alias("item_c"))
    closing = F.broadcast(frequent.select(F.col("item_a").alias("item_b"), F.col("item_b").alias("item_c")))
    return (trios.join(closing, ["item_b", "item_c"], "left_semi")
            .groupBy("item_a", "item_b", "item_c").agg(F.count(F.lit(1)).alias("trio_count")))


def bundle_rules(multi: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT,
                 baskets_per_bundle: int = BASKETS_PER_BUNDLE, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Three rows for each frequent trio, one with each of its items as the consequent.

    ``antecedent_a, antecedent_b, consequent, trio_count, support_pct,
    confidence_pct``. A trio counts when at least ``min_support`` baskets and at
    least one in ``baskets_per_bundle`` hold all three items. Confidence is the
    share of baskets with both antecedents that also hold the consequent.
    """
    multi = stage_table(multi, "baskets")
    total = basket_totals(multi).select("basket_total").scalar()

    def enough(count: str):
        return (F.col(count) >= min_support) & (F.col(count) * baskets_per_bundle >= total)

    frequent = stage_table(pair_frequencies(multi, (), block_size).where(enough("pair_count")), "frequent-pairs")
    trios = trio_frequencies(multi, frequent, block_size).where(enough("trio_count"))
    rules = trios.select("trio_count", F.inline(F.array(*[
        F.struct(F.col(a).alias("antecedent_a"), F.col(b).alias("antecedent_b"), F.col(c).alias("consequent"))
        for a, b, c in (("item_a", "item_b", "item_c"), ("item_a", "item_c", "item_b"), ("item_b", "item_c", "item_a"))])))
    pairs = F.broadcast(frequent.withColumnsRenamed({"item_a": "antecedent_a", "item_b": "antecedent_b"}))
    return rules.join(pairs, ["antecedent_a", "antecedent_b"]).withColumns({
        "support_pct": F.col("trio_count").cast("double") / total * 100,
        "confidence_pct": F.col("trio_count").cast("double") / F.col("pair_count") * 100,
    }).select(*BUNDLE_COLUMNS)
