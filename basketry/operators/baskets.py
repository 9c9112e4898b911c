"""Market-basket mining: baskets, item and pair counts, directed rules.

A basket is the set of distinct items (product names by default) of one
order. Only baskets of two or more items count: their number is N, f(a) is
the number of them holding item a and f(a, b) the number holding both.
A rule a -> b has support f(a, b) / N and confidence f(a, b) / f(a), as
unrounded percentages.

Scale notes. Baskets come from one aggregate on ``order_id``, which reuses the
fact's partitioning. Pairs are generated from each sorted basket with two
chained generators (no self-join), so a basket's pairs stream out of the task
that holds it and are pre-aggregated there before the pair shuffle. Only baskets
with more than ``block_size`` items, which would make that task quadratic, are
cut into blocks whose pairs are spread over all tasks. No basket is capped and
no pair is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ranking import exact_ratio_keys, global_rank, stage_table

DEFAULT_MIN_SUPPORT = 2
DEFAULT_BLOCK_SIZE = 64
RULE_COLUMNS = ("antecedent", "consequent", "pair_count", "support_pct", "confidence_pct")


def order_baskets(fact: DataFrame, item_col: str = "product_name", group_cols: Sequence[str] = ()) -> DataFrame:
    """``(*group_cols, order_id, items)``: each order's distinct non-null items, sorted.

    Items compare by code point. Quantity plays no part; an order whose lines
    all lack an item has an empty basket.
    """
    keys = [*group_cols, "order_id"]
    return (fact.where(F.col("order_id").isNotNull())
            .groupBy(*keys)
            .agg(F.array_sort(F.collect_set(item_col)).alias("items")))


def multi_item_baskets(baskets: DataFrame) -> DataFrame:
    """Baskets holding at least two distinct items; the only ones rules count."""
    return baskets.where(F.size("items") >= 2)


def basket_totals(multi: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """N: the number of multi-item baskets (per group)."""
    grouped = multi.groupBy(*group_cols) if group_cols else multi.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias("basket_total"))


def item_frequencies(multi: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(*group_cols, item, basket_count)``: multi-item baskets holding each item."""
    return (multi.select(*group_cols, F.explode("items").alias("item"))
            .groupBy(*group_cols, "item")
            .agg(F.count(F.lit(1)).alias("basket_count")))


def basket_pairs(multi: DataFrame, group_cols: Sequence[str] = (),
                 block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(*group_cols, order_id, item_a, item_b)`` with item_a < item_b, for every pair of every basket.

    A basket of up to ``block_size`` items is paired where it is. A larger one is
    cut into blocks of that size; each pair of blocks is a row of its own, and
    only these rows are shuffled, to spread their work over all tasks.
    """
    keep = [*group_cols, "order_id"]
    size = F.size("items")
    small = (multi.where(size.between(2, block_size))
             .select(*keep, "items", F.posexplode("items").alias("_pos", "item_a"))
             .select(*keep, "item_a", F.explode(F.slice("items", F.col("_pos") + 2, size)).alias("item_b")))
    blocks = F.transform(F.sequence(F.lit(0), F.ceil(size / F.lit(block_size)).cast("int") - 1),
                         lambda i: F.slice("items", i * block_size + 1, block_size))
    first = (multi.where(size > block_size).select(*keep, blocks.alias("_blocks"))
             .select(*keep, "_blocks", F.posexplode("_blocks").alias("_i", "_left")))
    spread = first.select(
        *keep, "_i", "_left",
        F.posexplode(F.slice("_blocks", F.col("_i") + 1, F.size("_blocks"))).alias("_d", "_right")
    ).repartition("order_id", "_i", "_d")
    anchored = spread.select(*keep, "_d", "_right", F.posexplode("_left").alias("_pos", "item_a"))
    later = F.when(F.col("_d") == 0, F.slice("_right", F.col("_pos") + 2, F.size("_right"))).otherwise(F.col("_right"))
    return small.unionByName(anchored.select(*keep, "item_a", F.explode(later).alias("item_b")))


def pair_frequencies(multi: DataFrame, group_cols: Sequence[str] = (),
                     block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(*group_cols, item_a, item_b, pair_count)`` with item_a < item_b.

    Each basket of k items contributes each of its k(k-1)/2 pairs once.
    """
    return (basket_pairs(multi, group_cols, block_size).groupBy(*group_cols, "item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("pair_count")))


def frequent_pairs(pairs: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Pairs found together in at least ``min_support`` baskets (inclusive count)."""
    return pairs.where(F.col("pair_count") >= min_support)


def association_rules(multi: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT,
                      group_cols: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE,
                      keep_ratio_parts: bool = False, stage: bool = True) -> DataFrame:
    """Directed rules a -> b and b -> a for every frequent pair.

    Columns ``*group_cols, antecedent, consequent, pair_count, support_pct,
    confidence_pct``; with ``keep_ratio_parts`` also ``basket_count`` (f of the
    antecedent), which exact ranking needs. N is attached by a scalar subquery
    (overall) or an equi-join on the group (per group), never a cross join.

    The baskets feed four aggregates (N, item counts and the two pair paths),
    and Spark would rebuild them, joins included, once for each. With
    ``stage`` (the default) they are written once to the shared checkpoint
    folder and all four read that table, which also cuts the lineage.
    """
    keep = list(group_cols)
    if stage:
        multi = stage_table(multi, "baskets")
    pairs = frequent_pairs(pair_frequencies(multi, keep, block_size), min_support)
    directed = pairs.select(*keep, F.inline(F.array(
        F.struct(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), "pair_count"),
        F.struct(F.col("item_b").alias("antecedent"), F.col("item_a").alias("consequent"), "pair_count"),
    )))
    counts = item_frequencies(multi, keep).withColumnRenamed("item", "antecedent")
    rules = directed.join(counts, [*keep, "antecedent"], "inner")
    if keep:
        rules = rules.join(basket_totals(multi, keep), keep, "inner")
        total = F.col("basket_total")
    else:
        total = basket_totals(multi).select("basket_total").scalar()
    rules = rules.withColumns({
        "support_pct": F.col("pair_count").cast("double") / total * 100,
        "confidence_pct": F.col("pair_count").cast("double") / F.col("basket_count") * 100,
    })
    extra = ["basket_count"] if keep_ratio_parts else []
    return rules.select(*keep, *RULE_COLUMNS, *extra)


def with_rule_keys(rules: DataFrame) -> DataFrame:
    """Add ``_conf_hi`` and ``_conf_lo``, the exact confidence sort keys.

    Sorts evaluate non-column keys again at every comparison, so the keys are
    computed once per row as columns.
    """
    hi, lo = exact_ratio_keys("pair_count", "basket_count")
    return rules.withColumns({"_conf_hi": hi, "_conf_lo": lo})


def rule_order(antecedent: str = "antecedent", consequent: str = "consequent") -> list[Column]:
    """Confidence descending (as an exact fraction), then antecedent, consequent.

    Needs the columns of :func:`with_rule_keys`.
    """
    return [F.col("_conf_hi").desc(), F.col("_conf_lo").desc(),
            F.col(antecedent).asc(), F.col(consequent).asc()]


def ranked_rules(multi: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT,
                 group_cols: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Rules with ``rank`` (1-based, unique, consecutive; per group if given)."""
    rules = with_rule_keys(association_rules(multi, min_support, group_cols, block_size, keep_ratio_parts=True))
    ranked = global_rank(rules, rule_order(), group_cols)
    return ranked.select(*group_cols, "rank", *RULE_COLUMNS)


def rules_by_lift(multi: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Rules ranked by lift: how much likelier the consequent is beside the antecedent than in any basket.

    ``lift_rank, antecedent, consequent, pair_count, confidence_pct,
    consequent_share_pct, lift``. Lifts are compared as exact fractions, so a
    rule and its mirror tie; ties go by antecedent, then consequent.
    """
    multi = stage_table(multi, "baskets")
    rules = association_rules(multi, min_support, (), block_size, keep_ratio_parts=True, stage=False)
    held = item_frequencies(multi).select(F.col("item").alias("consequent"), F.col("basket_count").alias("_held"))
    total = basket_totals(multi).select("basket_total").scalar()
    both = (rules.join(held, "consequent")
            .withColumn("_both", F.col("basket_count").cast("decimal(19,0)") * F.col("_held").cast("decimal(19,0)"))
            .withColumn("consequent_share_pct", F.col("_held").cast("double") / total * 100))
    hi, lo = exact_ratio_keys("pair_count", "_both")
    keyed = both.withColumns({"lift": F.col("confidence_pct") / F.col("consequent_share_pct"), "_hi": hi, "_lo": lo})
    order = [F.col("_hi").desc(), F.col("_lo").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    return global_rank(keyed, order, rank_col="lift_rank").select(
        "lift_rank", "antecedent", "consequent", "pair_count", "confidence_pct", "consequent_share_pct", "lift")


def top_rules(multi: DataFrame, k: int, min_support: int = DEFAULT_MIN_SUPPORT,
              block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The ``k`` strongest rules with their rank, by a distributed top-k.

    Spark plans ``orderBy(...).limit(k)`` as a take-ordered: each task keeps
    its best ``k`` and only those reach the final merge, so no global sort or
    checkpoint is needed for a report of fixed length.
    """
    rules = with_rule_keys(association_rules(multi, min_support, (), block_size, keep_ratio_parts=True))
    best = rules.orderBy(*rule_order()).limit(k)
    numbered = best.withColumn("rank", F.row_number().over(Window.orderBy(*rule_order())).cast("bigint"))
    return numbered.select("rank", *RULE_COLUMNS)
