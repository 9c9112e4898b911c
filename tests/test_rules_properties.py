"""Laws of the rules, an exact brute force, and an independent miner."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from basketry.operators import baskets as mining
from basketry.operators import filters
from basketry.plans.analysis import _fact


@pytest.fixture(scope="module")
def multi(spark, data_dir):
    fact = filters.filter_by_status(_fact(spark, f"{data_dir}/sf0.01"))
    return mining.multi_item_baskets(mining.order_baskets(fact)).cache()


def test_rule_laws(multi):
    rules = mining.association_rules(multi).cache()
    assert rules.where(F.col("support_pct") > F.col("confidence_pct") + 1e-9).count() == 0
    assert rules.where(F.col("confidence_pct") > 100 + 1e-9).count() == 0
    mirrored = rules.alias("r").join(
        rules.alias("m"),
        (F.col("r.antecedent") == F.col("m.consequent")) & (F.col("r.consequent") == F.col("m.antecedent")))
    assert mirrored.where((F.col("r.pair_count") != F.col("m.pair_count")) |
                          (F.col("r.support_pct") != F.col("m.support_pct"))).count() == 0
    assert mirrored.count() == rules.count()


def test_pair_count_never_exceeds_item_counts(multi):
    pairs = mining.pair_frequencies(multi)
    counts = mining.item_frequencies(multi)
    joined = (pairs.join(counts.withColumnsRenamed({"item": "item_a", "basket_count": "fa"}), "item_a")
              .join(counts.withColumnsRenamed({"item": "item_b", "basket_count": "fb"}), "item_b"))
    assert joined.where((F.col("pair_count") > F.col("fa")) | (F.col("pair_count") > F.col("fb"))).count() == 0


def test_ranks_are_unique_and_consecutive(multi):
    ranks = [r["rank"] for r in mining.ranked_rules(multi).select("rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_block_path_equals_brute_force(spark):
    rng = random.Random(7)
    items = [f"p{i:02d}" for i in range(40)]
    # Random baskets, some far larger than the block size, one repeated.
    baskets = [sorted(rng.sample(items, rng.randint(2, 30))) for _ in range(60)]
    baskets.append(baskets[0])
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "order_id bigint, items array<string>")
    got = {(r.item_a, r.item_b): r.pair_count for r in mining.pair_frequencies(df, block_size=4).collect()}
    expected = Counter(p for b in baskets for p in itertools.combinations(b, 2))
    assert got == dict(expected)
    in_place = {(r.item_a, r.item_b): r.pair_count for r in mining.pair_frequencies(df, block_size=1000).collect()}
    assert in_place == got


def test_rules_agree_with_fpgrowth(spark, data_dir):
    fact = filters.filter_by_status(_fact(spark, f"{data_dir}/sf0.001"))
    multi = mining.multi_item_baskets(mining.order_baskets(fact)).cache()
    n = multi.count()
    model = FPGrowth(itemsCol="items", minSupport=2 / n - 1e-12, minConfidence=0.0).fit(multi)
    theirs = {(r.antecedent[0], r.consequent[0]): round(r.confidence * 100, 9)
              for r in model.associationRules.where(F.size("antecedent") == 1).collect()}
    ours = {(r.antecedent, r.consequent): round(r.confidence_pct, 9)
            for r in mining.association_rules(multi).collect()}
    assert ours == theirs


def test_result_does_not_depend_on_partitioning(multi):
    a = sorted(tuple(r) for r in mining.association_rules(multi).collect())
    b = sorted(tuple(r) for r in mining.association_rules(multi.repartition(3)).collect())
    assert a == b
