"""Bundles, suggestions and order reports against brute force, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import Decimal

from basketry.operators import baskets as mining
from basketry.operators import bundles, order_reports, suggestions

ITEMS = [f"p{i:03d}" for i in range(300)]


def _baskets(spark, baskets):
    return spark.createDataFrame(list(enumerate(baskets)), "order_id bigint, items array<string>")


def _random_baskets():
    rng = random.Random(3)
    weights = [1 / (k + 1) for k in range(len(ITEMS))]
    drawn = [sorted(set(rng.choices(ITEMS, weights, k=rng.randint(1, 9)))) for _ in range(300)]
    # One order of several hundred items, twice.
    return [b for b in drawn if len(b) > 1] + [ITEMS[:120]] * 2


def test_bundles_equal_brute_force_with_very_large_baskets(spark):
    drawn = _random_baskets()
    pairs, trios = (Counter(t for b in drawn for t in itertools.combinations(b, n)) for n in (2, 3))
    expected = {}
    for trio, n in trios.items():
        if n >= 2 and n * 50 >= len(drawn):
            for consequent in trio:
                a, b = (x for x in trio if x != consequent)
                expected[a, b, consequent] = (n, n / len(drawn) * 100, n / pairs[a, b] * 100)
    got = bundles.bundle_rules(_baskets(spark, drawn), baskets_per_bundle=50, block_size=32).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected) > 0


def test_no_frequent_trio_gives_no_rows(spark):
    assert bundles.bundle_rules(_baskets(spark, [["a", "b", "c"], ["a", "b"]])).collect() == []
    assert bundles.bundle_rules(_baskets(spark, [])).collect() == []


def test_suggestions_equal_brute_force(spark):
    drawn = _random_baskets()
    rules = mining.ranked_rules(_baskets(spark, drawn)).cache()
    best_first = sorted(rules.collect(), key=lambda r: r["rank"])
    # Customers with one item, with a popular one, with several hundred, with none that has a rule.
    held = {k: b for k, b in enumerate([["p000"], ["p001", "p000"], ITEMS[:118], ITEMS[5:90:7], ["unknown"], [], *drawn[:40]])}
    latest = spark.createDataFrame(list(held.items()), "customer_id bigint, items array<string>")
    expected = []
    for customer, items in held.items():
        seen: dict[str, tuple] = {}
        for r in best_first:
            if r.antecedent in items and r.consequent not in items and r.consequent not in seen and len(seen) < 10:
                seen[r.consequent] = (customer, len(seen) + 1, r.consequent, r.antecedent, r.confidence_pct)
        expected += seen.values()
    got = suggestions.suggest_products(latest, rules)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_latest_basket_takes_the_greatest_order_of_the_last_day(spark):
    day = dt.datetime(2024, 5, 1)
    fact = spark.createDataFrame(
        [(1, 7, day, "a"), (3, 7, day, "b"), (2, 7, day, "c"), (9, 7, None, "d"), (4, None, day, "e")],
        "order_id long, customer_id long, ordered_at timestamp_ntz, product_name string")
    got = suggestions.latest_baskets(fact, mining.order_baskets(fact)).collect()
    assert [tuple(r) for r in got] == [(7, ["b"])]


def test_percentiles_stay_within_one_percent_of_the_ranks(spark):
    rng = random.Random(9)
    rows = [(k, dt.datetime(2024, 1 + (k % 50 == 0), 1 + k % 28), Decimal(rng.randrange(10**6)) / 100, " Entregue\t")
            for k in range(20_000)]
    rows += rows[:500] + [(None, rows[0][1], Decimal(1), "x"), (1, None, Decimal(1), "x"), (2, rows[0][1], None, "x")]
    orders = spark.createDataFrame(rows, "order_id long, ordered_at timestamp_ntz, order_total decimal(18,4), status string")
    got = {r.month: r for r in order_reports.order_value_distribution(orders.repartition(9)).collect()}
    assert set(got) == {dt.date(2024, 1, 1), dt.date(2024, 2, 1)}
    for month, row in got.items():
        totals = sorted(total for _, total in {(k, t) for k, d, t, _ in rows if None not in (k, d, t) and d.month == month.month})
        assert (row.status, row.order_values) == ("Entregue", len(totals))
        slack = max(1, len(totals) // 100)
        for p in order_reports.PERCENTILES:
            place = math.ceil(len(totals) * p / 100)
            low, high = max(1, place - slack), min(len(totals), place + slack)
            assert totals[low - 1] <= row[f"p{p}"] <= totals[high - 1]


def test_reconciliation_of_repeated_unpriced_and_lineless_orders(spark):
    orders = spark.createDataFrame([(1, Decimal(30)), (1, Decimal(30)), (1, Decimal(25)), (2, None), (3, Decimal(5)), (None, Decimal(9))],
                                   "order_id long, order_total decimal(18,4)")
    items = spark.createDataFrame([(1, 2, Decimal(10)), (1, 2, Decimal(10)), (1, None, Decimal(3)), (2, 1, None), (9, 1, Decimal(1))],
                                  "order_id long, quantity long, unit_price decimal(18,4)")
    got = {tuple(r) for r in order_reports.order_total_reconciliation(orders, items).collect()}
    assert got == {(1, Decimal(30), 3, 1, Decimal(40), Decimal(-10)), (1, Decimal(25), 3, 1, Decimal(40), Decimal(-15)),
                   (2, None, 1, 1, Decimal(0), None), (3, Decimal(5), 0, 0, Decimal(0), Decimal(5))}


def test_repeat_rate_counts_customers_without_orders_once(spark):
    def day(year, month):
        return dt.datetime(year, month, 3)

    customers = spark.createDataFrame([(1, day(2023, 1)), (1, day(2023, 4)), (2, day(2023, 1)), (3, None), (4, day(2023, 1))],
                                      "customer_id long, registered_at timestamp_ntz")
    orders = spark.createDataFrame([(1, day(2023, 1)), (1, day(2024, 1)), (2, day(2023, 5)), (2, day(2023, 5)), (2, None)],
                                   "customer_id long, ordered_at timestamp_ntz")
    got = [tuple(r) for r in order_reports.repeat_customer_rate(customers, orders).collect()]
    assert got == [(dt.date(2023, 1, 1), 3, 1, 1 / 3 * 100)]
