"""Orders and customers without an id: every pair is a fact line, but jobs that count don't build them all."""

from __future__ import annotations

from collections import Counter

from basketry.operators import fact as facts
from basketry.operators import metrics
from basketry.plans import analysis
from basketry.plans.silver import silver_from_root
from conftest import write_raw_tables


def test_lines_without_customer_id_are_counted_not_multiplied(spark, scratch):
    root = write_raw_tables(spark, scratch, {
        "clientes": [(None, "A", "SP", None)] * 20 + [(None, "B", "RJ", None)] * 10 + [(1, "C", "SP", None)] * 2,
        "pedidos": [(n, None, "1/2/2024", "5", "ok") for n in range(10)] + [(10, 1, "1/2/2024", "5", "ok")],
        "produtos": [(1, "x", "c", "1"), (2, "y", "c", "1")],
        "itens_pedido": [(n, p, 1, "2.5") for n in range(11) for p in (1, 2)]})
    silver = silver_from_root(spark, root)
    full = facts.fact_from_silver(silver)
    names = Counter((r.customer_id, r.customer_name, r.state) for r in full.collect())
    assert names == {(None, "A", "SP"): 400, (None, "B", "RJ"): 200, (1, "C", "SP"): 4}
    counted, by_state = facts.counted_fact(silver), facts.counted_fact(silver, ["state"])
    assert (counted.count(), by_state.count()) == (22, 42)
    assert metrics.kpis(counted).collect() == metrics.kpis(full).collect()
    assert sorted(metrics.kpis(by_state, ["state"]).collect()) == sorted(metrics.kpis(full, ["state"]).collect())
    assert sorted(metrics.monthly_trend(counted).collect()) == sorted(metrics.monthly_trend(full).collect())
    assert {tuple(r["items"]) for r in analysis.order_baskets(spark, root).collect()} == {("x", "y")}


def test_lines_repeated_for_customers_are_stored_apart_from_others(spark, scratch):
    root = write_raw_tables(spark, f"{scratch}/raw", {
        "clientes": [(None, f"N{n}", "SP", None) for n in range(30)] + [(1, "C", "SP", None)],
        "pedidos": [(n, n % 2 or None, "1/2/2024", "5", "ok") for n in range(40)],
        "produtos": [(1, "x", "c", "1")],
        "itens_pedido": [(n, 1, 2, "2.5") for n in range(40)]})
    analysis.order_line_fact(spark, root).write.parquet(f"{scratch}/fact")
    stored = spark.read.parquet(f"{scratch}/fact").selectExpr("_metadata.file_name AS file", "customer_id IS NULL AS repeated", "line_revenue")
    assert Counter((r.repeated, r.line_revenue) for r in stored.collect()) == {(True, 5): 600, (False, 5): 20}
    kinds = stored.groupBy("file").agg({"repeated": "min"}).join(stored.groupBy("file").agg({"repeated": "max"}), "file")
    assert kinds.where("`min(repeated)` <> `max(repeated)`").count() == 0
