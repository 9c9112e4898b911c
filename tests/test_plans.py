"""Physical plans: no Python in the hot path, no Cartesian product, pruned scans."""

from __future__ import annotations

import pytest

from basketry.plans import analysis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["order_line_fact", "kpi_summary", "association_rules", "monthly_revenue_trend",
                                  "rules_by_state", "top_rules", "cascading_facets"])
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(analysis, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark, data_dir):
    # A left join cannot change which orders exist, so counting distinct
    # orders reads only the lines' order ids and no product column at all.
    plan = _plan(analysis.kpi_order_count(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<id_pedido:bigint>" in plan
    assert "nome_produto" not in plan and "preco_unitario" not in plan
    # Revenue needs quantity and price, but still no product or customer text.
    plan = _plan(analysis.kpi_total_revenue(spark, f"{data_dir}/sf0.001"))
    assert "quantidade" in plan and "preco_unitario" in plan
    assert "nome_produto" not in plan and "nome," not in plan


@pytest.mark.parametrize("name", ["filter_by_status", "zero_fill_measures"])
def test_lines_are_shuffled_without_their_products_text(spark, data_dir, name):
    plan = _plan(getattr(analysis, name)(spark, f"{data_dir}/sf0.001")).splitlines()
    lines = [n for n, line in enumerate(plan) if "Scan parquet" in line and "id_produto" in line and "quantidade" in line]
    assert lines
    for scan in lines:
        shuffle = max(n for n in range(scan) if "Exchange hashpartitioning(order_id" in plan[n])
        assert not any("Join" in line for line in plan[shuffle:scan]), "lines are widened before they are shuffled"
