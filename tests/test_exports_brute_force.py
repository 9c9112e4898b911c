"""The CSV scan and the ingest report against Python's csv module on the given export files."""

from __future__ import annotations

import csv
import re

import pytest
from basketry.plans import analysis


def _latest(rows):
    best = {}
    for r in rows:
        key = (r.lote, r.arquivo)
        if key not in best or r.recebido_em > best[key].recebido_em:
            best[key] = r
    return best


def _is_int(v):
    try:
        int(v.strip())
        return "_" not in v
    except ValueError:
        return False


def _is_number(v):
    try:
        float(v.strip())
        return "_" not in v and v.strip().lower() not in ("nan", "+nan", "-nan")
    except ValueError:
        return False


def test_approximate_monthly_orders_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.month: r.orders for r in analysis.monthly_revenue_trend(spark, root).collect()}
    approx = {r.month: r.approx_orders for r in analysis.approx_monthly_order_counts(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
