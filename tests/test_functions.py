"""Column expressions: money, dates, text repair, white space, CSV fields."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from basketry.functions.dates import parse_date_text
from basketry.functions.numbers import parse_money
from basketry.functions.text import repair_text, strip_space


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_plain_numbers(spark):
    assert _one(spark, parse_money, ["12.5", " 12.5 ", "1e3", "12.34565", "-3", ".5", " 7\t"]) == [
        Decimal("12.5000"), Decimal("12.5000"), Decimal("1000.0000"), Decimal("12.3457"), Decimal("-3.0000"),
        Decimal("0.5000"), Decimal("7.0000")]


def test_money_rejects_everything_else(spark):
    bad = ["12,5", "R$ 3", "1d", "NaN", "inf", "", "abc", "1.2.3", "99999999999999999999", None]
    assert _one(spark, parse_money, bad) == [None] * len(bad)


def test_dates_in_order_of_formats(spark):
    got = _one(spark, parse_date_text, ["01/05/2023", "5/7/2022", "2024-03-05", "25/12/2024", "17/5/2022",
                                        "2024-03-05 13:45:10"])
    assert got == [dt.datetime(2023, 1, 5), dt.datetime(2022, 5, 7), dt.datetime(2024, 3, 5),
                   dt.datetime(2024, 12, 25), dt.datetime(2022, 5, 17), dt.datetime(2024, 3, 5, 13, 45, 10)]


def test_dates_impossible_or_unknown_are_null(spark):
    bad = ["2/30/2024", "1/5/23", "31/04/2024", "não informado", "2023-13-01", "00/00/0000",
           "2024-01-01 24:00:00", "2024-01-01 10:00:60", " 1/5/2023", None]
    assert _one(spark, parse_date_text, bad) == [None] * len(bad)


def test_dates_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert _one(spark, parse_date_text, ["11/4/2018"]) == [dt.datetime(2018, 11, 4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_repair_is_ordered_and_lossy(spark):
    # Made-up words, mis-encoded on purpose.
    got = _one(spark, repair_text, ["robÃ´", "João", "SÃO", "pÃ£o", "PromoÃ§Ã£o", "CafÃ©", "ChÃ¡", None])
    assert got == ["robô", "João", "SáO", "pá£o", "Promoção", "Café", "Chá", None]


def test_strip_space_is_unicode_aware(spark):
    assert _one(spark, strip_space, ["\t Entregue ", " a b ", "x"]) == ["Entregue", "a b", "x"]


@pytest.mark.parametrize("value", ["2024-02-29", "2/29/2024"])
def test_leap_day(spark, value):
    assert _one(spark, parse_date_text, [value]) == [dt.datetime(2024, 2, 29)]
