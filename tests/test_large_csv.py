"""Split reading of a CSV file against Python's csv module, on files made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest
from basketry.sources import large_csv

PIECES = ['"', '""', ",", "\n", "x", "NA", " ", "é", '","', '"\n"', 'a"b', "\r\n", "longer text"]



@pytest.fixture
def small_blocks(spark):
    """Cut files into blocks of some 50 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "50")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_fields_and_open_quotes_equal_the_csv_module():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice(PIECES[:11]) for _ in range(rng.randrange(1, 14)))
        inside, records, held = False, [], []
        for line in text.split("\n"):
            held.append(line)
            inside = large_csv.ends_inside(line, inside)
            if not inside:
                records.append("\n".join(held))
                held = []
        if held:
            continue
        got = [large_csv.parse_record(r) for r in records if r]
        assert got == [row for row in csv.reader(io.StringIO(text, newline="")) if row], repr(text)


def test_wide_rows_and_missing_headers_fail(spark, scratch):
    for name, text in (("wide", "a\n1,2\n"), ("none", " \n")):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
        with pytest.raises(ValueError, match="has"):
            large_csv.read_large_csv(spark, f"{scratch}/{name}.csv")
