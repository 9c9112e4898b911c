"""Stored tables: safe overwrite, append by name, reading missing silver tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketry.plans.storage import append_by_name, replace_table, silver_table_sizes
from basketry.sources.tables import SILVER_SCHEMAS, load_silver_tables, read_stored, stored_path, write_table


def test_overwrite_replaces_schema_and_rows(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "x bigint, y string")
    second = spark.createDataFrame([(2.5,), (2.5,), (None,)], "z double")
    back = replace_table(first, second, f"{scratch}/t")
    assert back.columns == ["z"] and sorted(back.collect(), key=str) == sorted(second.collect(), key=str)


def test_failed_overwrite_keeps_previous_table(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1,), (2,)], "x bigint"), path)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom")))
                                     .otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        write_table(failing, path)
    assert sorted(r.x for r in read_stored(spark, path).collect()) == [1, 2]


def test_stopped_overwrite_keeps_previous_table(spark, scratch):
    """A version without Spark's completion mark, as a stopped job leaves it, does not count."""
    import os
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1,)], "x bigint"), path)
    before = stored_path(spark, path)
    write_table(spark.createDataFrame([(2,)], "x bigint"), path)
    os.remove(f"{stored_path(spark, path)}/_SUCCESS")
    assert stored_path(spark, path) == before
    assert [r.x for r in read_stored(spark, path).collect()] == [1]
    write_table(spark.createDataFrame([(3,)], "x bigint"), path)
    assert [r.x for r in read_stored(spark, f"file://{path}").collect()] == [3]


def test_append_by_name_fills_missing_columns(spark, scratch):
    base = spark.createDataFrame([(1, "Ana", "SP", "1/1/2024")],
                                 "id_cliente bigint, nome string, estado string, data_cadastro string")
    extra = spark.createDataFrame([(9,), (None,)], "id_cliente bigint")
    back = append_by_name(base, extra, f"{scratch}/t")
    assert back.columns == base.columns
    appended = back.where(F.col("nome").isNull())
    assert sorted(appended.collect(), key=str) == sorted([(9, None, None, None), (None, None, None, None)], key=str)
    assert back.count() == 3


def test_append_rejects_unknown_columns(spark, scratch):
    write_table(spark.createDataFrame([(1,)], "x bigint"), f"{scratch}/t")
    with pytest.raises(ValueError):
        write_table(spark.createDataFrame([(1,)], "y bigint"), f"{scratch}/t", mode="append")


def test_missing_silver_table_reads_empty_with_schema(spark, scratch):
    write_table(spark.createDataFrame([(1, None, None, None)], SILVER_SCHEMAS["products"]), f"{scratch}/products")
    silver = load_silver_tables(spark, scratch)
    assert silver.items.columns == ["order_id", "product_id", "quantity", "unit_price"]
    sizes = {r.table_name: (r.rows, r.columns) for r in silver_table_sizes(silver).collect()}
    assert sizes == {"customers": (0, 4), "orders": (0, 5), "products": (1, 4), "order_items": (0, 4)}


def test_unreadable_silver_table_raises(spark, scratch):
    import os
    os.makedirs(f"{scratch}/orders")
    with open(f"{scratch}/orders/part-0.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises((PySparkException, Exception)):
        load_silver_tables(spark, scratch).orders.collect()
