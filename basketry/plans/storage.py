"""Storage jobs: replacing and appending stored tables, sizing silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import scratch_dir
from basketry.operators import integrity
from basketry.sources.tables import SILVER_SCHEMAS, SilverTables, read_raw_tables, read_stored, write_table


def replace_table(first: DataFrame, second: DataFrame, path: str) -> DataFrame:
    """Store ``first`` at ``path``, replace it by ``second``, and read it back."""
    write_table(first, path)
    write_table(second, path)
    return read_stored(second.sparkSession, path)


def append_by_name(base: DataFrame, extra: DataFrame, path: str) -> DataFrame:
    """Store ``base`` at ``path``, append ``extra`` by column name, read back."""
    write_table(base, path)
    write_table(extra, path, mode="append")
    return read_stored(base.sparkSession, path)


def silver_table_sizes(silver: SilverTables) -> DataFrame:
    """``table_name, rows, columns`` for each silver table (an empty one has 0 rows)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows", F.lit(len(SILVER_SCHEMAS[name].fields)).alias("columns"))
        for name, df in silver.as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return replace_table(raw.products, raw.orders, f"{scratch_dir(spark, 'overwrite')}/table")


def table_append(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    missing = integrity.missing_keys(raw.orders, raw.customers, "id_cliente")
    return append_by_name(raw.customers, missing.select(F.col("id_cliente").cast("bigint")),
                          f"{scratch_dir(spark, 'append')}/table")
