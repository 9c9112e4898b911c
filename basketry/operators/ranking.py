"""Distributed global ranking.

A rank over a whole table needs every row's position in one total order.
A window with no partition would move all rows into one task, so instead the
rows are range-partitioned on the sort key (Spark samples the key to pick
balanced bounds), sorted within each partition and numbered. The numbered
rows are written once as a table in the shared checkpoint folder and read
back, which fixes the partition bounds even if an executor is lost and a
stage is recomputed. The per-partition row counts are a table with one row
per partition (and group), whose running sum gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.config import scratch_dir


def exact_ratio_keys(numerator: str, denominator: str) -> list[Column]:
    """Two long sort keys that order ``numerator / denominator`` exactly.

    For 0 <= n <= d they are the first and next 18 decimal digits of n / d:
    ``hi = (n * 10^18) div d`` and ``lo = ((n * 10^18) mod d) * 10^18 div d``,
    computed with exact decimal integer arithmetic. Equal fractions get equal
    keys; distinct fractions with denominators below 10^18 get different ones,
    in the order of their values. Longs sort far faster than wide decimals.
    """
    n = f"CAST({numerator} AS DECIMAL(38,0))"
    d = f"CAST({denominator} AS DECIMAL(38,0))"
    scaled = f"({n} * 1000000000000000000)"
    hi = F.expr(f"{scaled} div {d}")
    lo = F.expr(f"(({scaled} % {d}) * 1000000000000000000) div {d}")
    return [hi, lo]


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes ``df`` a single
    time (an eager checkpoint counts the rows, then recomputes them to write).
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def global_rank(df: DataFrame, order_by: Sequence[Column], group_cols: Sequence[str] = (),
                rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order_by`` order,
    restarting for each combination of ``group_cols``.

    ``order_by`` must be a total order (no ties), so ranks are unique and
    consecutive. Runs eager jobs: one to stage the input, one to sample the
    range bounds and one to stage the numbered rows.
    """
    spark: SparkSession = df.sparkSession
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order_by)
    # Range partitioning samples its input in a job of its own; stage the
    # rows first so that the input plan runs once, not once per job.
    stable = stage_table(df, "rank-input")
    numbered = stage_table(stable.repartitionByRange(*keys)
                           .sortWithinPartitions(*keys)
                           .withColumn("_part", F.spark_partition_id())
                           .withColumn("_pos", F.monotonically_increasing_id()), "rank-numbered")
    stats = numbered.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    renamed = {"_part": "_s_part", **{g: f"_s_group{i}" for i, g in enumerate(group_cols)}}
    stats = stats.withColumnsRenamed(renamed)
    join_cond = [F.col("_part") == F.col("_s_part")] + [
        F.col(g).eqNullSafe(F.col(renamed[g])) for g in group_cols]
    joined = numbered.join(stats, join_cond, "inner")
    rank = (F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint")
    return joined.select(*df.columns, rank.alias(rank_col))
