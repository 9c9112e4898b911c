"""Tables that a job stores between its steps, and reading of stored inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.config import scratch_dir
from basketry.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


class Workspace:
    """Parquet tables under the shared checkpoint folder, for steps that later steps reread.

    A stored step survives lost executors and is computed once. ``drop`` removes
    a table that no later step reads; only tables this object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = scratch_dir(spark, purpose)
        self._written = 0

    def store(self, df: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self._root}/{self._written:04d}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        stored._workspace_path = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored._workspace_path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
