"""Continuous ingest of export files, and a monthly revenue trend kept current.

Arriving files are export-file rows ``(lote, arquivo, conteudo, recebido_em)``
read as a stream. Each micro-batch is parsed like a batch ingest and stored as
the run of its number. If the query stops after writing but before committing a
batch, the restart runs that batch again under the same number and replaces what
it stored, so every file's rows are stored exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.sources import export_store, exports
from basketry.sources.tables import RawTables
from basketry.streaming.revenue import update_monthly_revenue

EXPORT_FILE_SCHEMA = T.StructType([
    T.StructField("lote", T.StringType()),
    T.StructField("arquivo", T.StringType()),
    T.StructField("conteudo", T.StringType()),
    T.StructField("recebido_em", T.TimestampType()),
])


def export_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of export-file rows from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(EXPORT_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def run_name(batch_id: int) -> str:
    """The run that stores a micro-batch; names sort like batch numbers."""
    return f"{batch_id:012d}"


def first_deliveries(batch: DataFrame, batch_id: int, out_root: str) -> DataFrame:
    """'.csv' files of a micro-batch that no earlier batch has, each at its earliest arrival."""
    files = exports.csv_files(batch)
    earliest = files.groupBy("lote", "arquivo").agg(F.min("recebido_em").alias("recebido_em"))
    first = (files.join(earliest, ["lote", "arquivo", "recebido_em"], "left_semi")
             .dropDuplicates(["lote", "arquivo"]))
    if batch_id == 0:
        return first
    known = (export_store.stored_outcomes(batch.sparkSession, out_root).where(F.col("run") < run_name(batch_id))
             .select("lote", F.col("file_name").alias("arquivo")))
    return first.join(known, ["lote", "arquivo"], "left_anti")


def _start(stream: DataFrame, checkpoint: str, available_now: bool,
           handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_export_ingest(stream: DataFrame, out_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start appending arriving files' rows to the raw tables under ``out_root``; later deliveries are ignored."""
    def append(batch: DataFrame, batch_id: int) -> None:
        export_store.store_files(first_deliveries(batch, batch_id, out_root), out_root, run_name(batch_id))

    return _start(stream, checkpoint, available_now, append)


def _current(spark: SparkSession, out_root: str) -> DataFrame:
    return export_store.latest_files(export_store.stored_outcomes(spark, out_root))


def stored_raw_tables(spark: SparkSession, out_root: str) -> RawTables:
    """The four raw tables from the files that count so far, role columns under standard names."""
    return export_store.raw_tables(spark, out_root, _current(spark, out_root))


def ingest_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """``table_name, files, rows``: loaded files that count and their rows per raw table."""
    return _current(spark, out_root).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_rows").alias("rows"))


def start_monthly_revenue(stream: DataFrame, out_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Store arriving files and keep the monthly revenue under ``out_root`` current.

    A later delivery of a file replaces the earlier one, also when it fails.
    After each micro-batch the trend is brought up to date from what that batch
    changed (:mod:`basketry.streaming.revenue`), in whichever months that is.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        files = exports.csv_files(exports.latest_deliveries(batch))
        export_store.store_files(files, out_root, run_name(batch_id))
        update_monthly_revenue(batch.sparkSession, out_root, run_name(batch_id))

    return _start(stream, checkpoint, available_now, refresh)
