"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, root) and returns
a table that is stored as Parquet before the next step reads it. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontamination, exact_dedup, near_dedup, toxicity
from basketry.llm.byte_bpe import Tokenizer
from basketry.llm.jobs import RANK_FILE
from basketry.llm.staging import Workspace, read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose identifier is in ``dropped``; rows without identifier stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return _without(docs, decontamination.find_benchmark_items(docs, read_table(spark, root, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, restored)``: token ids, and whether decoding them gives the text back."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return tokenizer.round_trips(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, root))
    return docs
