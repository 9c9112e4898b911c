"""Jobs of (spark, root): each applies one operator to the tables stored under ``root``."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import scratch_dir
from basketry.llm import (
    chunk_dedup,
    decontamination,
    exact_dedup,
    language_model,
    lexical_search,
    license_scan,
    near_dedup,
    personal_data,
    token_alignment,
    token_files,
    toxicity,
    url_filter,
)
from basketry.llm.byte_bpe import Tokenizer
from basketry.llm.staging import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)
# Words in the names of unwanted sites, which label the training URLs unless UNWANTED_NAMES_FILE names a list, one word a line.
UNWANTED_NAMES = (
    "ad", "ads", "adserver", "adservice", "advert", "adverts", "banners", "clickbait", "doubleclick", "popads", "popup",
    "adult", "cams", "escort", "escorts", "hentai", "nude", "nudes", "porn", "porno", "sex", "xxx",
    "bet", "bets", "betting", "bingo", "casino", "casinos", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
    "cialis", "pill", "pills", "steroids", "viagra",
    "malware", "payday", "phishing", "scam", "spam", "spyware", "warez",
)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's whole text, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share most of their five-word shingles, and which of them stays."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is labelled toxic, by a model that never sees held-out labels."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def _span_text(spans: str) -> str:
    """SQL for spans as ``kind:start:end``, by kind as listed and then by start."""
    kinds = ", ".join(f"'{kind}'" for kind in personal_data.KINDS)
    keyed = f"transform({spans}, s -> struct(array_position(array({kinds}), s.kind) AS k, s.start AS b, s.end AS e, s.kind AS kind))"
    return f"array_join(transform(array_sort({keyed}), s -> concat_ws(':', s.kind, s.b, s.e)), ',')"


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(_span_text("base")), 256).alias("base_sha256"),
                        F.expr(_span_text("concat(base, added)")).alias("spans"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = read_table(spark, root, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the compressed files that hold them."""
    files = token_files.write_token_files(read_table(spark, root, "documents"), scratch_dir(spark, "token-files"),
                                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark question best, by their shared terms."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual the overlapping pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_table(spark, root, "documents"), os.path.join(folder, TOKENIZER_FILE),
                                        os.path.join(folder, PIECE_FILE))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that a document shares with an earlier one, and where they come from."""
    return chunk_dedup.repeated_passages(read_table(spark, root, "documents"))


def cross_entropy_differences(spark: SparkSession, root: str) -> DataFrame:
    """How much closer each document is to the documents labelled good than to all documents."""
    docs = read_table(spark, root, "documents")
    good = (read_table(spark, root, "labels").where("quality = 1").select("doc_id").distinct()
            .withColumn("is_target", F.lit(True)))
    # Labels grow with the corpus, so neither side is broadcast.
    return language_model.score_documents(docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark questions, also with other values."""
    return decontamination.find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of which documents grant a licence, and of which family."""
    docs = read_table(spark, root, "documents")
    return license_scan.find_licenses(docs, license_scan.train(docs))


def _unwanted_names(spark: SparkSession) -> list[str]:
    path = os.environ.get("UNWANTED_NAMES_FILE")
    names = [r.value.strip().lower() for r in spark.read.text(path).collect()] if path else UNWANTED_NAMES
    return [re.escape(name) for name in names if name]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by host and path rules, or else by the look of their URLs."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    host, _ = url_filter.split_url(F.col("url"))
    unwanted = host.rlike(rf"(?:^|[.-])(?:{'|'.join(_unwanted_names(spark))})(?:[.-]|$)")
    model = url_filter.train(pages.select("url", unwanted.cast("int").alias("label")))
    return url_filter.judge_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "unwanted")
