"""URL filtering by host and path rules, and by boosted trees for all other URLs.

Rules allow or block a host with all its subdomains, for paths with a given
beginning; the longest fitting rule decides. URLs without a rule are judged by
gradient-boosted trees over lexical features, trained on labelled URLs. Only
DataFrame functions and Spark's own trees run here.

Odd input: a null URL, or one without ``://``, has an empty host and path, fits
no rule and is judged by its other features. Without training URLs of both labels
there are no trees, and each URL gets the share of unwanted ones in training, or 0.
Rows are judged independently.
Extra columns pass through.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import Workspace

TRAINING_URLS = 20_000
SMOOTHING = 20
FEATURES = ("length", "depth", "digit_share", "entropy", "parameters", "host_length", "host_parts", "hyphens",
            "suffix_share")


class Rule(NamedTuple):
    """``verdict`` is allow or block; ``path`` starts with a slash."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct of the longest fitting rule's text and verdict, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in ordered]
    return F.coalesce(*fits)


def _entropy(text: Column) -> Column:
    characters = F.split(text, "")
    share = F.transform(F.array_distinct(characters),
                        lambda c: F.size(F.array_compact(F.transform(characters, lambda x: F.when(x == c, 1)))) / F.size(characters))
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _described(urls: DataFrame) -> DataFrame:
    """``urls`` with all features that need no training."""
    url = F.coalesce("url", F.lit(""))
    host, path = split_url(F.col("url"))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(host), "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "host_length": F.length(host).cast("double"), "host_parts": F.size(F.split(host, "[.]")).cast("double"),
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"), "suffix": F.substring_index(host, ".", -1)})


class UrlModel(NamedTuple):
    """Boosted trees, and the share of unwanted URLs per host suffix among all labelled URLs."""

    trees: PipelineModel | None
    suffixes: DataFrame
    share: float

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``unwanted``, the probability that a URL is unwanted."""
        if self.trees is None:
            return urls.withColumn("unwanted", F.lit(float(self.share)))
        ready = _with_suffixes(_described(urls.select(F.struct("*").alias("row"), "url")), self.suffixes, self.share)
        return self.trees.transform(ready).select("row.*", vector_to_array("probability")[1].alias("unwanted"))


def _with_suffixes(described: DataFrame, suffixes: DataFrame, share: float) -> DataFrame:
    return described.join(suffixes, "suffix", "left").withColumn("suffix_share", F.coalesce("suffix_share", F.lit(share)))


def train(labelled: DataFrame) -> UrlModel:
    """Fit to ``(url, label)`` rows, label 1 for unwanted.

    Suffix shares count all rows; the trees see at most ``TRAINING_URLS``, by a hash of the URL.
    """
    sample = labelled.select("url", F.col("label").cast("double").alias("label")).where("url IS NOT NULL AND label IS NOT NULL")
    host, _ = split_url(F.col("url"))
    totals = Workspace(labelled.sparkSession, "url-suffixes").store(
        sample.groupBy(F.substring_index(host, ".", -1).alias("suffix"))
        .agg(F.sum("label").alias("unwanted"), F.count("*").alias("n")))
    share = totals.agg(F.sum("unwanted") / F.sum("n")).first()[0] or 0.0
    suffixes = totals.select("suffix", ((F.col("unwanted") + SMOOTHING * share) / (F.col("n") + SMOOTHING)).alias("suffix_share"))
    described = _described(sample.orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)).persist()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=5)
    ready = assembler.transform(_with_suffixes(described, suffixes, share))
    if described.select("label").distinct().count() < 2:
        described.unpersist()
        return UrlModel(None, suffixes, share)
    fitted = PipelineModel([assembler, trees.fit(ready)])
    described.unpersist()
    return UrlModel(fitted, suffixes, share)


def judge_urls(urls: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted``."""
    host, path = split_url(F.col("url"))
    judged = model.score(urls).withColumn("host", host).withColumn("path", path)
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("rule", fit["rule"]).withColumn("verdict", F.coalesce(fit["verdict"], own))
