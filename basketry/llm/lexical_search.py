"""Ranked lexical search of a query set over all documents, scoring equal bags once.

A document's score for an item depends only on how often it holds the items'
terms and on ``m``, a number made from its length. So each document is reduced
to that bag, Spark groups documents whose bag and ``m`` are identical (by hash,
then by comparing both in full), and each class is scored once, by integer
arithmetic. A class holds a place by its smallest ``doc_id``, so an item's
``k`` best documents lie in its ``k`` best classes, and only these are expanded
to their members.

Terms are maximal runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased. The score is an integer form of BM25: a term's weight grows with
its rarity, its repeats count less and less, and long documents are held back.

Every task holds the items, which are a chosen query set, and for each slice of
classes one number per class and item. Documents cross the shuffle as bags,
pre-aggregated where copies are common.

Odd input: a null text has no terms; such a document is never found, and such
an item finds nothing. Repeated rows of ``docs`` are documents of their own,
repeated rows of ``items`` count once. A null ``doc_id`` comes last among equal
scores. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.byte_bpe import gather
from basketry.llm.staging import Workspace
from basketry.llm.text_hashing import bounded_slices

BEST = 10
CELLS = 1 << 20
_LAST_ID = np.iinfo(np.int64).max
_TERM_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32
                    for b in range(256))
_BAG = np.dtype([("term", "<i4"), ("tf", "<i4")])
_BAG_SCHEMA = "doc_id long, n long, bag binary"
_SCORE_SCHEMA = "item int, score long, first_id long, m long, bag binary"


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class QuerySet(NamedTuple):
    """Which items hold each term, and how often; term t owns ``first[t]:first[t + 1]``."""

    vocabulary: dict[bytes, int]
    first: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    n_items: int


def query_set(texts: list[str | None]) -> QuerySet:
    """Index the items' terms."""
    vocabulary: dict[bytes, int] = {}
    held = [[vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)] for text in texts]
    keys = np.array([t * len(texts) + k for k, terms in enumerate(held) for t in terms], np.int64)
    keys, repeats = np.unique(keys, return_counts=True)
    first = np.searchsorted(keys, np.arange(len(vocabulary) + 1) * len(texts))
    return QuerySet(vocabulary, first, keys % max(1, len(texts)), repeats, len(texts))


def _bags(vocabulary: dict[bytes, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds those of the vocabulary."""
    size = max(1, len(vocabulary))
    for batch in bounded_slices(batches):
        found, lengths = [], []
        for text in batch.column("text").to_pylist():
            terms = terms_of(text)
            lengths.append(len(terms))
            found.append(np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms)))
        terms, owner = np.concatenate(found), np.repeat(np.arange(len(found)), lengths)
        keys, tf = np.unique((owner * size + terms)[terms >= 0], return_counts=True)
        bags = np.empty(len(keys), _BAG)
        bags["term"], bags["tf"] = keys % size, tf
        ends = np.searchsorted(keys, np.arange(len(found) + 1) * size) * _BAG.itemsize
        rows = pa.Array.from_buffers(pa.binary(), len(found), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(bags.tobytes())])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), rows],
                                         ["doc_id", "n", "bag"])


def _read_bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All terms of a column of bags, and the number of terms of each."""
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), _BAG), np.array([len(x) // _BAG.itemsize for x in raw], np.int64)


def _document_counts(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each term."""
    counts = np.zeros(size, np.int64)
    for batch in bounded_slices(batches, "bag"):
        counts += np.bincount(_read_bags(batch.column("bag"))[0]["term"], minlength=size)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], ["term", "df"])


class _Best:
    """The ``k`` best classes of every item seen so far."""

    def __init__(self, n_items: int, k: int):
        self._k, self._floor = k, np.ones(n_items, np.int64)
        self._items = self._scores = self._ids = self._m = np.empty(0, np.int64)
        self._bags = np.empty(0, object)

    def add(self, scores: np.ndarray, ids: np.ndarray, m: np.ndarray, bags: np.ndarray) -> None:
        """``scores`` has a row for each class and a column for each item."""
        if len(scores) > self._k:
            self._floor = np.maximum(self._floor, np.partition(scores, -self._k, axis=0)[-self._k])
        row, item = np.nonzero(scores >= self._floor)
        items = np.concatenate((self._items, item))
        values = np.concatenate((self._scores, scores[row, item]))
        first = np.concatenate((self._ids, ids[row]))
        order = np.lexsort((first, -values, items))
        starts = np.searchsorted(items[order], items[order])
        order = order[np.arange(len(order)) - starts < self._k]
        self._items, self._scores, self._ids = items[order], values[order], first[order]
        self._m = np.concatenate((self._m, m[row]))[order]
        self._bags = np.concatenate((self._bags, bags[row]))[order]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self._items.astype(np.int32)), pa.array(self._scores), pa.array(self._ids),
             pa.array(self._m), pa.array(self._bags.tolist(), pa.binary())],
            ["item", "score", "first_id", "m", "bag"])


def _score_classes(queries: QuerySet, weights: np.ndarray, k: int,
                   batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's ``k`` best classes for every item."""
    best, rows = _Best(queries.n_items, k), max(1, CELLS // max(1, queries.n_items))
    for batch in bounded_slices(batches, "bag"):
        for begin in range(0, batch.num_rows, rows):
            part = batch.slice(begin, rows)
            bags, sizes = _read_bags(part.column("bag"))
            m = part.column("m").to_numpy()
            term, tf = bags["term"], bags["tf"].astype(np.int64)
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, sizes)))
            holders = queries.first[term + 1] - queries.first[term]
            cell = np.repeat(np.repeat(np.arange(len(sizes)), sizes) * queries.n_items, holders)
            scores = np.zeros(len(sizes) * queries.n_items, np.int64)
            np.add.at(scores, cell + gather(queries.items, queries.first[term], holders),
                      np.repeat(value, holders) * gather(queries.repeats, queries.first[term], holders))
            content = np.empty(len(sizes), object)
            content[:] = part.column("bag").to_pylist()
            best.add(scores.reshape(-1, queries.n_items), part.column("first_id").to_numpy(), m, content)
    yield best.batch()


def term_weights(documents: int, counts: np.ndarray) -> np.ndarray:
    """``floor(1000 * ln((2 * documents + 2) / (2 * count + 1)))`` for each term's number of documents."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in counts], np.int64)


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that match each item best.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Documents with a score above 0 only; equal scores rank by ascending ``doc_id``.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", items["text"].cast("string").alias("text")).distinct().collect()
    queries = query_set([row.text for row in asked])
    work = Workspace(spark, "search")
    bags = work.store(docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST_ID)).alias("doc_id"),
                                  docs["text"].cast("string").alias("text"))
                      .mapInArrow(functools.partial(_bags, queries.vocabulary), _BAG_SCHEMA).where("n > 0"))
    total = bags.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    counts = np.zeros(len(queries.vocabulary), np.int64)
    for row in (bags.select("bag").mapInArrow(functools.partial(_document_counts, len(counts)), "term int, df long")
                .groupBy("term").agg(F.sum("df").alias("df")).collect()):
        counts[row.term] = row.df
    known = bags.where("length(bag) > 0").selectExpr(
        "doc_id", f"25 + (75 * n * {total.documents}L) div {total.terms}L AS m", "bag")

    classes = known.groupBy("m", "bag").agg(F.min("doc_id").alias("first_id"))
    score = functools.partial(_score_classes, queries, term_weights(total.documents, counts), k)
    place = Window.partitionBy("item").orderBy(F.desc("score"), "first_id")
    winners = (classes.mapInArrow(score, _SCORE_SCHEMA)
               .withColumn("place", F.row_number().over(place)).where(F.col("place") <= k)
               .groupBy("m", "bag").agg(F.collect_list(F.struct("item", "score")).alias("found")))
    # At most k classes for each item, whatever the number of documents.
    members = known.join(F.broadcast(work.store(winners)), ["m", "bag"])
    seat = Window.partitionBy("m", "bag").orderBy("doc_id")
    few = members.withColumn("seat", F.row_number().over(seat)).where(F.col("seat") <= k)
    rank = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = (few.select("doc_id", F.inline("found"))
              .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k))
    names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(asked)],
                                  f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "score")
