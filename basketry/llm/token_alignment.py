"""Alignment of two tokenizers' tokens, done once for each distinct text.

Tokenizer A is a byte-level BPE file, tokenizer B a sentencepiece model. Both
encode a text with one space in front. Offsets where tokens of both end cut the
text into groups; an A and a B token whose bytes overlap are linked. A pair of
ids is as usual as the number of links between them in the whole corpus.

Documents are shuffled by their full text, so copies are merged and each
distinct text is tokenised and aligned once; its pairs count as often as it
occurs. Pair counts are summed within tasks before they are shuffled. To look
them up, pairs with at least one in ``USUAL_PAIRS`` of all links are sent to
every task: there can be no more than ``USUAL_PAIRS`` of them. All other pairs
are joined by shuffling, and none of those is frequent enough to be a hot key.
Measures return to documents by the text's digest, with the copies of a text
spread over several keys.

Odd input: a text that is null, empty, or that a tokenizer cannot give back
byte by byte has no tokens: all its measures are 0 and its digest is ''. Rows
that repeat a ``doc_id`` keep a row each. Extra columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.byte_bpe import gather
from basketry.llm.part_encoding import shipped_encoder
from basketry.llm.staging import Workspace
from basketry.llm.text_hashing import bounded_slices

USUAL_PAIRS = 1 << 22
SLICE_BYTES = 1 << 20
HELD_PAIRS = 1 << 21
SALTS = 16
_TEXT_COLUMNS = "key binary, copies long, first_id long"
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED_SCHEMA = (f"{_TEXT_COLUMNS}, {', '.join(f'{m} long' for m in _MEASURES)}, groups_sha256 string, "
                   "ids_a binary, ids_b binary")
_PAIR_SCHEMA = "pair long, links long"
_LOOKED_UP_SCHEMA = "key binary, n_best long, count_sum long, rest array<struct<pair:long,links:long>>"


class Alignment(NamedTuple):
    """Links and groups of a batch of texts, as indexes of A and B tokens; text i owns ``first[i]:first[i + 1]``."""

    link_a: np.ndarray
    link_b: np.ndarray
    first_link: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    first_group: np.ndarray


def align(widths_a: np.ndarray, widths_b: np.ndarray, first_a: np.ndarray) -> Alignment:
    """Align the tokens of texts that both tokenizers cover whole.

    Between two neighbouring token ends lies a part of exactly one A and one B
    token, and each overlapping pair has one such part.
    """
    ends_a, ends_b = np.cumsum(widths_a), np.cumsum(widths_b)
    marks = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.int8)
    marks[ends_a] = 1
    marks[ends_b] += 2
    edges = np.flatnonzero(marks)
    ends_here = marks[edges]
    is_a, is_b = ends_here & 1, ends_here >> 1
    done_a, done_b = np.cumsum(is_a, dtype=np.int64), np.cumsum(is_b, dtype=np.int64)
    shared = np.flatnonzero(ends_here == 3)
    text_ends = np.concatenate(([0], ends_a))[first_a]
    return Alignment(done_a - is_a, done_b - is_b, np.searchsorted(edges, text_ends, "right"),
                     done_a[shared], done_b[shared], np.searchsorted(edges[shared], text_ends, "right"))


@functools.cache
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The decimal text of each id with a comma behind it: all bytes, starts and lengths."""
    texts = [b"%d," % k for k in range(size)]
    lengths = np.array([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths


def group_texts(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    size_a, size_b = (np.diff(ends, prepend=0) for ends in (found.group_a, found.group_b))
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[np.arange(len(ids_a)) + np.repeat(found.group_b - size_b, size_a)] = ids_a
    ids[np.arange(len(ids_b)) + np.repeat(found.group_a, size_b)] = ids_b
    content, starts, lengths = _decimals(int(ids.max()) + 1 if len(ids) else 1)
    written = gather(content, starts[ids], lengths[ids])
    stops = np.concatenate(([0], np.cumsum(lengths[ids])))
    group_ends = found.group_a + found.group_b
    written[stops[group_ends - size_b] - 1] = ord("|")
    written[stops[group_ends] - 1] = ord(";")
    text_stops = stops[np.concatenate(([0], group_ends))[found.first_group]]
    raw = written.tobytes()
    return [raw[a:max(a, b - 1)] for a, b in zip(text_stops[:-1], text_stops[1:], strict=True)]


def _id_type(size: int) -> np.dtype:
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def _packed(ids: np.ndarray, first: np.ndarray, size: int) -> pa.Array:
    kind = _id_type(size)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [
        None, pa.py_buffer((first * kind.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(kind).tobytes())])


def _unpacked(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column, and where each row's begin and end."""
    raw, kind = column.to_pylist(), _id_type(size)
    return (np.frombuffer(b"".join(raw), kind).astype(np.int64),
            np.concatenate(([0], np.cumsum([len(x) // kind.itemsize for x in raw], dtype=np.int64))))


def _align_texts(file_a: str, file_b: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenise and align distinct texts."""
    a, b = shipped_encoder(file_a), shipped_encoder(file_b)
    for batch in bounded_slices(batches, max_bytes=SLICE_BYTES):
        texts = [" " + text for text in batch.column("text").to_pylist()]
        coded = [a.encode(texts), b.encode(texts)]
        exact = coded[0].exact & coded[1].exact
        if not exact.all():
            coded = [e.encode([t if ok else "" for t, ok in zip(texts, exact, strict=True)]) for e in (a, b)]
        in_a, in_b = coded
        found = align(in_a.widths, in_b.widths, in_a.first)
        digests = [hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(in_a.ids, in_b.ids, found)]
        measures = [np.diff(x).astype(np.int64)
                    for x in (in_a.first, in_b.first, found.first_group, found.first_link)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("key", "copies", "first_id")), *map(pa.array, measures),
             pa.array(digests, pa.string()), _packed(in_a.ids, in_a.first, a.size), _packed(in_b.ids, in_b.first, b.size)],
            ["key", "copies", "first_id", *_MEASURES, "groups_sha256", "ids_a", "ids_b"])


def _linked_pairs(file_a: str, file_b: str, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The pair of ids of every link, as ``a * size of B + b``, and where each text's begin and end."""
    a, b = shipped_encoder(file_a), shipped_encoder(file_b)
    (ids_a, first_a), (ids_b, _) = _unpacked(batch.column("ids_a"), a.size), _unpacked(batch.column("ids_b"), b.size)
    found = align(a.widths(ids_a), b.widths(ids_b), first_a)
    return ids_a[found.link_a] * b.size + ids_b[found.link_b], found.first_link


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values[order], starts) if len(starts) else values[:0]


def _count_pairs(file_a: str, file_b: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each pair in a task's texts; released whenever more than ``HELD_PAIRS`` are held."""
    held = (np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in bounded_slices(batches, "ids_a", SLICE_BYTES):
        pairs, first = _linked_pairs(file_a, file_b, batch)
        new = _summed(pairs, np.repeat(batch.column("copies").to_numpy(), np.diff(first)))
        held = _summed(*(np.concatenate(both) for both in zip(held, new, strict=True)))
        if len(held[0]) > HELD_PAIRS:
            yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["pair", "links"])
            held = (held[0][:0], held[1][:0])
    yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["pair", "links"])


class UsualPairs(NamedTuple):
    """Counts of the usual pairs, sorted by pair; those of a B id's most usual pairs are negative."""

    pairs: np.ndarray
    counts: np.ndarray


def _look_up(file_a: str, file_b: str, usual, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each text's links; pairs that are not usual are passed on."""
    known = usual.value
    for batch in bounded_slices(batches, "ids_a", SLICE_BYTES):
        pairs, first = _linked_pairs(file_a, file_b, batch)
        text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        at = np.minimum(np.searchsorted(known.pairs, pairs), max(0, len(known.pairs) - 1))
        found = known.pairs[at] == pairs if len(known.pairs) else np.zeros(len(pairs), bool)
        counts = np.where(found, known.counts[at] if len(known.pairs) else 0, 0)
        totals = np.concatenate(([0], np.cumsum(np.abs(counts))))[first]
        best = np.concatenate(([0], np.cumsum(counts < 0)))[first]
        rare, owner = pairs[~found], text[~found]
        order = np.lexsort((rare, owner))
        rare, owner = rare[order], owner[order]
        starts = np.flatnonzero((np.diff(rare, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
        rest = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner[starts], np.arange(batch.num_rows + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(rare[starts]), pa.array(np.diff(starts, append=len(rare)).astype(np.int64))],
                                       ["pair", "links"]))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.diff(best).astype(np.int64)), pa.array(np.diff(totals)), rest],
                                         ["key", "n_best", "count_sum", "rest"])


def _usual_pairs(counts: DataFrame, usual_pairs: int) -> UsualPairs:
    """Pairs with at least one in ``usual_pairs`` of all links, of which there can be no more than that."""
    total = counts.agg(F.coalesce(F.sum("links"), F.lit(0))).first()[0]
    table = (counts.where(F.col("links") * F.lit(usual_pairs) >= F.lit(total))
             .select("pair", F.when(F.col("best"), -F.col("links")).otherwise(F.col("links")).alias("links")).toArrow())
    pairs, links = (table.column(c).to_numpy() for c in ("pair", "links"))
    order = np.argsort(pairs)
    return UsualPairs(pairs[order], links[order])


def align_tokens(docs: DataFrame, tokenizer_a: str, model_b: str, usual_pairs: int = USUAL_PAIRS) -> DataFrame:
    """Measures of every document's alignment.

    ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``:
    tokens of both tokenizers, groups, links, links whose pair is the most usual
    one of its B id, the sum over links of their pair's count, and a digest of
    the groups, written as ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    for path in (tokenizer_a, model_b):
        spark.sparkContext.addFile(path)
    files = Path(tokenizer_a).name, Path(model_b).name
    work = Workspace(spark, "alignment")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    distinct = (rows.where("length(text) > 0").groupBy("text")
                .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
                .select(digest.alias("key"), "copies", "first_id", "text"))
    texts = work.store(distinct.mapInArrow(functools.partial(_align_texts, *files), _ALIGNED_SCHEMA))

    n_b = shipped_encoder(files[1]).size
    summed = work.store(texts.select("copies", "ids_a", "ids_b")
                        .mapInArrow(functools.partial(_count_pairs, *files), _PAIR_SCHEMA)
                        .groupBy("pair").agg(F.sum("links").alias("links")))
    # One row for each B id, so the model's size bounds what is broadcast.
    most = summed.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("links").alias("most"))
    counts = (summed.withColumn("b", F.col("pair") % n_b).join(F.broadcast(most), "b")
              .select("pair", "links", (F.col("links") == F.col("most")).alias("best")))
    usual = spark.sparkContext.broadcast(_usual_pairs(counts, usual_pairs))
    looked_up = work.store(texts.select("key", "ids_a", "ids_b")
                           .mapInArrow(functools.partial(_look_up, *files, usual), _LOOKED_UP_SCHEMA))
    rare = (looked_up.select("key", F.inline("rest")).withColumnRenamed("links", "own").join(counts, "pair")
            .groupBy("key").agg(F.sum(F.when(F.col("best"), F.col("own")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("own") * F.col("links")).alias("count_sum")))
    sums = (looked_up.select("key", "n_best", "count_sum").union(rare)
            .groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))

    def salt(doc_id: str):
        return F.pmod(F.hash(doc_id), F.lit(SALTS))

    salts = F.when(F.col("copies") == 1, F.array(salt("first_id"))).otherwise(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    measured = (texts.drop("ids_a", "ids_b").join(sums, "key")
                .select("key", F.explode(salts).alias("salt"), *_MEASURES, "n_best", "count_sum", "groups_sha256"))
    # Rows without text get a key of their own, so that they do not meet in one task.
    key = F.when(F.length("text") > 0, digest).otherwise(F.encode(F.col("doc_id").cast("string"), "utf-8"))
    keyed = rows.select("doc_id", key.alias("key"), salt("doc_id").alias("salt"))
    return keyed.join(measured, ["key", "salt"], "left").select(
        "doc_id", *[F.coalesce(m, F.lit(0).cast("long")).alias(m) for m in (*_MEASURES, "n_best", "count_sum")],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
