"""Exact deduplication of whole texts with radix tries.

Texts are equal when they are identical after lower-casing A-Z. Each task first
merges its own copies, so a text that fills a third of the table crosses the
shuffle once per task, not once per row. The survivors are partitioned by
length and content hash and arrive at their owner in byte order. The owner
inserts the full byte strings into a radix trie, whose terminals hold the
smallest and largest identifier and the row count. In byte order a subtree is
complete as soon as the next text leaves it, so the owner writes its terminals
out and forgets it: one root-to-leaf path is in memory, however many texts an
owner holds, and Spark's sort does the spilling.

Odd input: a null text counts as empty. A null identifier loses against any
other; rows that repeat identifier and text share one verdict. Extra columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text_hashing import bounded_slices

FLUSH_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
_PARTIAL = "content binary, length long, text_sha256 string, smallest long, largest long, copies long"
_CLASS = "text_sha256 string, smallest_id long, keep_id long, group_size long"


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by comparing ever smaller slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    __slots__ = ("edge", "parent", "terminal")

    def __init__(self, edge: bytes, parent: _Node | None, terminal: list | None = None):
        self.edge, self.parent, self.terminal = edge, parent, terminal


class SortedTrie:
    """A radix trie for keys that arrive in byte order; finished subtrees are released.

    ``insert`` and ``close`` return the terminals of subtrees that no later key can reach.
    """

    def __init__(self) -> None:
        self._leaf, self._key = _Node(b"", None), b""

    def insert(self, key: bytes, smallest: int | None, largest: int | None, copies: int, payload: str) -> list[list]:
        if key == self._key and self._leaf.terminal:
            held = self._leaf.terminal
            held[1] = min((x for x in (held[1], smallest) if x is not None), default=None)
            held[2] = max((x for x in (held[2], largest) if x is not None), default=None)
            held[3] += copies
            return []
        shared = shared_prefix(self._key, key)
        finished = self._release(shared)
        self._leaf = _Node(key[shared:], self._leaf, [payload, smallest, largest, copies])
        self._key = key
        return finished

    def _release(self, depth: int) -> list[list]:
        """Cut the path back to ``depth`` bytes, splitting the edge that spans it."""
        node, end, finished = self._leaf, len(self._key), []
        while end > depth:
            if node.terminal:
                finished.append(node.terminal)
            begin = end - len(node.edge)
            if begin < depth:
                node = _Node(node.edge[:depth - begin], node.parent)
                break
            node, end = node.parent, begin
        self._leaf = node
        return finished

    def close(self) -> list[list]:
        finished = self._release(0)
        if self._leaf.terminal:
            finished.append(self._leaf.terminal)
        self._leaf, self._key = _Node(b"", None), b""
        return finished


def _normalised(batch: pa.RecordBatch) -> list[bytes]:
    return [(x or b"").lower() for x in batch.column("text").cast(pa.binary()).to_pylist()]


def _release_merged(held: dict[bytes, list]) -> Iterator[pa.RecordBatch]:
    """Empty ``held`` into batches of about ``BATCH_BYTES``, so that its texts are never all in memory twice."""
    while held:
        texts, rows, size = [], [], 0
        while held and size < BATCH_BYTES:
            content, row = held.popitem()
            texts.append(content)
            rows.append(row)
            size += len(content)
        yield pa.RecordBatch.from_pydict({
            "content": pa.array(texts, pa.binary()), "length": [len(x) for x in texts],
            **{name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(
                (("text_sha256", pa.string()), ("smallest", pa.int64()), ("largest", pa.int64()),
                 ("copies", pa.int64())))}})


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text among those a task has seen since its last release."""
    held: dict[bytes, list] = {}
    size = 0
    for batch in bounded_slices(batches):
        for content, doc_id in zip(_normalised(batch), batch.column("doc_id").to_pylist(), strict=True):
            row = held.get(content)
            if row is None:
                held[content] = [hashlib.sha256(content).hexdigest(), doc_id, doc_id, 1]
                size += len(content)
                continue
            if doc_id is not None:
                row[1] = doc_id if row[1] is None else min(row[1], doc_id)
                row[2] = doc_id if row[2] is None else max(row[2], doc_id)
            row[3] += 1
        if size > FLUSH_BYTES:
            yield from _release_merged(held)
            size = 0
    yield from _release_merged(held)


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert sorted texts into the owner's trie and emit each finished terminal."""
    trie = SortedTrie()

    def emit(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), *[pa.int64()] * 3))],
            ["text_sha256", "smallest_id", "keep_id", "group_size"])

    for batch in bounded_slices(batches, "content"):
        finished = []
        for row in zip(*(batch.column(c).to_pylist() for c in
                         ("content", "smallest", "largest", "copies", "text_sha256")), strict=True):
            finished += trie.insert(*row)
        if finished:
            yield emit(finished)
    if finished := trie.close():
        yield emit(finished)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches):
        digests = [hashlib.sha256(x).hexdigest() for x in _normalised(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string())],
                                         ["doc_id", "text_sha256"])


def _columns(docs: DataFrame) -> list[Column]:
    return [docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")]


def text_classes(docs: DataFrame) -> DataFrame:
    """``(text_sha256, smallest_id, keep_id, group_size)``: one row per distinct normalised text."""
    merged = docs.select(*_columns(docs)).mapInArrow(_merge_copies, _PARTIAL)
    return (merged.withColumn("owner", F.xxhash64("length", "text_sha256"))
            .repartition("owner")
            .sortWithinPartitions("content")
            .select("content", "smallest", "largest", "copies", "text_sha256")
            .mapInArrow(_own_texts, _CLASS))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``: a verdict for every row of ``docs``.

    Of equal texts the row with the largest ``doc_id`` stays.
    """
    copied = text_classes(docs).where("group_size > 1").drop("smallest_id")
    rows = docs.select(*_columns(docs)).mapInArrow(_digests, "doc_id long, text_sha256 string")
    return (rows.join(copied, "text_sha256", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))
