"""Passages that repeat across documents, found with content-defined chunks.

A gear rolling hash over the last 16 bytes decides where chunks end: after each
byte whose hash is the lowest of its surroundings. Borders therefore depend on
nearby content of the same text alone, and an insertion moves only the chunks it
touches. Single chunks are a few words and common by chance, so they are
deduplicated in units: from each chunk on, as many as make ``MIN_PASSAGE`` bytes.
The occurrence of a unit with the smallest identifier is the original, all others
are copies. Copies that touch and have their originals in the same document form
a passage, so a passage is found in full even where earlier documents hold only
parts of it.

Units that fill a large share of the table are found first. They are few by
definition, so they are sent to all tasks, and their copies are never gathered
by digest. A-Z are lower-cased and white space counts as spaces. Odd input: null
and empty texts have no chunks, and shorter ones than ``MIN_PASSAGE`` no units;
documents with a null identifier are left out, as nothing could refer to them;
repetitions within one document do not count. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.staging import Workspace
from basketry.llm.text_hashing import BYTE_CODES, bounded_slices, mix, powers

SURROUNDINGS = 12
MIN_PASSAGE = 100
MAX_COMMON = 1000
GEAR_BYTES = 16
_SPACED = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_GEAR = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)


def gear_hash(codes: np.ndarray) -> np.ndarray:
    """At each byte, the rolling hash h = 2h + code modulo 2**32 over the last ``GEAR_BYTES`` codes."""
    total, width = codes.copy(), 1
    while width < GEAR_BYTES:
        total[width:] += total[:-width] << np.uint32(width)
        width *= 2
    return total


def chunk_ends(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all chunks in the joined texts, and how many each text has.

    Chunks end after bytes with the lowest hash around them, and where their text ends.
    While hashing, a gap as wide as the hash keeps neighbouring texts apart.
    """
    sizes = np.array([len(t) for t in texts])
    content = np.frombuffer((b"\0" * GEAR_BYTES).join([*texts, b""]), np.uint8)
    inside = np.repeat(np.tile([True, False], len(texts)), np.column_stack((sizes, np.full(len(texts), GEAR_BYTES))).ravel())
    hashes = np.where(inside, gear_hash(np.where(inside, _GEAR[content], np.uint32(0))), np.iinfo(np.uint32).max)
    lowest, width, wanted = np.pad(hashes, SURROUNDINGS, constant_values=np.iinfo(np.uint32).max), 1, 2 * SURROUNDINGS + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    last = (hashes == lowest)[inside]
    text_ends = np.cumsum(sizes)
    last[text_ends[sizes > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    return ends, np.diff(np.searchsorted(ends, text_ends, "right"), prepend=0)


def digests(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of the bytes of each range; ranges may overlap."""
    up, down = powers(len(content))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[content] * up)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches):
        texts = [(x or b"").lower().translate(_SPACED) for x in batch.column("text").cast(pa.binary()).to_pylist()]
        content = np.frombuffer(b"".join(texts), np.uint8)
        if not len(content):
            continue
        borders, counts = chunk_ends(texts)
        text_ends = np.cumsum([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), counts)
        starts = np.concatenate(([0], borders[:-1]))
        whole = starts + MIN_PASSAGE <= text_ends[owner]
        starts, owner = starts[whole], owner[whole]
        ends = borders[np.searchsorted(borders, starts + MIN_PASSAGE)]
        begins = text_ends[owner] - np.array([len(t) for t in texts])[owner]
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests(content, starts, ends).view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
             pa.array(starts - begins, pa.int32()), pa.array(ends - begins, pa.int32())],
            ["digest", "doc_id", "start", "end"])


def _with_originals(digest: np.ndarray, original: np.ndarray):
    """Units whose digest is among the given sorted ones, with the originals of these; all others have none."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unit_rows(batches):
            own = batch.column("digest").to_numpy()
            at = np.minimum(np.searchsorted(digest, own), max(len(digest) - 1, 0))
            known = digest[at] == own if len(digest) else np.zeros(len(own), bool)
            yield batch.append_column("original_id", pa.array(original[at] if len(digest) else own, mask=~known))

    return find


def units(docs: DataFrame, common: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.int64), np.empty(0, np.int64))) -> DataFrame:
    """``(digest, doc_id, start, end, original_id)``: from each chunk on, the fewest that make ``MIN_PASSAGE`` bytes.

    ``start`` and ``end`` are byte positions. ``original_id`` comes from ``common``,
    sorted digests and their originals, and is null for all other units.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.where("doc_id IS NOT NULL").mapInArrow(
        _with_originals(*common), "digest long, doc_id long, start int, end int, original_id long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end, original_id)``: passages whose text occurs in an earlier document.

    ``start`` and ``end`` are byte positions in the text; ``original_id`` is the
    document that holds the passage first. Passages with different originals may overlap.
    """
    originals = Workspace(docs.sparkSession, "passages").store(
        units(docs).groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .where("original_id < last").select("digest", "original_id", "n"))
    # No more than MAX_COMMON digests can each have that share of all occurrences.
    share = (originals.agg(F.sum("n")).first()[0] or 0) / MAX_COMMON
    common = originals.where(F.col("n") > share).orderBy("digest").select("digest", "original_id").toArrow()
    cut = units(docs, tuple(common.column(name).to_numpy() for name in ("digest", "original_id")))
    rare = (cut.where("original_id IS NULL").drop("original_id")
            .join(originals.where(F.col("n") <= share).select("digest", "original_id").hint("merge"), "digest"))
    copies = cut.where("original_id IS NOT NULL").unionByName(rare).where("doc_id != original_id")
    ordered = Window.partitionBy("doc_id", "original_id").orderBy("start", "end")
    opens = F.col("start") > F.coalesce(F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (copies.select("doc_id", "original_id", "start", "end", opens.cast("int").alias("opens"))
            .withColumn("run", F.sum("opens").over(ordered))
            .groupBy("doc_id", "original_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc_id", "start", "end", "original_id"))
