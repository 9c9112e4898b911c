"""Token ids in compressed files that give single documents back quickly.

A file holds one independent zstandard frame for each document: its ids as
little-endian unsigned 32-bit integers, an end id last. Two skippable frames
follow. The first lists the documents' identifiers, the second is a seek table
in the layout of zstandard's seekable format: compressed size, decompressed
size and checksum (the low half of XXH64) of every frame before it. So any
zstandard tool reads a file as one stream of ids, and a reader that wants a few
documents fetches the table and their frames only.

Documents are written in ascending ``doc_id`` order, across files as well.
Tasks write files under names of their own and report them; the stored list of
reported files says which count, so a task that was lost or ran twice leaves
only an unlisted file. The folder must be one that Arrow's file systems open,
such as a shared mount, HDFS or an object store.

Odd input: a null text is empty and has the end id only. A null ``doc_id``
comes first and reads back as null; rows that share a ``doc_id`` are ordered by
text. Extra columns are ignored. An empty table gives an empty list of files.
"""

from __future__ import annotations

import functools
import struct
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.part_encoding import shipped_encoder
from basketry.llm.text_hashing import bounded_slices

FILE_BYTES = 256 << 20
SLICE_BYTES = 1 << 20
FILE_LIST = "files"
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HEADER, _FOOTER = struct.Struct("<II"), struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80
_NO_ID = np.iinfo(np.int64).min
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FILE_SCHEMA = "path string, part int, number int, first_id long, last_id long, documents long, n_ids long"
_FILE_ARROW = pa.schema([("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                         *((name, pa.int64()) for name in ("first_id", "last_id", "documents", "n_ids"))])
_ROW_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class _Writer:
    """One file of frames; entries and identifiers are kept until it is closed."""

    def __init__(self, folder: str, number: int):
        self.path, self.number = f"{folder}/{uuid.uuid4().hex}.ids.zst", number
        system, name = FileSystem.from_uri(self.path)
        system.create_dir(str(Path(name).parent))
        self._file = system.open_output_stream(name, compression=None)
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int] = []
        self.written = 0

    def add(self, doc_id: int | None, content: bytes, frame: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self._ids.append(_NO_ID if doc_id is None else doc_id)
        self.written += len(frame)

    def close(self) -> dict:
        """Write identifiers and seek table; describe the file."""
        listed = np.array(self._ids, "<i8").tobytes()
        self._file.write(_HEADER.pack(_SKIPPABLE, len(listed)) + listed)
        entries = np.array([*self._entries, (_HEADER.size + len(listed), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], _ENTRY)
        table = entries.tobytes() + _FOOTER.pack(len(entries), _HAS_CHECKSUMS, _SEEKABLE)
        self._file.write(_HEADER.pack(_SEEK_TABLE, len(table)) + table)
        self._file.close()
        return {"path": self.path, "part": TaskContext.get().partitionId(), "number": self.number,
                "first_id": self._ids[0], "last_id": self._ids[-1], "documents": len(self._ids),
                "n_ids": int(entries["size"].sum(dtype=np.int64)) // 4}


def _write_partition(folder: str, tokenizer: str, end_id: int, file_bytes: int,
                     batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode one partition's documents into files; one row for each file."""
    encoder, compressor = shipped_encoder(tokenizer), zstandard.ZstdCompressor(level=3)
    writer, files = None, []
    for batch in bounded_slices(batches, max_bytes=SLICE_BYTES):
        encoded = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
        ends = np.insert(encoded.ids.astype("<u4"), encoded.first[1:], end_id)
        bounds = (encoded.first + np.arange(len(encoded.first))).tolist()
        for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            writer = writer or _Writer(folder, len(files))
            content = ends[bounds[k]:bounds[k + 1]].tobytes()
            writer.add(doc_id, content, compressor.compress(content))
            if writer.written >= file_bytes:
                files.append(writer.close())
                writer = None
    if writer:
        files.append(writer.close())
    if files:
        yield pa.RecordBatch.from_pylist(files, _FILE_ARROW)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files under ``folder``; the list of these files.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library.
    Texts cross one shuffle, by ranges of ``doc_id``.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    root = folder.rstrip("/")
    ordered = (docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")
               .select("doc_id", "text"))
    write = functools.partial(_write_partition, f"{root}/parts", Path(tokenizer_file).name, end_id, file_bytes)
    ordered.mapInArrow(write, _FILE_SCHEMA).write.parquet(f"{root}/{FILE_LIST}")
    return token_files(docs, root)


def token_files(session_of: DataFrame, folder: str) -> DataFrame:
    """The files under ``folder``, with ``start``: how many ids all files before one hold."""
    listed = session_of.sparkSession.read.schema(_FILE_SCHEMA).parquet(f"{folder.rstrip('/')}/{FILE_LIST}")
    # One row a file, each of up to FILE_BYTES, so a single task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return listed.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))


class _Contents(NamedTuple):
    """What a file holds, from its last two frames."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray


def _read_contents(file: pa.NativeFile) -> _Contents:
    end = file.size()
    count, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, end - _FOOTER.size))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    table = count * _ENTRY.itemsize
    entries = np.frombuffer(file.read_at(table, end - _FOOTER.size - table), _ENTRY)
    offsets = np.concatenate(([0], np.cumsum(entries["packed"], dtype=np.int64)))
    doc_ids = np.frombuffer(file.read_at(8 * (count - 1), int(offsets[-2]) + _HEADER.size), "<i8")
    return _Contents(doc_ids, offsets, entries[:-1])


def _runs(chosen: np.ndarray, contents: _Contents) -> Iterator[np.ndarray]:
    """Neighbouring frames among ``chosen``, about ``SLICE_BYTES`` of ids at a time."""
    first = 0
    sizes = np.cumsum(contents.entries["size"][chosen], dtype=np.int64)
    for k in range(1, len(chosen) + 1):
        before = sizes[first - 1] if first else 0
        if k == len(chosen) or chosen[k] != chosen[k - 1] + 1 or sizes[k] - before > SLICE_BYTES:
            yield chosen[first:k]
            first = k


def _read_files(wanted: frozenset[int] | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for path, start in ((row["path"], row["start"]) for batch in batches for row in batch.to_pylist()):
        system, name = FileSystem.from_uri(path)
        with system.open_input_file(name) as file:
            contents = _read_contents(file)
            starts = start + (np.cumsum(contents.entries["size"], dtype=np.int64) - contents.entries["size"]) // 4
            chosen = np.arange(len(contents.doc_ids))
            if wanted is not None:
                chosen = chosen[np.isin(contents.doc_ids, list(wanted))]
            for run in _runs(chosen, contents):
                begin = int(contents.offsets[run[0]])
                packed = file.read_at(int(contents.offsets[run[-1] + 1]) - begin, begin)
                texts = []
                for k in run:
                    at = int(contents.offsets[k]) - begin
                    content = decompressor.decompress(packed[at:at + int(contents.entries["packed"][k])])
                    if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != contents.entries["checksum"][k]:
                        raise ValueError(f"frame {k} of {path} is damaged")
                    texts.append(content)
                doc_ids = contents.doc_ids[run]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(starts[run]),
                     pa.array(contents.entries["size"][run].astype(np.int64) // 4), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(files: DataFrame, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents in ``files``, or of those named.

    ``start`` counts the ids of all documents before, and ``ids`` holds
    little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``).
    With ``doc_ids``, other files are not opened and other frames not decompressed.
    """
    wanted = None
    if doc_ids is not None:
        wanted = frozenset(doc_ids)
        files = files.where(F.exists(F.array(*[F.lit(k).cast("long") for k in wanted]).cast("array<long>"),
                                     lambda k: k.between(F.col("first_id"), F.col("last_id"))))
    spread = files.select("path", "start").repartitionByRange(max(1, files.count()), "start")
    return spread.mapInArrow(functools.partial(_read_files, wanted), _ROW_SCHEMA)
