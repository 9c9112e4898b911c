"""Byte-level BPE with a sentencepiece model built straight from a rank file.

A rank file lists every token's bytes with its merge rank. The model's pieces
are those tokens with each byte mapped to one printable character, scored by
the negative rank, so sentencepiece merges in rank order; normalisation is the
identity and piece numbers equal ranks. Texts are first cut by a split pattern
and each distinct part is encoded once per task. Decoding maps numbers back to
bytes.

Odd input: a null text is empty and encodes to no ids; null ids decode to no
bytes. Other columns pass through, whatever their names.
"""

from __future__ import annotations

import base64
import functools
import itertools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from basketry.llm.text_hashing import bounded_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PARTS = 100_000
SLICE_IDS = 1 << 18
SLICE_BYTES = 1 << 20


def byte_characters() -> list[str]:
    """One printable character for each byte value; none is white space."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank; ranks must run from 0 without a gap."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"ranks of {path} are not 0 to {len(tokens) - 1}")
    return [tokens[rank] for rank in range(len(tokens))]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece numbers are the ranks of ``tokens``."""
    mapped = byte_characters()
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(mapped[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=-float(len(tokens)), type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes]):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self._split = regex.compile(SPLIT_PATTERN)
        self._map = dict(enumerate(byte_characters()))
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Encode parts not met before and keep their ids."""
        encoded = self._model.encode([p.encode().decode("latin-1").translate(self._map) for p in parts],
                                     num_threads=1)
        ends = np.cumsum([len(ids) for ids in encoded]) + self._ends[-1]
        self._known.update(zip(parts, range(len(self._known), len(self._known) + len(parts)), strict=True))
        self._ids = np.concatenate((self._ids, np.fromiter(itertools.chain.from_iterable(encoded), np.int32)))
        self._ends = np.concatenate((self._ends, ends))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        parts: list[str] = []
        stops = [0]
        for text in texts:
            parts += self._split.findall(text)
            stops.append(len(parts))
        if len(self._known) > CACHED_PARTS:
            self._forget()
        if new := list(set(parts).difference(self._known)):
            self._learn(new)
        known = np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))
        lengths = self._ends[known + 1] - self._ends[known]
        totals = np.concatenate(([0], np.cumsum(lengths)))[stops]
        return gather(self._ids, self._ends[known], lengths), np.diff(totals)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in one array, and the number of bytes before each id and after the last."""
        lengths = self._lengths[ids]
        return gather(self._bytes, self._starts[ids], lengths), np.concatenate(([0], np.cumsum(lengths)))


@functools.cache
def _codec(file_name: str) -> ByteBpe:
    return ByteBpe(read_ranks(SparkFiles.get(file_name)))


def _encode_array(codec: ByteBpe, texts: pa.Array) -> pa.Array:
    """Encode texts in slices of bounded size, so that one batch of long texts needs little memory."""
    column = pa.RecordBatch.from_arrays([texts], ["text"])
    ids, lengths = zip(*(codec.encode([x or "" for x in part.column(0).to_pylist()])
                         for part in bounded_slices([column], max_bytes=SLICE_BYTES)), strict=True)
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))


def _decode_array(codec: ByteBpe, rows: pa.Array) -> pa.Array:
    """Decode rows of ids in slices of about ``SLICE_IDS`` ids, or one row."""
    sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
    ends, start, decoded = np.cumsum(sizes, dtype=np.int64), 0, [pa.array([], pa.binary())]
    while start < len(rows):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_IDS, "right")))
        ids = rows.slice(start, stop - start).flatten()
        content, byte_ends = codec.decode(ids.drop_null().to_numpy())
        present = np.concatenate(([0], np.cumsum(ids.is_valid().to_numpy(zero_copy_only=False))))
        offsets = byte_ends[present[np.concatenate(([0], ends[start:stop] - done))]].astype(np.int32)
        decoded.append(pa.Array.from_buffers(pa.binary(), stop - start,
                                             [None, pa.py_buffer(offsets), pa.py_buffer(content)]))
        start = stop
    return pa.concat_arrays(decoded)


class Tokenizer:
    """Column expressions that encode and decode with one rank file.

    Spark sends the file to every executor; ``rank_file`` is a path that the driver can read, or a URL.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        spark.sparkContext.addFile(rank_file)
        self._name = Path(rank_file).name

    def encode(self, text: Column) -> Column:
        """``array<int>``: the ids of ``text``."""
        name = self._name

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield _encode_array(_codec(name), texts) if len(texts) else pa.array([], pa.list_(pa.int32()))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """``binary``: the bytes that ``ids`` stand for."""
        name = self._name

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in batches:
                yield _decode_array(_codec(name), rows)

        return decode(ids)

    def round_trips(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, n_tokens, ids, restored)``: ids of every text, and whether decoding them gives it back.

        Encodes and decodes in one pass, a slice of texts at a time.
        """
        name = self._name

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = _codec(name)
            for part in bounded_slices(batches, max_bytes=SLICE_BYTES):
                texts = part.column("text")
                ids = _encode_array(codec, texts)
                restored = pc.equal(_decode_array(codec, ids), pc.fill_null(texts.cast(pa.binary()), b""))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.list_value_length(ids), ids, restored],
                    ["doc_id", "n_tokens", "ids", "restored"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
            code, f"doc_id {kind}, n_tokens int, ids array<int>, restored boolean")
