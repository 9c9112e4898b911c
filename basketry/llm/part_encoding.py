"""Encoding batches of texts with a tokenizer, each distinct part of them once.

Both tokenizers here cut a text into parts and merge bytes or characters within
a part only, so a part has the same ids wherever it stands. A batch of texts is
one byte buffer; its parts are found and hashed with array operations, and the
tokenizer library only sees parts that a process has not met before. Every text
is then compared with the bytes its ids stand for, and encoded directly if they
differ, so a hash collision cannot change a result.
"""

from __future__ import annotations

import functools
import itertools
import unicodedata
from typing import NamedTuple

import numpy as np
import sentencepiece
from pyspark import SparkFiles
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from basketry.llm.byte_bpe import byte_characters, gather
from basketry.llm.text_hashing import BYTE_CODES, mix, powers

CACHED_PARTS = 1_000_000
_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)
# Code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class Encoded(NamedTuple):
    """Ids of a batch of texts and their lengths in bytes; text i owns ``first[i]:first[i + 1]``.

    ``exact`` tells which texts the ids give back byte by byte.
    """

    ids: np.ndarray
    widths: np.ndarray
    first: np.ndarray
    exact: np.ndarray


@functools.cache
def _character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    by_category = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((by_category.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.int8)
    table[_WHITE_SPACE] = _SPACE
    return table


def _word_parts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which characters start a part: runs of letters, numbers, other signs or white space.

    One space before a run belongs to it, and an apostrophe with s, t, m, d, re,
    ve or ll is a part of its own. ``ends`` are the positions after each text.
    """
    kinds = _character_classes()[codes]
    kinds[ends] = _END
    starts = np.diff(kinds, prepend=np.int8(_END)) != 0
    follows = np.flatnonzero(starts & (kinds != _END))
    follows = follows[follows > 0]
    follows = follows[kinds[follows - 1] == _SPACE]
    starts[follows - 1] = True
    starts[follows[codes[follows - 1] == 32]] = False
    padded = np.concatenate((codes, np.zeros(3, codes.dtype)))
    quotes = np.flatnonzero(starts & (codes == ord("'")))
    after, second = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(after, [ord(c) for c in "stmd"])
    long = (((after == ord("r")) | (after == ord("v"))) & (second == ord("e"))) | (
        (after == ord("l")) & (second == ord("l")))
    for chosen, width in ((quotes[short], 2), (quotes[long], 3)):
        starts[chosen + 1] = False
        rest = chosen + width
        starts[rest[kinds[rest] == _LETTER]] = True
    starts[ends] = False
    return starts


def _spaced_parts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which characters start a part: the first space of each run, and each text's first character."""
    starts = codes == 32
    starts[1:] &= codes[:-1] != 32
    begins = np.concatenate(([0], ends[:-1] + 1))
    starts[begins] = True
    starts[ends] = False
    return starts


class PartEncoder:
    """Encodes texts part by part; subclasses say how parts are cut and encoded."""

    def __init__(self, token_bytes: list[bytes]):
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._widths = np.array([len(t) for t in token_bytes])
        self._begins = np.cumsum(self._widths) - self._widths
        self._forget()

    @property
    def size(self) -> int:
        """The number of ids."""
        return len(self._widths)

    def widths(self, ids: np.ndarray) -> np.ndarray:
        """How many bytes each of ``ids`` stands for."""
        return self._widths[ids]

    def _cut(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        """Ids of parts that :meth:`_cut` gives."""
        raise NotImplementedError

    def encode_text(self, text: str) -> list[int]:
        """Ids of one whole text, as the tokenizer library gives them."""
        raise NotImplementedError

    def _forget(self) -> None:
        self._keys, self._places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._ids, self._ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, parts: list[str]) -> None:
        encoded = self._encode_parts(parts)
        places = np.arange(len(self._ends) - 1, len(self._ends) - 1 + len(parts))
        self._ends = np.concatenate((self._ends, self._ends[-1] + np.cumsum([len(ids) for ids in encoded])))
        self._ids = np.concatenate((self._ids, np.fromiter(itertools.chain.from_iterable(encoded), np.int32)))
        at = np.searchsorted(self._keys, keys)
        self._keys, self._places = np.insert(self._keys, at, keys), np.insert(self._places, at, places)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``keys`` stand among the known ones, and which of them are known."""
        at = np.minimum(np.searchsorted(self._keys, keys), max(0, len(self._keys) - 1))
        return at, (self._keys[at] == keys) if len(self._keys) else np.zeros(len(keys), bool)

    def encode(self, texts: list[str]) -> Encoded:
        """Ids of all texts, one text after another."""
        if not any(texts):
            return Encoded(np.empty(0, np.int32), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64),
                           np.ones(len(texts), bool))
        joined = "\n".join([*texts, ""])
        buffer = np.frombuffer(joined.encode(), np.uint8)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        places = np.flatnonzero(self._cut(codes, ends))
        if len(codes) == len(buffer):
            starts, text_ends = places, ends
        else:
            offsets = np.flatnonzero((buffer & 0xC0) != 0x80)
            starts, text_ends = offsets[places], offsets[ends]
        up, down = powers(len(buffer))
        terms = BYTE_CODES[buffer] * up
        terms[text_ends] = 0
        keys, example, part = np.unique(mix(np.add.reduceat(terms, starts) * down[starts]),
                                        return_index=True, return_inverse=True)
        if len(self._keys) > CACHED_PARTS:
            self._forget()
        _, known = self._find(keys)
        if not known.all():
            stops = np.minimum(np.append(starts[1:], len(buffer)), text_ends[np.searchsorted(text_ends, starts)])
            raw, new = buffer.tobytes(), example[~known]
            self._learn(keys[~known], [raw[a:b].decode() for a, b in zip(starts[new], stops[new], strict=True)])
        place = self._places[self._find(keys)[0]][part]
        lengths = self._ends[place + 1] - self._ends[place]
        ids = gather(self._ids, self._ends[place], lengths)
        first = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.searchsorted(starts, text_ends)))]
        return self._confirmed(texts, buffer, text_ends, ids, first)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for."""
        return gather(self._bytes, self._begins[ids], self._widths[ids])

    def _confirmed(self, texts: list[str], buffer: np.ndarray, text_ends: np.ndarray,
                   ids: np.ndarray, first: np.ndarray) -> Encoded:
        """Encode those texts anew whose ids do not give their bytes back."""
        kept = np.ones(len(buffer), bool)
        kept[text_ends] = False
        decoded, wanted = self.decode(ids), buffer[kept]
        if len(decoded) == len(wanted) and (decoded == wanted).all():
            return Encoded(ids, self._widths[ids], first, np.ones(len(texts), bool))
        pieces, exact = [], np.ones(len(texts), bool)
        for k, text in enumerate(texts):
            own = ids[first[k]:first[k + 1]]
            if self.decode(own).tobytes() != text.encode():
                own = np.array(self.encode_text(text), np.int32)
                exact[k] = self.decode(own).tobytes() == text.encode()
            pieces.append(own)
        ids = np.concatenate(pieces)
        return Encoded(ids, self._widths[ids], np.concatenate(([0], np.cumsum([len(p) for p in pieces]))), exact)


class ByteLevelEncoder(PartEncoder):
    """Ids of a byte-level BPE tokenizer file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._map = dict(enumerate(byte_characters()))
        values = {c: b for b, c in self._map.items()}
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        tokens = [self._tokenizer.id_to_token(k) or "" for k in range(size)]
        super().__init__([bytes(values[c] for c in t) if all(c in values for c in t) else t.encode() for t in tokens])

    def _cut(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _word_parts(codes, ends)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        mapped = (p.encode().decode("latin-1").translate(self._map) for p in parts)
        return [[token.id for token in self._model.tokenize(p)] for p in mapped]

    def encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class PieceEncoder(PartEncoder):
    """Ids of a sentencepiece BPE model whose pieces have white space only in front.

    Texts must come with the space that the model would add in front of them.
    """

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if any("▁" in p.piece.lstrip("▁") for p in model.pieces):
            raise ValueError(f"{path} has pieces that span words")
        model.normalizer_spec.add_dummy_prefix = False
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        super().__init__([bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode()
                          for p in model.pieces])

    def _cut(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _spaced_parts(codes, ends)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        return self._model.encode(parts, num_threads=1)

    def encode_text(self, text: str) -> list[int]:
        return self._model.encode(text)


@functools.cache
def shipped_encoder(file_name: str) -> PartEncoder:
    """The encoder of a tokenizer file that Spark has sent to this executor."""
    path = SparkFiles.get(file_name)
    return PieceEncoder(path) if file_name.endswith(".model") else ByteLevelEncoder(path)
