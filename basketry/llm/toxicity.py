"""Toxicity scores from a linear-chain conditional random field over words.

Document labels are turned into token labels: a word counts as toxic in a toxic
document when it, or its beginning, occurs almost only in toxic documents. The
CRF learns weights for whole words and word beginnings and for moves between
clean and toxic tokens. Forward-backward gives each word's probability of being
toxic. A document's score is a logistic function of those marginals, and words
above one half are its offending spans.

Scores depend on the text alone. Odd input: null and empty texts, and texts
without words, get the score of a document without toxic words; null labels are
ignored; repeated labels count once per row; rows are scored independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text_hashing import BYTE_CODES, Words, bounded_slices, hash_words, mix, powers

TRAINING_DOCUMENTS = 3000
# The highest score of a model that has learnt nothing.
UNTOLD_SCORE = 0.1
TRAINING_CHARS = 6000
BEGINNINGS = (4, 5, 6, 7, 8, 10)
MIN_DOCUMENTS = 8
MIN_SHARE = 0.02
MIN_PRECISION = 0.9
SLICE_BYTES = 1 << 18
_LETTERS = np.zeros(256, bool)
_LETTERS[np.r_[ord("a"):ord("z") + 1, 128:256]] = True


def _features(words: Words) -> np.ndarray:
    """(words, features): hashes of the word and of its beginnings; 0 where the word is shorter."""
    up, _ = powers(max(BEGINNINGS))
    total, columns = np.zeros(len(words.starts), np.uint64), [words.hashes]
    sizes = words.ends - words.starts
    for k in range(max(BEGINNINGS)):
        at = np.minimum(words.starts + k, len(words.buffer) - 1)
        total += BYTE_CODES[words.buffer[at]] * up[k]
        if k + 1 in BEGINNINGS:
            columns.append(np.where(sizes > k, mix(total + np.uint64(k + 1)), np.uint64(0)))
    return np.stack(columns, axis=1)


def _read_words(texts: list[str]) -> Words:
    return hash_words([x.lower().encode() for x in texts], _LETTERS)


def _lookup(keys: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``features`` holds one of the sorted ``keys``: rows, and positions in ``keys``.

    A table over 16 bits of the hash passes over nearly all others first.
    """
    likely = np.zeros(1 << 16, bool)
    likely[keys & np.uint64(0xFFFF)] = True
    rows, columns = np.nonzero(likely[features & np.uint64(0xFFFF)])
    found = features[rows, columns]
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    right = keys[at] == found
    return rows[right], at[right]


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores`` is the log-odds of toxic for each token, sequence i owns tokens
    ``first[i]:first[i + 1]`` and ``moves`` are log weights of (from, to).
    Returns each token's probability of being toxic, and the expected number of
    each move. With two tags, one ratio (toxic to clean) per token carries each
    message. Tokens are laid out by position, longest sequence first, so that a
    step reads one slice and touches only sequences that are still going.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begins, longest = first[:-1][order], int(sizes.max(initial=0))
    live = np.searchsorted(-sizes[order], -np.arange(longest), "left")
    ends = np.cumsum(live)
    rank = np.arange(len(scores)) - np.repeat(ends - live, live)
    token = begins[rank] + np.repeat(np.arange(longest), live)
    (w00, w01), (w10, w11) = np.exp(moves)
    odds = np.exp(np.clip(scores[token], -30, 30))
    ahead, behind = odds.copy(), np.ones(len(scores))
    slices = list(zip((ends - live).tolist(), ends.tolist(), live.tolist(), strict=True))
    for (last, _, _), (begin, end, n) in zip(slices, slices[1:], strict=False):
        before = ahead[last:last + n]
        ahead[begin:end] *= (w01 + w11 * before) / (w00 + w10 * before)
    for (last, _, _), (begin, end, n) in zip(slices[-2::-1], slices[:0:-1], strict=True):
        after = odds[begin:end] * behind[begin:end]
        behind[last:last + n] = (w10 + w11 * after) / (w00 + w01 * after)
    later = np.arange(live[0] if longest else 0, len(scores))
    f = ahead[later - np.repeat(live[:-1], live[1:])]
    b = odds[later] * behind[later]
    total = w00 + w01 * b + w10 * f + w11 * f * b
    expected = np.array([[np.sum(w00 / total), np.sum(w01 * b / total)],
                         [np.sum(w10 * f / total), np.sum(w11 * f * b / total)]])
    toxic = np.empty(len(scores))
    toxic[token] = ahead * behind / (1 + ahead * behind)
    return toxic, expected


@dataclass
class ToxicityModel:
    """CRF weights by feature hash, moves between tags, and the weights of the document score."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray

    def _emissions(self, words: Words) -> np.ndarray:
        word, key = _lookup(self.keys, _features(words))
        return np.bincount(word, self.weights[key], len(words.starts)) + self.bias

    def tag(self, texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
        """Words, each word's probability of being toxic, and each text's summary."""
        words = _read_words(texts)
        toxic, _ = marginals(self._emissions(words), words.first, self.moves)
        return words, toxic, _summaries(toxic, words.first)

    def score(self, summaries: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(summaries @ self.document)))


def _summaries(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: 1, the expected number of toxic words as a logarithm, its share, and the highest marginal."""
    total = np.concatenate(([0.0], np.cumsum(toxic)))
    expected, sizes = total[first[1:]] - total[first[:-1]], np.diff(first)
    highest = np.zeros(len(sizes))
    if len(toxic):
        highest[sizes > 0] = np.maximum.reduceat(toxic, first[:-1][sizes > 0])
    share = expected / np.maximum(sizes, 1)
    return np.stack((np.ones(len(sizes)), np.log1p(expected), np.sqrt(np.maximum(share, 0)), highest), axis=1)


def _toxic_tokens(features: np.ndarray, words: Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Telling features (sorted hashes), and which words of toxic texts carry one."""
    owner = np.repeat(np.arange(len(labels)), np.diff(words.first))
    _, example, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    distinct = features[example]
    keys, place = np.unique(distinct, return_inverse=True)
    place = place.reshape(distinct.shape)
    held = np.unique(word * len(labels) + owner)
    seen = np.unique(place[held // len(labels)] * len(labels) + (held % len(labels))[:, None])
    key, text = seen // len(labels), seen % len(labels)
    toxic = np.bincount(key, labels[text], len(keys))
    clean = np.bincount(key, 1 - labels[text], len(keys)) * (labels.sum() / max(1, (1 - labels).sum()))
    telling = (toxic >= max(MIN_DOCUMENTS, MIN_SHARE * labels.sum())) & (toxic >= MIN_PRECISION * (toxic + clean)) & (keys != 0)
    return keys[telling], telling[place].any(axis=1)[word] & (labels[owner] == 1)


def fit(texts: list[str], labels: np.ndarray, steps: int = 25) -> ToxicityModel:
    """Fit the field to texts labelled 1 (toxic) or 0.

    Without labels of both kinds, or without words that tell them apart, every
    text gets the same score, which is below 0.5.
    """
    words = _read_words(texts)
    features = _features(words)
    keys, gold = _toxic_tokens(features, words, labels)
    if not len(keys) or labels.min() == labels.max():
        # Nothing tells toxic texts from others, so none is called toxic.
        share = min((labels.sum() + 0.5) / (len(labels) + 1), UNTOLD_SCORE)
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -8.0, np.zeros((2, 2)),
                             np.array([np.log(share / (1 - share)), 0, 0, 0]))
    token, key = _lookup(keys, features)
    starting = np.zeros(len(gold) + 1, bool)
    starting[words.first] = True
    inside = ~starting[1:-1]
    pairs = np.bincount(2 * gold[:-1][inside] + gold[1:][inside], minlength=4).reshape(2, 2)
    moves = np.log((pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True))
    weights, bias, seen = np.zeros(len(keys)), -2.0, np.bincount(key, minlength=len(keys)) + 1.0
    for _ in range(steps):
        scores = np.bincount(token, weights[key], len(gold)) + bias
        toxic, expected = marginals(scores, words.first, moves)
        error = gold - toxic
        weights += 4 * np.bincount(key, error[token], len(weights)) / seen
        bias += error.sum() / (toxic * (1 - toxic)).sum()
        moves += (pairs - expected) / (pairs.sum(axis=1, keepdims=True) + 1)
    model = ToxicityModel(keys, weights, bias, moves, np.zeros(4))
    _, _, summaries = model.tag(texts)
    for _ in range(40):  # Newton steps of a slightly damped logistic regression
        p = model.score(summaries)
        hessian = (summaries * (p * (1 - p))[:, None]).T @ summaries + 0.1 * np.eye(4)
        model.document = model.document + np.linalg.solve(
            hessian, summaries.T @ (labels - p) - 0.1 * model.document)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to at most ``TRAINING_DOCUMENTS`` labelled documents that are not held out.

    They are the first in the order of a hash of their identifiers, so both classes
    keep their shares. Longer documents than ``TRAINING_CHARS`` are passed over.
    """
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = (docs.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect())
    return fit([r.text or "" for r in rows], np.array([r.toxic for r in rows], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, spans)``: spans are (start, end) byte offsets of offending words in the lower-cased text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, max_bytes=SLICE_BYTES):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            words, toxic, summaries = model.tag(texts)
            hits = np.flatnonzero(toxic >= 0.5)
            begins = np.cumsum([0, *(len(x.lower().encode()) + 1 for x in texts)])
            offsets = np.searchsorted(hits, words.first)
            shift = np.repeat(begins[:-1], np.diff(offsets))
            spans = pa.StructArray.from_arrays([pa.array(words.starts[hits] - shift, pa.int32()),
                                                pa.array(words.ends[hits] - shift, pa.int32())], ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(summaries)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["doc_id", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        score, f"doc_id {kind}, score double, spans array<struct<start:int,end:int>>")


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score alone, as a column expression, for filters that keep whole rows."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            column = pa.RecordBatch.from_arrays([texts], ["text"])
            parts = [model.score(model.tag([x or "" for x in part.column(0).to_pylist()])[2])
                     for part in bounded_slices([column], max_bytes=SLICE_BYTES)]
            yield pa.array(np.concatenate([*parts, np.empty(0)]))

    return score(text)
