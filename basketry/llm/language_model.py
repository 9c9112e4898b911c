"""Cross-entropy difference: does a document read more like a target corpus than like the whole?

Two bigram models share one vocabulary: every word that occurs ``MIN_COUNT`` times
or more, plus a few classes for rarer words by their shape. One model counts the
target corpus, the other all documents. A token's loss difference is its loss
under the target model less its loss under the background model, and a document's
score is the mean over its tokens: the lower, the closer to the target. A
document's own words and word pairs are left out of all counts that score it, as
it would otherwise only be recognised.

Pairs of the most frequent words fit a table of fixed size, which every task gets.
All other pairs are dealt to buckets by hash. A bucket holds every occurrence of
its pairs, so it counts them and scores them at once, and returns sums per
document. Only the vocabulary, with two counts a word, is sent to all tasks.

Odd input: null and empty texts have no tokens and a null score; an empty target
corpus gives zero differences. Rows are scored independently; extra columns are
ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import Workspace
from basketry.llm.text_hashing import Words, bounded_slices, hash_words, mix, word_table

MIN_COUNT = 5
FREQUENT_WORDS = 1000
SHAPES = ("start", "lower", "title", "upper", "digits", "junk", "long", "wide")
BIGRAM_WEIGHT = 0.7
CHUNK_ROWS = 8192
BUCKET_TOKENS = 8_000_000
MIN_BUCKETS = 64
_IN_WORD = word_table()


def _classes() -> np.ndarray:
    """Bit per byte value: 1 lower-case letter, 2 upper-case letter, 4 digit, 8 other ASCII, 16 beyond ASCII."""
    kinds = np.full(256, 8, np.uint8)
    for first, last, bit in (("a", "z", 1), ("A", "Z", 2), ("0", "9", 4)):
        kinds[ord(first):ord(last) + 1] = bit
    kinds[128:] = 16
    kinds[list(b".,;:?'-")] = 0
    return kinds


_CLASSES = _classes()


def _shapes(words: Words) -> np.ndarray:
    """The shape class of each word."""
    if not len(words.hashes):
        return np.empty(0, np.int64)
    sizes = words.ends - words.starts
    kinds = np.bitwise_or.reduceat(np.where(_IN_WORD, _CLASSES, 0)[words.buffer], words.starts)
    opening = _CLASSES[words.buffer[words.starts]]
    return np.select([kinds & 8 > 0, sizes > 24, kinds & 4 > 0, kinds & 16 > 0, kinds == 2,
                      (opening == 2)], [5, 6, 4, 7, 3, 2], 1)


@dataclass
class Vocabulary:
    """Known words by sorted hash, and their entries; the first entries are the shapes, then the most frequent words.

    ``counts`` has a row for all documents and one for the target corpus; entry 0 counts texts.
    Pairs of entries below ``frequent`` are counted in one dense table.
    """

    hashes: np.ndarray
    entries: np.ndarray
    counts: np.ndarray
    frequent: int

    def __len__(self) -> int:
        return self.counts.shape[1]

    def pairs(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """previous * vocabulary size + word for each token, and each text's range; a first token follows entry 0."""
        words = hash_words(texts, _IN_WORD)
        tokens, first = _shapes(words), words.first
        if len(self.hashes) and len(tokens):
            at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
            tokens = np.where(self.hashes[at] == words.hashes, self.entries[at], tokens)
        before = np.concatenate(([0], tokens[:-1]))[:len(tokens)]
        before[first[:-1][first[:-1] < len(tokens)]] = 0
        return before * len(self) + tokens, first

    def own_counts(self, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each token, what its text alone adds to the counts of its word, of the word before, and of all words."""
        sizes = np.diff(first)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        _, at, counts = np.unique(rows * len(self) + pairs % len(self), return_inverse=True, return_counts=True)
        words = counts[at]
        before = np.where(pairs < len(self), 1, np.concatenate(([1], words[:-1]))[:len(words)])
        return np.stack((words, before, sizes[rows])).astype(np.int32)

    def is_frequent(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs // len(self) < self.frequent) & (pairs % len(self) < self.frequent)

    def dense(self, pairs: np.ndarray) -> np.ndarray:
        """Places of frequent pairs in the dense table."""
        return pairs // len(self) * self.frequent + pairs % len(self)

    def differences(self, pairs: np.ndarray, n_all: np.ndarray, n_target: np.ndarray, own: np.ndarray,
                    in_target: np.ndarray) -> np.ndarray:
        """Target loss less background loss of pairs with these counts, which leave out the text they are in.

        ``own`` is what that text adds to the other counts, and ``in_target`` whether it is in the target corpus.
        """
        if not self.counts[1].any():
            return np.zeros(len(pairs))
        before, words = np.divmod(pairs, len(self))
        losses = []
        for n, total, counted in ((n_all, self.counts[0], 1), (n_target, self.counts[1], in_target)):
            of_word, of_before, of_all = own * counted
            share = ((np.maximum(total[words] - of_word, 0) + 0.5)
                     / (total[1:].sum(dtype=float) - of_all + 0.5 * (len(self) - 1)))
            losses.append(_losses(n, np.maximum(total[before] - of_before, 0), share))
        return losses[1] - losses[0]


def _losses(together: np.ndarray, before: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Negative log probability: the pair's part of its first word's count and the second word's share, interpolated."""
    weight = BIGRAM_WEIGHT * before / (before + 5)
    return -np.log(weight * together / np.maximum(before, 1) + (1 - weight) * share)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]


def _per_token(batch: pa.RecordBatch, name: str, first: np.ndarray) -> np.ndarray:
    return np.repeat(batch.column(name).to_numpy(zero_copy_only=False), np.diff(first))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per word, and per shape with a null word; shape 0 counts texts."""
    for batch in bounded_slices(batches):
        words = hash_words(_texts(batch), _IN_WORD)
        target, shapes = _per_token(batch, "is_target", words.first), _shapes(words)
        hashes, at, own = np.unique(words.hashes, return_index=True, return_inverse=True)
        filled = np.diff(words.first) > 0
        totals = np.bincount(shapes, minlength=len(SHAPES)), np.bincount(shapes[target], minlength=len(SHAPES))
        for total, texts in zip(totals, (filled, filled & batch.column("is_target").to_numpy(zero_copy_only=False)), strict=True):
            total[0] = texts.sum()
        counts = np.bincount(own, minlength=len(hashes)), np.bincount(own[target], minlength=len(hashes))
        word = pa.array(np.concatenate((np.zeros(len(SHAPES), np.int64), hashes.view(np.int64))),
                        mask=np.arange(len(SHAPES) + len(hashes)) < len(SHAPES))
        yield pa.RecordBatch.from_arrays(
            [word, pa.array(np.concatenate((np.arange(len(SHAPES)), shapes[at])), pa.int32()),
             *(pa.array(np.concatenate(x), pa.int64()) for x in zip(totals, counts, strict=True))],
            ["word", "shape", "n_all", "n_target"])


def learn_vocabulary(docs: DataFrame, frequent: int = FREQUENT_WORDS) -> Vocabulary:
    """All words with ``MIN_COUNT`` occurrences; ``docs`` has a boolean ``is_target``."""
    counts = (docs.select("text", "is_target").mapInArrow(_word_counts, "word long, shape int, n_all long, n_target long")
              .groupBy("word", "shape").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target"))
              .where((F.col("n_all") >= MIN_COUNT) | F.col("word").isNull()).toArrow())
    shape, *numbers = (counts.column(name).to_numpy() for name in ("shape", "n_all", "n_target"))
    known = counts.column("word").is_valid().to_numpy()
    hashes = pc.fill_null(counts.column("word"), 0).to_numpy()[known].view(np.uint64)
    order = np.lexsort((hashes, -numbers[0][known]))
    rarer = [np.bincount(shape[~known], n[~known], len(SHAPES)) - np.bincount(shape[known], n[known], len(SHAPES))
             for n in numbers]
    entries = np.empty(len(order), np.int32)
    entries[order] = np.arange(len(order)) + len(SHAPES)
    place = np.argsort(hashes)
    return Vocabulary(hashes[place], entries[place],
                      np.array([np.concatenate((r, n[known][order])) for r, n in zip(rarer, numbers, strict=True)], np.float32),
                      len(SHAPES) + min(frequent, len(order)))


def _frequent_counts(docs: DataFrame, shared) -> np.ndarray:
    """Counts of the pairs of frequent words, for all documents and for the target corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        sums = np.zeros((2, vocabulary.frequent ** 2), np.int64)
        for batch in bounded_slices(batches):
            pairs, first = vocabulary.pairs(_texts(batch))
            chosen, target = vocabulary.is_frequent(pairs), _per_token(batch, "is_target", first)
            sums[0] += np.bincount(vocabulary.dense(pairs[chosen]), minlength=sums.shape[1])
            sums[1] += np.bincount(vocabulary.dense(pairs[chosen & target]), minlength=sums.shape[1])
        seen = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(x[seen]) for x in sums)],
                                         ["pair", "n_all", "n_target"])

    summed = (docs.select("text", "is_target").mapInArrow(count, "pair int, n_all long, n_target long")
              .groupBy("pair").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).toArrow())
    counts = np.zeros((2, shared.value.frequent ** 2), np.int32)
    for k, name in enumerate(("n_all", "n_target")):
        counts[k, summed.column("pair").to_numpy()] = summed.column(name).to_numpy()
    return counts


def _row_sums(vocabulary: Vocabulary, pairs: np.ndarray, rows: np.ndarray, target: np.ndarray, own: np.ndarray,
              dense: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order, and the sum of their tokens' loss differences.

    Counts come from the ``dense`` table, or else from the given pairs, which then are all there are.
    ``own`` holds the :meth:`Vocabulary.own_counts` of each pair.
    """
    if not len(pairs):
        return rows, np.empty(0)
    order = np.lexsort((rows, pairs))
    pairs, rows, target = pairs[order], rows[order], target[order]
    new_pair = np.diff(pairs, prepend=-1) != 0
    at = np.flatnonzero(new_pair | (np.diff(rows, prepend=-1) != 0))
    together = np.diff(at, append=len(pairs))
    if dense is None:
        number = np.cumsum(new_pair) - 1
        n_all, n_target = np.bincount(number)[number[at]], np.bincount(number, target)[number[at]]
    else:
        n_all, n_target = dense[:, vocabulary.dense(pairs[at])]
    values = together * vocabulary.differences(pairs[at], n_all - together, n_target - together * target[at],
                                               own[:, order[at]], target[at])
    found, place = np.unique(rows[at], return_inverse=True)
    return found, np.bincount(place, values)


def _lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, kind))


def _narrow(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each record's counts as bytes, of the smallest integer type that holds them all."""
    records = (values[a:b] for a, b in itertools.pairwise([*starts, len(values)]))
    return pa.array([x.astype(np.min_scalar_type(x.max())).tobytes() for x in records], pa.binary())


def _widen(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """All counts that :func:`_narrow` stored in records of these sizes."""
    return np.concatenate([np.frombuffer(x, f"u{len(x) // n}") for x, n in zip(column.to_pylist(), sizes, strict=True)])


def _text_starts(at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a record's tokens pass on to another text."""
    new = np.diff(at, prepend=-1) != 0
    new[starts] = True
    return new


def _rare_pairs(shared, buckets: int):
    """Pairs outside the dense table, packed by bucket and chunk of rows; ``at`` is twice the row's place, plus 1 for targets."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in bounded_slices(batches):
            pairs, first = vocabulary.pairs(_texts(batch))
            rare = np.flatnonzero(~vocabulary.is_frequent(pairs))
            bucket = (mix(pairs[rare].astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            chunk, place = np.divmod(_per_token(batch, "row", first)[rare], CHUNK_ROWS)
            order = np.lexsort((chunk, bucket))
            bucket, chunk = bucket[order], chunk[order]
            starts = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(chunk, prepend=-1) != 0))
            at = 2 * place + _per_token(batch, "is_target", first)[rare]
            at = at[order].astype(np.int16)
            of_word, of_before, of_text = vocabulary.own_counts(pairs, first)[:, rare[order]]
            new_text = _text_starts(at, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[starts]), pa.array(chunk[starts]), _lists(pairs[rare][order], starts, pa.int64()),
                 _lists(at, starts, pa.int16()), _narrow(of_word, starts), _narrow(of_before, starts),
                 _lists(of_text[new_text], np.cumsum(new_text)[starts] - 1, pa.int32())],
                ["bucket", "chunk", "pairs", "at", "of_word", "of_before", "of_text"])

    return deal


def _score_bucket(shared):
    def score(table: pa.Table) -> pa.Table:
        at = pc.list_flatten(table.column("at")).to_numpy()
        sizes = pc.list_value_length(table.column("at")).to_numpy()
        chunk = np.repeat(table.column("chunk").to_numpy(), sizes)
        text = np.cumsum(_text_starts(at, np.cumsum(sizes) - sizes)) - 1
        own = np.stack([_widen(table.column("of_word"), sizes), _widen(table.column("of_before"), sizes),
                        pc.list_flatten(table.column("of_text")).to_numpy()[text]])
        rows, sums = _row_sums(shared.value, pc.list_flatten(table.column("pairs")).to_numpy(),
                               chunk * CHUNK_ROWS + (at >> 1), at & 1, own)
        chunk, place = np.divmod(rows, CHUNK_ROWS)
        starts = np.flatnonzero(np.diff(chunk, prepend=-1))
        return pa.table({"chunk": chunk[starts], "at": _lists(place.astype(np.int16), starts, pa.int16()),
                         "sums": _lists(sums.astype(np.float32), starts, pa.float32())})

    return score


def _frequent_sums(shared, dense):
    """Each row's token count and its sum over pairs of frequent words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            pairs, first = shared.value.pairs(_texts(batch))
            chosen, sums = shared.value.is_frequent(pairs), np.zeros(batch.num_rows)
            places = np.repeat(np.arange(batch.num_rows), np.diff(first))[chosen]
            found, values = _row_sums(shared.value, pairs[chosen], places,
                                      _per_token(batch, "is_target", first)[chosen].astype(int),
                                      shared.value.own_counts(pairs, first)[:, chosen], dense.value)
            sums[found] = values
            chunk, at = np.divmod(batch.column("row").to_numpy(), CHUNK_ROWS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk), pa.array(at, pa.int16()), batch.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                 pa.array(sums)], ["chunk", "at", "doc_id", "n_tokens", "sum"])

    return score


def _add_sums(rows: pa.Table, rare: pa.Table) -> pa.Table:
    sizes = rows.column("n_tokens").to_numpy()
    sums = np.bincount(pc.list_flatten(rare.column("at")).to_numpy(), pc.list_flatten(rare.column("sums")).to_numpy(), CHUNK_ROWS)
    mean = (rows.column("sum").to_numpy() + sums[rows.column("at").to_numpy()]) / np.maximum(sizes, 1)
    return pa.table({"doc_id": rows.column("doc_id"), "n_tokens": sizes,
                     "cross_entropy_difference": pa.array(mean, mask=sizes == 0)})


def score_documents(docs: DataFrame, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``(doc_id, n_tokens, cross_entropy_difference)`` for every document; ``is_target`` marks the target corpus."""
    context = docs.sparkSession.sparkContext
    stored = Workspace(docs.sparkSession, "language-model").store(docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), F.coalesce("is_target", F.lit(False)).alias("is_target"),
        F.monotonically_increasing_id().alias("row")))
    vocabulary = learn_vocabulary(stored, frequent)
    shared = context.broadcast(vocabulary)
    dense = context.broadcast(_frequent_counts(stored, shared))
    buckets = max(MIN_BUCKETS, int(vocabulary.counts[0, 1:].sum(dtype=float) / BUCKET_TOKENS))
    rare = (stored.select("text", "is_target", "row")
            .mapInArrow(_rare_pairs(shared, buckets), "bucket int, chunk long, pairs array<long>, at array<short>, "
                        "of_word binary, of_before binary, of_text array<int>")
            .groupBy("bucket").applyInArrow(_score_bucket(shared), "chunk long, at array<short>, sums array<float>"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored.mapInArrow(_frequent_sums(shared, dense), f"chunk long, at short, doc_id {kind}, n_tokens long, sum double")
    return rows.groupBy("chunk").cogroup(rare.groupBy("chunk")).applyInArrow(
        _add_sums, f"doc_id {kind}, n_tokens long, cross_entropy_difference double")
