"""Repeated passages against a search for all shared substrings, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketry.llm import chunk_dedup
from basketry.llm.chunk_dedup import MIN_PASSAGE

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(400)]


def _words(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


def _copied_bytes(texts: dict[int, str]) -> dict[int, np.ndarray]:
    """Which bytes of each text lie in a substring of ``MIN_PASSAGE`` bytes that an earlier text has."""
    seen, copied = set(), {}
    for doc_id, text in sorted(texts.items()):
        own = [text[i:i + MIN_PASSAGE] for i in range(len(text) - MIN_PASSAGE + 1)]
        copied[doc_id] = np.zeros(len(text), bool)
        for i, part in enumerate(own):
            if part in seen:
                copied[doc_id][i:i + MIN_PASSAGE] = True
        seen.update(own)
    return copied


def _found(spark, texts: dict[int, str], partitions: int = 3) -> set[tuple]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(partitions)
    return {tuple(r) for r in chunk_dedup.repeated_passages(docs).collect()}


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    shared = [_words(n) for n in (60, 90, 200)]
    made = {k: " ".join((_words(RNG.randint(5, 60)), RNG.choice(shared), _words(RNG.randint(0, 60)))) for k in range(40)}
    return made | {50: "short", 51: "", 52: shared[0]}


@pytest.mark.parametrize("max_common", [1, 1000])
def test_passages_cover_what_all_shared_substrings_cover(spark, texts, monkeypatch, max_common):
    monkeypatch.setattr(chunk_dedup, "MAX_COMMON", max_common)
    covered = {k: np.zeros(len(t), bool) for k, t in texts.items()}
    for doc_id, start, end, original_id in _found(spark, texts):
        assert original_id < doc_id
        covered[doc_id][start:end] = True
    for doc_id, copied in _copied_bytes(texts).items():
        assert not (covered[doc_id] & ~copied).any()
        if copied.sum() > 2 * MIN_PASSAGE:
            assert covered[doc_id].sum() > copied.sum() - 150


def test_passages_do_not_depend_on_other_rows_or_partitions(spark, texts):
    found = _found(spark, texts)
    assert found == _found(spark, texts, 1)
    apart = {k: t for k, t in texts.items() if k >= 50}
    both = chunk_dedup.chunk_ends([texts[3].encode(), texts[4].encode(), b"", b"x"])
    alone = [chunk_dedup.chunk_ends([texts[k].encode()])[0] for k in (3, 4)]
    assert list(both[0]) == [*alone[0], *(alone[1] + len(texts[3])), len(texts[3]) + len(texts[4]) + 1]
    assert list(both[1]) == [len(alone[0]), len(alone[1]), 0, 1]
    assert _found(spark, apart) == set()


def test_passage_whose_phrases_stand_in_different_earlier_documents_is_found(spark):
    phrases = [_words(8) for _ in range(12)]
    passage = " ".join(phrases)
    texts = {k: f"{_words(20)} {phrase} {_words(20)}" for k, phrase in enumerate(phrases)}
    texts |= {20: f"{_words(30)} {passage} {_words(9)}", 21: f"{_words(17)} {passage}"}
    ((doc_id, start, end, original_id),) = _found(spark, texts)
    assert (doc_id, original_id) == (21, 20) and end - start > len(passage) - 150


def test_copy_of_one_repeated_line_is_found(spark):
    ((doc_id, start, end, original_id),) = _found(spark, {1: "all rights reserved " * 40, 2: "all rights reserved " * 30})
    assert (doc_id, original_id) == (2, 1) and end - start > 400
