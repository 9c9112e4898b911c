"""Ranked search against a brute-force version, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re

from basketry.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(UPPER))


def _brute(docs, items, k):
    held = [(doc_id, _terms(text)) for doc_id, text in docs]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    n_docs, n_terms = len(held), sum(len(terms) for _, terms in held)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, terms in held:
            m = 100 - 75 + (75 * len(terms) * n_docs) // n_terms
            score = 0
            for term in _terms(text):
                df = sum(term in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                tf = terms.count(term)
                score += weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
            if score > 0:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return out


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 64)
    rng = random.Random(8)
    words = ["Maçã", "maçã", "the", "The", "sun", "7", "a1", "über", "_x", "rare", "moon", "É", "tide"]
    docs = [(k, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(1, 9)))) for k in range(160)]
    docs += [(200 + k, "the-sun, THE moon!") for k in range(40)]
    docs += [(300, None), (301, ""), (302, " .,; "), (303, "rare " * 30_000), (304, "unheard words only"), (7, "rare")]
    items = [(1, "the sun and the moon"), (2, "rare TIDE maçã"), (3, None), (4, "nobody-knows"), (5, "É 7 the"), (6, "")]
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(7)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = lexical_search.search(frame, asked, k=6)
    assert sorted(tuple(r) for r in got.collect()) == sorted(_brute(docs, items, 6))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id int, text string")
    assert lexical_search.search(docs.where("doc_id = 9"), items).collect() == []
    assert lexical_search.search(docs, items.where("item_id = 9")).collect() == []
    found = lexical_search.search(docs, items.withColumn("text", items["text"])).collect()
    # Both documents hold every term, so its weight is floor(1000 * ln(6 / 5)).
    assert [(r["rank"], r.doc_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1), (2, None)]
