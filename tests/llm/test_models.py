"""Trained operators and the tokenizer, on small inputs made up for the tests."""

from __future__ import annotations

import base64
import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from basketry.llm import language_model, license_scan, personal_data, toxicity, url_filter
from basketry.llm.byte_bpe import SPLIT_PATTERN, Tokenizer
from basketry.llm.span_tagger import CLASSES, SpanTagger

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_tiktoken_and_decode_exactly(spark):
    texts = [None, "", " \n\n a  b\u3000c", "日本語 テスト 🎉 \x01 <unk> \u2581", "I'll pay 12,50 for Ünïcode " * 40, "a" * 5000]
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expected = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer(spark, RANKS)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in docs.withColumn("ids", tokenizer.encode(F.col("text"))).withColumn(
            "bytes", tokenizer.decode(F.col("ids"))).collect():
        assert r.ids == expected.encode_ordinary(r.text or "")
        assert bytes(r.bytes) == (r.text or "").encode()


def _matches(text):
    """The patterns as plain regular expressions."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("a1@@..-_% +2(05") for _ in range(rng.randint(0, 40)))
        assert personal_data.base_spans(text) == _matches(text)
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_tagger_learns_phone_numbers_without_plus(spark):
    rng = random.Random(2)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"some words here +1 {number()} and more {rng.randint(10, 99999)} words" for _ in range(300)]
    windows, tags = personal_data.labelled_windows(texts, 600)
    tagger = SpanTagger.untrained(5).train(windows, tags)
    docs = spark.createDataFrame([(1, "please call 1 (652) 555-4544 today or so"), (2, None), (None, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, tagger).collect()}
    assert rows[1].base == [] and [s.kind for s in rows[1].added] == ["phone"]
    assert rows[2].base == rows[2].added == rows[None].base == []


def test_tagger_gradients_equal_differences():
    rng = np.random.default_rng(0)
    windows, tags = rng.integers(0, CLASSES, (2, 5)), rng.integers(0, 2, (2, 5))
    tagger = SpanTagger.untrained(2, 3)

    def loss():
        scores, moves = tagger._states(windows) @ tagger.weights["output"], tagger.weights["transitions"]
        total = 0.0
        for row, own in enumerate(tags):
            value = lambda path: (sum(scores[t, row, path[t]] for t in range(5))
                                  + sum(moves[a, b] for a, b in itertools.pairwise(path)))
            total += np.log(sum(np.exp(value(p)) for p in itertools.product((0, 1), repeat=5))) - value(own)
        return total / 2

    for name, grad in tagger._gradients(windows, tags).items():
        at = tuple(rng.integers(0, n) for n in grad.shape)
        kept = tagger.weights[name][at]
        sides = []
        for step in (1e-5, -1e-5):
            tagger.weights[name][at] = kept + step
            sides.append(loss())
        tagger.weights[name][at] = kept
        assert grad[at] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-6)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    first, scores, moves = np.array([0, 3, 3, 4, 9]), rng.normal(size=9), rng.normal(size=(2, 2))
    expected = np.zeros(9)
    for a, b in itertools.pairwise(first):
        weights = {p: np.exp(sum(scores[a + i] * y for i, y in enumerate(p))
                             + sum(moves[x, y] for x, y in itertools.pairwise(p)))
                   for p in itertools.product((0, 1), repeat=b - a)}
        expected[a:b] = sum(w * np.array(p) for p, w in weights.items()) / sum(weights.values())
    assert toxicity.marginals(scores, first, moves)[0] == pytest.approx(expected)


def test_held_out_toxicity_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    rows = scores.join(labels, "doc_id").where(toxicity.held_out(F.col("doc_id"))).select("score", "toxic").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in rows]) > 0.97


def test_documents_like_the_target_score_lower(spark):
    rows = [(k, "the cat sat on the mat " * 5, True) for k in range(20)]
    rows += [(k, "BUY!!! $$$ now### %%% " * 5, False) for k in range(20, 40)] + [(40, None, False), (41, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    got = {r.doc_id: r.cross_entropy_difference for r in language_model.score_documents(docs, 50).collect()}
    assert got[0] < 0 < got[20] and got[40] is None and got[41] is None


def test_words_beyond_the_most_frequent_tell_documents_apart(spark):
    rng = random.Random(3)
    common = [f"{a}{b}" for a in "bcdfghjklmnp" for b in "aeiou"]
    texts = [" ".join([*rng.choices(common, k=40), *(["harbour", "lantern"] if k % 2 else ["voltage", "circuit"])]) for k in range(40)]
    shared = " ".join(common)
    texts += [f"{shared} harbour lantern", f"{shared} voltage circuit"]
    docs = spark.createDataFrame([(k, t, k < 40 and k % 2 == 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, is_target boolean").repartition(3)
    got = {r.doc_id: r.cross_entropy_difference for r in language_model.score_documents(docs, 10).collect()}
    assert got[40] < got[41] - 0.01
    # Where pairs are counted does not change the scores.
    dense = {r.doc_id: r.cross_entropy_difference for r in language_model.score_documents(docs, 1000).collect()}
    assert got == pytest.approx(dense, abs=1e-5)


def _plain_differences(docs):
    """Scores of two bigram models that are counted anew for each document, from all others."""
    tokens = {k: t.split() for k, t, _ in docs}
    counts = collections.Counter(w for t in tokens.values() for w in t)
    shapes = len(language_model.SHAPES)
    known = {w for w, n in counts.items() if n >= language_model.MIN_COUNT}
    words = {k: [w if w in known else "lower" for w in t] for k, t in tokens.items()}

    def loss(rest, before, word):
        single = collections.Counter(w for t in rest for w in t)
        pairs = collections.Counter(p for t in rest for p in itertools.pairwise(["start", *t]))
        n_before = sum(map(bool, rest)) if before == "start" else single[before]
        weight = language_model.BIGRAM_WEIGHT * n_before / (n_before + 5)
        share = (single[word] + 0.5) / (single.total() + 0.5 * (len(known) + shapes - 1))
        return -math.log(weight * pairs[before, word] / max(n_before, 1) + (1 - weight) * share)

    scores = {}
    for k, own in words.items():
        everything, target = ([words[j] for j, _, wanted in docs if j != k and (wanted or not only)] for only in (False, True))
        scores[k] = np.mean([loss(target, *p) - loss(everything, *p) for p in itertools.pairwise(["start", *own])])
    return scores


@pytest.mark.parametrize("frequent", [5, 1000])
def test_language_model_scores_equal_models_of_all_other_documents(spark, frequent):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    docs = [(k, " ".join(rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, 30)) + ["own" + chr(97 + k % 26)] * (k % 7)), k % 3 == 0)
            for k in range(30)]
    rows = language_model.score_documents(
        spark.createDataFrame(docs, "doc_id long, text string, is_target boolean").repartition(3), frequent).collect()
    assert {r.doc_id: r.cross_entropy_difference for r in rows} == pytest.approx(_plain_differences(docs), abs=1e-5)


def test_target_documents_do_not_recognise_their_own_words(spark):
    rng = random.Random(7)
    common = [f"{a}{b}" for a in "bcdfghjklm" for b in "aeiou"]
    docs = [(k, " ".join(rng.sample(rng.choices(common, k=30) + ["own" + "abcdefghij"[k // 10] + "abcdefghij"[k % 10]] * 6, 36)),
             k % 2 == 0) for k in range(100)]
    rows = language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string, is_target boolean")).collect()
    target, others = (np.mean([r.cross_entropy_difference for r in rows if r.doc_id % 2 == k]) for k in (0, 1))
    assert abs(target - others) < 0.03


def test_url_rules_and_odd_urls(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "a.com", "/x/")]
    urls = ["http://B.A.com/x/1?q=/y", "http://ba.com/x/", "http://a.com?x", "nothing", None, "x://H#a://b/c"]
    host, path = url_filter.split_url(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        host.alias("host"), path.alias("path"), url_filter.fitting_rule(host, path, rules)["rule"].alias("rule")).collect()
    assert [tuple(r) for r in rows] == [
        ("b.a.com", "/x/1", "a.com/x/"), ("ba.com", "/x/", "com/"), ("a.com", "", None), ("", "", None), ("", "", None),
        ("h", "", None)]


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_rules_decide_without_urls_of_both_labels(spark, labels):
    labelled = spark.createDataFrame([(f"http://a.com/{k}", y) for k, y in enumerate(labels)], "url string, label int")
    urls = spark.createDataFrame([("http://a.com/x",), ("http://b.org/",)], "url string")
    judged = url_filter.judge_urls(urls, [url_filter.Rule("block", "a.com", "/")], url_filter.train(labelled)).collect()
    assert {r.host: (r.verdict, r.unwanted) for r in judged} == {
        "a.com": ("block", float(1 in labels)), "b.org": ("block" if 1 in labels else "allow", float(1 in labels))}


def test_suffix_shares_count_urls_beyond_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TRAINING_URLS", 10)
    labelled = spark.createDataFrame([(f"http://a.s{k}/", k % 2) for k in range(40)], "url string, label int")
    assert url_filter.train(labelled).suffixes.count() == 40


def test_licences_are_told_apart(spark):
    plain = [(k, f"plain words number {k}\nanother line of text", 0) for k in range(60)]
    docs = spark.createDataFrame([*plain, (100, "intro\nReleased under the MIT License.", 1), (101, "Licensed under CC BY-NC 4.0.", 1),
                                  (102, "You need a licence to fish in this lake.", 1), (103, None, 1)],
                                 "doc_id long, text string, family int")
    rows = license_scan.find_licenses(docs, license_scan.train(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in rows} == {(100, 1, "mit"), (101, 0, "cc-by-nc")}
