"""Deduplication against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import chunk_dedup, decontamination, exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, keep_id string, size int"
WORDS = [f"w{k}" for k in range(400)]


def _documents(spark):
    rng = random.Random(4)
    texts = {}
    base = [rng.choice(WORDS) for _ in range(120)]
    for k in range(40):
        words = list(base)
        for _ in range(k % 7):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[k] = " ".join(words)
    texts |= {50: None, 51: "", 52: " \t ", 53: "one two", 54: "One  two", 55: "ONE two", 56: "É", 57: "é",
              58: "x" * 50_000, 59: " ".join(rng.choice(WORDS) for _ in range(3000))}
    rows = [(k, t, "clash", 1) for k, t in texts.items()]
    return texts, spark.createDataFrame([*rows, (None, "one two", "clash", 1)], SCHEMA).repartition(5)


def test_exact_duplicates_equal_brute_force(spark):
    texts, docs = _documents(spark)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    groups: dict[bytes, list] = {}
    for k, text in [*texts.items(), (None, "one two")]:
        groups.setdefault((text or "").encode().lower(), []).append(k)
    for text, ids in groups.items():
        for k in ids:
            keep = max(x for x in ids if x is not None)
            assert (got[k].keep_id, got[k].group_size, got[k].kept) == (keep, len(ids), k == keep)
            assert got[k].text_sha256 == hashlib.sha256(text).hexdigest()


def test_trie_merges_prefixes_and_repeats():
    keys = sorted([b"", b"a", b"ab", b"ab", b"abc", b"abd", b"b", b"ba", b"ba", b"ba"])
    trie, out = exact_dedup.SortedTrie(), []
    for k, key in enumerate(keys):
        out += trie.insert(key, k, k, 1, key.decode())
    out += trie.close()
    assert {row[0]: row[3] for row in out} == {k.decode(): keys.count(k) for k in keys}
    assert len(out) == len(set(keys))


def _brute_components(texts):
    sets = {}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return sets, label


def test_near_duplicates_equal_brute_force(spark):
    texts, docs = _documents(spark)
    sets, label = _brute_components(texts)
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)


@pytest.mark.parametrize("high", [1, 2])
def test_links_between_shelves_join_the_same_components_as_all_pairs(high):
    rng = random.Random(7)
    sets = [set(range(100)) - set(rng.sample(range(100), rng.randrange(30))) for _ in range(40)] + [{500}, {500, 501}]
    shelf = [1 + k % high for k in range(len(sets))]

    def joined(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(k for k, x in enumerate(label) if x == y) for y in label}

    every = [(a, b) for a in range(len(sets)) for b in range(len(sets)) if shelf[a] == 1 and shelf[b] == high and a != b
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    table = pa.table({"doc_id": np.arange(len(sets)), "component": np.arange(len(sets)), "shelf": np.array(shelf),
                      "shingles": pa.array([sorted(s) for s in sets], pa.list_(pa.int64()))})
    links = near_dedup.joining_links(1, high, table)
    assert set(links) <= set(every) and len(links) < len(sets)
    assert joined(links) == joined(every)


def test_a_large_shelf_is_read_once_for_many_small_ones(spark):
    pairs = [(1, guest, 10) for guest in range(2, 302)] + [(1, 1, 50_000), (2, 3, 10)]
    visits = near_dedup._visits(spark.createDataFrame(pairs, "host long, guest long, volume long")).collect()
    hosts = {(v.host, v.load) for v in visits if v.side == 0 and v.shelf == v.host}
    guests = {(v.host, v.shelf): (v.host, v.load) for v in visits if v.side == 1}
    assert set(guests) == {(host, guest) for host, guest, _ in pairs} and set(guests.values()) == hosts
    assert len(hosts) == 2 and len(visits) == len(pairs) + len(hosts)


def test_texts_without_candidates_are_dropped_before_any_shuffle(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text")
    likely = near_dedup._likely_rows(docs, docs.where("doc_id % 100 = 7").select("doc_id"))
    found = {r.doc_id for r in likely.collect()}
    assert found >= set(range(7, 20_000, 100)) and len(found) < 220


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, near_dedup.near_duplicates,
                                      chunk_dedup.repeated_passages])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shifted_passage_is_found_and_common_phrase_is_not(spark):
    rng = random.Random(9)
    text = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (90, 60, 80, 70, 100)]
    phrase = "of the and to"
    docs = spark.createDataFrame([(1, f"{text[0]} {text[1]} {phrase}"), (2, f"{text[2]} {text[1]}\n{text[3]}"),
                                  (3, f"{phrase} {text[4]}"), (4, None), (5, "")], "doc_id long, text string")
    (row,) = chunk_dedup.repeated_passages(docs).collect()
    assert (row.doc_id, row.original_id) == (2, 1)
    begin = len(text[2]) + 1
    assert begin <= row.start < begin + 60 and begin + len(text[1]) - 60 < row.end <= begin + len(text[1]) + 1


def test_questions_with_other_values_are_found_only_if_consistent(spark):
    asked = "Tom has 12 apples and gives Mary 5 of them, then 12 km later how many apples does Tom have?"
    benchmark = spark.createDataFrame([(1, asked), (2, None), (3, "..."), (1, asked)], "item_id int, text string")
    other = asked.replace("12 apples", "30 apples").replace("Mary", "Anna")
    docs = spark.createDataFrame([
        (1, f"Before it. {asked.upper()}"), (2, f"See here: {other.replace('12 km', '30 miles')} Right."),
        (3, other.replace("12 km", "31 miles")), (4, None), (None, asked), (6, "Tom has apples.")],
        "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert got == {(1, 1): False, (2, 1): True}


def test_questions_are_found_with_other_names_at_the_start_of_sentences_and_units_in_any_case(spark):
    asked = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
    walk = "A dog that weighs 9 kg walks for 12 km along the river and then sleeps for 3 hours."
    benchmark = spark.createDataFrame([(1, asked), (2, walk)], "item_id int, text string")
    docs = spark.createDataFrame([(1, f"He knew How it went. {asked.replace('Tom', 'Anna')}"), (2, asked.lower()),
                                  (3, walk.replace("12 km", "15 KM").replace("9 kg", "8 KG"))], "doc_id long, text string")
    rows = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in rows} == {(1, 1, True), (2, 1, False), (3, 2, True)}
