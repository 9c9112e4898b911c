"""Alignment of two tokenizers against a brute-force version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketry.llm import token_alignment
from basketry.llm.byte_bpe import byte_characters

FILE_A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
FILE_B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = ["alignment", " ", "  ", "It's", "naïve", "日本語", "\n", "tokenizers!", "3.14159", "\U0001f600", "<s>", "<|endoftext|>",
         "ração", "\t", "<0x41>", "x"]


def _tokens():
    """Functions that give (id, bytes) pairs of a text, straight from the two libraries."""
    a = Tokenizer.from_file(FILE_A)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILE_B)
    values = {c: k for k, c in enumerate(byte_characters())}

    def of_b(k):
        piece = b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()

    return (lambda text: [(k, bytes(values[c] for c in a.id_to_token(k)))
                          for k in a.encode(" " + text, add_special_tokens=False).ids],
            lambda text: [(k, of_b(k)) for k in b.encode(text)])


def _spans(tokens):
    out, start = [], 0
    for k, content in tokens:
        out.append((k, start, start + len(content)))
        start += len(content)
    return out


def _brute(texts):
    of_a, of_b = _tokens()
    held, counts = {}, Counter()
    for doc_id, text in texts.items():
        if not text:
            continue
        a, b = of_a(text), of_b(text)
        whole = (" " + text).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            continue
        a, b = _spans(a), _spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(k) for k, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        held[doc_id] = (len(a), len(b), groups, links)
        counts.update(links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    out = {doc_id: (0, 0, 0, 0, 0, 0, "") for doc_id in texts}
    for doc_id, (n_a, n_b, groups, links) in held.items():
        out[doc_id] = (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                       sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
    return out


@pytest.mark.parametrize("usual_pairs", [1, 40, 1 << 22])
def test_alignment_equals_brute_force(spark, usual_pairs):
    rng = random.Random(5)
    texts = {k: "".join(rng.choice(WORDS) for _ in range(rng.randrange(25))) for k in range(80)}
    texts |= {100 + k: "the same text, many times" for k in range(40)}
    texts |= {200: None, 201: "", 202: "a ▁ b", 203: " ", 204: "long words " * 60, 205: "\x00"}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, key string")
    got = token_alignment.align_tokens(docs.repartition(5), FILE_A, FILE_B, usual_pairs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _brute(texts) and len(got) == len(texts)


def test_tables_without_text(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert token_alignment.align_tokens(docs.where("doc_id = 9"), FILE_A, FILE_B).collect() == []
    assert {tuple(r)[1:] for r in token_alignment.align_tokens(docs, FILE_A, FILE_B).collect()} == {(0,) * 6 + ("",)}
