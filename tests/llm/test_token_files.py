"""Compressed token files against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import glob
import os
import random
import struct

import numpy as np
import zstandard
from tokenizers import Tokenizer

from basketry.llm import token_files

END = 2
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["'s", "'re", " ", "  ", "\n", "a", "é", "7", "½", "!", "日本", "\U0001f600", "　", " the", "\x00", "<|endoftext|>", "it's"]


def _texts():
    rng = random.Random(3)
    texts = {k * 7: "".join(rng.choice(PIECES) for _ in range(rng.randrange(40))) for k in range(300)}
    return texts | {-5: None, 1: "", 2: "word " * 60_000, 3: "same", 4: "same"}


def _wanted(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return {k: [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, END] for k in sorted(texts)}


def test_files_give_back_every_document_in_order(spark, scratch):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, start string")
    files = token_files.write_token_files(docs.repartition(3), f"file://{scratch}/ids", FILE, END, file_bytes=2000)
    assert files.count() > 8
    wanted, start = _wanted(texts), 0
    rows = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    for k, ids in wanted.items():
        assert (rows[k].start, rows[k].n_tokens) == (start, len(ids))
        assert np.frombuffer(rows[k].ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(rows) == len(texts)
    some = token_files.read_token_files(files, [2, 7, 999_999]).collect()
    assert {r.doc_id: r for r in some} == {k: rows[k] for k in (2, 7)}


def test_any_zstandard_reader_sees_one_stream_of_ids(spark, scratch):
    texts = _texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    files = token_files.write_token_files(docs.coalesce(1), f"file://{scratch}/ids", FILE, END)
    stream = b""
    for row in files.orderBy("start").collect():
        with open(row.path.removeprefix("file://"), "rb") as file:
            raw = file.read()
        assert struct.unpack("<I", raw[-4:]) == (0x8F92EAB1,)
        stream += zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
    assert np.frombuffer(stream, "<u4").tolist() == [i for ids in _wanted(texts).values() for i in ids]


def test_damage_is_noticed(spark, scratch):
    docs = spark.createDataFrame([(1, "some text " * 50)], "doc_id long, text string")
    files = token_files.write_token_files(docs, scratch, FILE, END)
    (path,) = glob.glob(f"{scratch}/parts/*.zst")
    with open(path, "r+b") as file:
        raw = file.read()
        # The checksum of the first frame, made wrong on purpose.
        file.seek(len(raw) - 9 - 2 * 12 + 8)
        file.write(b"\0\0\0\0")
    try:
        token_files.read_token_files(files).collect()
    except Exception as error:
        assert "is damaged" in str(error)
    else:
        raise AssertionError("a wrong checksum was accepted")


def test_empty_tables_and_missing_identifiers(spark, scratch):
    docs = spark.createDataFrame([(None, "b"), (None, "a"), (3, "c")], "doc_id long, text string")
    files = token_files.write_token_files(docs.where("doc_id = 9"), f"{scratch}/none", FILE, END)
    assert files.count() == 0 and token_files.read_token_files(files).collect() == []
    rows = token_files.read_token_files(token_files.write_token_files(docs, f"{scratch}/some", FILE, END)).collect()
    assert sorted((r.start, r.n_tokens) for r in rows) == [(0, 2), (2, 2), (4, 2)]
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)] == [None, None, 3]
