"""Licence notices in short, wrapped and refused forms; all texts are made up for the test."""

from __future__ import annotations

import random

from basketry.llm import license_scan
from basketry.llm.license_notices import FULL_NOTICES

NOTICES = {
    "SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "GPLv3": "gpl",
    "License: Apache-2.0": "apache-2.0",
    "This file is distributed under the MIT licence": "mit",
    "CC BY-SA 4.0": "cc-by-sa",
    "CC0 1.0": "public-domain",
    "Not licensed under the MIT License.": None,
    "The MIT License is popular.": None,
    "You need a licence to fish in this lake.": None,
    "": None,
}


def _plain_documents() -> list[tuple]:
    rng = random.Random(5)
    words = "river stone garden people under this may file version the of and 2 public free source work 4 0 by".split()
    return [(1000 + k, "\n".join(" ".join(rng.choices(words, k=9)) + "." for _ in range(8))) for k in range(80)]


def test_notices_are_found_in_every_form_and_refusals_are_not(spark):
    texts = {k: text for k, text in enumerate([*NOTICES, *(n for ns in FULL_NOTICES.values() for n in ns)])}
    families = [*NOTICES.values(), *(f for f, ns in FULL_NOTICES.items() for _ in ns)]
    docs = spark.createDataFrame([*texts.items(), *_plain_documents(), (None, None)], "doc_id long, text string")
    found = {(r.doc_id, r.family) for r in license_scan.find_licenses(docs, license_scan.train(docs)).collect()}
    assert {(texts.get(k, k), f) for k, f in found} == {
        (texts[k], f) for k, f in enumerate(families) if f}


def test_a_notice_over_two_lines_is_found_once(spark):
    wrapped = {1: "This work is available and is licensed under the GNU\nGeneral Public License, version 3.",
               2: "Released under the\nMIT License.", 3: "a plain line\nReleased under the MIT License.",
               4: "a plain line\n\nwithout any notice"}
    docs = spark.createDataFrame([*wrapped.items(), *_plain_documents()], "doc_id long, text string")
    found = [(r.doc_id, r.family) for r in license_scan.find_licenses(docs, license_scan.train(docs)).collect()]
    assert sorted(found) == [(1, "gpl"), (2, "mit"), (3, "mit")]


def test_every_other_line_is_learnt_from(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('a stone of the river ', id, '\nunder this garden ', id) AS text")
    model = license_scan.train(docs)
    lines = license_scan._other_lines(docs, model.counting).groupBy("spare").sum("lines").collect()
    assert sum(r[1] for r in lines) == 6000 and len(lines) == 2


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, family int, notices string")
    assert license_scan.find_licenses(empty, license_scan.train(empty)).collect() == []
