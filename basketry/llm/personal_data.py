"""Finding personal data: exact patterns, and a trained tagger for what they miss.

Four kinds are found: e-mail and IP addresses, payment card and phone numbers.
Patterns with checks (Luhn, digit counts) give the base spans. A character
tagger, trained on windows labelled with base spans, adds spans that look alike
but miss the patterns' letter, such as a phone number without its plus sign; a
base span is never changed. The tagger reads overlapping windows around every
``@`` and every group of four or more digits, as no kind can occur elsewhere.
Each character takes its tag from the window whose edges are farthest away, and
spans are read from the reconciled tags of the whole text.

Odd input: a null text counts as empty. Rows are independent, so null and
repeated identifiers are kept as they are. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.span_tagger import SpanTagger, character_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
TRAINING_DOCUMENTS = 3000
TRAINING_WINDOWS = 4000
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits can only match from its first digit, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"@|[0-9](?:[^0-9@\n]{0,3}[0-9]){3,}")
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and (block := _LOCAL.search(text[max(free, begin - WINDOW):begin]).group()):
            begin -= len(block)
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield "email", begin, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Pattern matches that pass their checks, by kind as listed in ``KINDS``, then by start."""
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def _window_starts(text: str) -> list[int]:
    """Starts of overlapping windows that cover every candidate with its surroundings."""
    starts: list[int] = []
    for m in _CANDIDATE.finditer(text):
        first = max(0, m.start() - WINDOW // 2, (starts[-1] + WINDOW // 2) if starts else 0)
        starts += range(first, max(first + 1, m.end() - WINDOW // 4), WINDOW // 2)
    return starts


def _padded(text: str, start: int) -> np.ndarray:
    return character_classes(text[start:start + WINDOW].ljust(WINDOW, "\n"))


def _plausible(kind: str, text: str) -> bool:
    digits = len(_digits(text))
    return {"email": "@" in text and "." in text.rpartition("@")[2], "ip": text.count(".") == 3 and 4 <= digits <= 12,
            "card": 13 <= digits <= 19 and passes_luhn(_digits(text)), "phone": 9 <= digits <= 15}[kind]


def _tagged_spans(text: str, starts: list[int], tags: np.ndarray, base: list[Span]) -> list[Span]:
    """Spans of the reconciled tags that overlap no base span."""
    merged: dict[int, tuple[int, int]] = {}
    for start, row in zip(starts, tags, strict=True):
        for k in np.flatnonzero(row).tolist():
            merged.setdefault(start + k, (-1, 0))
        for k in range(WINDOW):
            if (at := start + k) in merged:
                merged[at] = max(merged[at], (min(k, WINDOW - 1 - k), int(row[k])))
    taken = {at for _, begin, end in base for at in range(begin, end)}
    spans: list[Span] = []
    run: list[int] = []
    for at in [*sorted(merged), -1]:
        tag = merged[at][1] if at >= 0 and at < len(text) else 0
        if run and (at != run[-1] + 1 or tag != merged[run[-1]][1]):
            begin, end, kind = run[0], run[-1] + 1, KINDS[merged[run[0]][1] - 1]
            if taken.isdisjoint(range(begin, end)) and _plausible(kind, text[begin:end]):
                spans.append((kind, begin, end))
            run = []
        if tag:
            run.append(at)
    return spans


def labelled_windows(texts: list[str], limit: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Training windows around candidates, with base spans as tags.

    In every other window with a phone number its plus sign is removed and the
    rest keeps its tag, so that the tagger learns national formats.
    """
    rng = np.random.default_rng(seed)
    windows, tags = [], []
    for text in texts:
        marks = np.zeros(len(text) + 2 * WINDOW, np.int8)
        spans = base_spans(text)
        for kind, begin, end in spans:
            marks[begin:end] = KINDS.index(kind) + 1
        for kind, begin, _ in spans:
            if kind == "phone" and rng.random() < 0.5:
                text, marks = text[:begin] + text[begin + 1:] + " ", np.append(np.delete(marks, begin), 0)
                break
        for start in _window_starts(text):
            start = max(0, start + int(rng.integers(-12, 12)))
            windows.append(_padded(text, start))
            tags.append(marks[start:start + WINDOW])
        if len(windows) >= limit:
            break
    return np.array(windows[:limit]).reshape(-1, WINDOW), np.array(tags[:limit]).reshape(-1, WINDOW)


def train_tagger(docs: DataFrame) -> SpanTagger | None:
    """A tagger fitted to a bounded sample of documents; None if they hold no candidate."""
    sample = docs.select(F.substring("text", 1, 20_000).alias("text")).where(F.col("text").rlike("[0-9@]"))
    windows, tags = labelled_windows([r.text for r in sample.limit(TRAINING_DOCUMENTS).collect()], TRAINING_WINDOWS)
    return SpanTagger.untrained(len(KINDS) + 1).train(windows, tags) if len(windows) else None


def _find_all(texts: list[str], tagger: SpanTagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    starts = [_window_starts(text) if tagger else [] for text in texts]
    rows = [_padded(text, start) for text, own in zip(texts, starts, strict=True) for start in own]
    tags = [tagger.decode(np.array(rows[k:k + 4096])) for k in range(0, len(rows), 4096)]
    tags, done = np.concatenate(tags) if tags else np.empty((0, WINDOW)), 0
    for text, own in zip(texts, starts, strict=True):
        base = base_spans(text)
        yield base, _tagged_spans(text, own, tags[done:done + len(own)], base) if own else []
        done += len(own)


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """``(doc_id, base, added)``: spans of every document, in code points, end exclusive."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.iloc[k:k + 500]
                texts = [x or "" for x in part["text"]]
                base, added = zip(*_find_all(texts, tagger), strict=True)
                yield pd.DataFrame({"doc_id": part["doc_id"], "base": base, "added": added})

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.mapInPandas(find, f"doc_id string, base {SPAN_TYPE}, added {SPAN_TYPE}")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
