"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders, and case and punctuation go. As names show only by their capitals,
each text has a template that keeps them as words, which finds copies in any case,
and others that replace them. The templates' five-word windows are joined by hash
with those of the benchmark. A document holds a question when it
has 75 % or more of the question's windows, at places where the placeholders are
consistent: each value of the question always stands for the same value in the
document. A plain copy keeps all values; a re-parameterised one swaps them.

Only DataFrame functions run here. The benchmark's windows are broadcast when a
count shows that they are few; otherwise Spark shuffles the hashes to join them.
Odd input: null and empty texts, and questions without words, match nothing; a
shorter question is one window; rows with a null identifier are left out.
Repeated rows give one result row. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import Workspace

WINDOW_WORDS = 5
MIN_SHARE = 0.75
MAX_BROADCAST_ROWS = 1_000_000
NUMBER, NAME, UNIT = "#", "@", "&"
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "inches", "feet", "yards", "miles",
         "ounces", "pounds", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "cents", "dollars",
         "euros", "metres", "meters", "litres", "liters", "grams", "kilograms", "degrees", "percent")


# A capitalised word within a sentence, ASCII punctuation, and a unit after a number.
_NAME = r"(?=[A-ZÀ-Þ][a-zà-ÿ])(?<=[a-zà-ÿ],? )[^\s]+"
_PUNCTUATION = r"[!\"$%&'()*+,./:;<=>?\[\\\]^_`{|}~-]+"
_UNIT = rf"(?i){NUMBER}( ?)(?:{'|'.join(UNITS)})(?=\s|$)"


def _split(text: Column) -> Column:
    return F.split(F.trim(F.lower(text)), r"\s+")


def _words(text: Column) -> Column:
    """Lower-case words without punctuation."""
    return _split(F.regexp_replace(text, _PUNCTUATION, ""))


def _marked(text: Column) -> Column:
    """Words without punctuation, with placeholders for numbers, and for units after numbers."""
    plain = F.regexp_replace(F.regexp_replace(text, _PUNCTUATION, ""), "[0-9]+", NUMBER)
    return F.split(F.trim(F.regexp_replace(plain, _UNIT, f"{NUMBER}$1{UNIT}")), r"\s+")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _named(text: Column) -> Column:
    """The template with a placeholder wherever a word stands that the text uses as a name within a sentence."""
    parts = F.struct(_marked(text).alias("words"),
                     _marked(F.array_join(F.regexp_extract_all(text, F.lit(_NAME), F.lit(0)), " ")).alias("names"))
    return _bound(parts, lambda p: F.transform(p["words"], lambda w: F.when(
        F.array_contains(p["names"], w) & w.rlike("^[A-ZÀ-Þ]"), NAME).otherwise(F.lower(w))))


def _templates(text: Column, names: bool) -> Column:
    """Templates without names replaced and, with ``names``, with those within sentences and with all replaced."""
    kept = _marked(F.lower(text))
    return F.array(kept, _marked(F.lower(F.regexp_replace(text, _NAME, NAME))), _named(text)) if names else F.array(kept)


def _window_hashes(templates: Column, stride: int = 1) -> Column:
    """For each template, hashes of every ``stride``-th window."""
    def windows(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(1)), F.lit(stride))
        return F.transform(places, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    return F.transform(templates, windows)


def _texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(key, F.col("text").cast("string").alias("text")).where(
        F.col(key).isNotNull() & F.col("text").rlike(r"[\p{L}\p{N}]"))


def _small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if a count shows that it is small enough."""
    return F.broadcast(df) if df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else df


def _longest_stride(sizes: DataFrame, names: bool) -> int:
    """The largest step at which no document that holds a question can be passed over.

    A question of n windows may miss a quarter of them. A change within it costs
    four windows or more, which bounds the number of pieces that the rest falls
    into, and so the length of the longest piece from below. With ``names``, pieces
    can match by different templates, and a single window may part them.
    """
    least = 1 if names else WINDOW_WORDS - 1
    missing = F.floor((1 - MIN_SHARE) * F.col("windows"))
    piece = F.ceil((F.col("windows") - missing) / (F.floor(missing / least) + 1))
    return min(WINDOW_WORDS, int(sizes.agg(F.min(piece)).first()[0] or 1))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share, reworded)``: questions that documents contain.

    ``share`` is the part of the question's windows found; ``reworded`` tells
    whether some number, name or unit differs. A first pass looks up only every
    few windows, as far apart as the shortest question allows, and stores the
    documents that hit any; all windows of those are then compared.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    text = F.col("text")
    items = work.store(_texts(benchmark, "item_id").dropDuplicates(["item_id"]).select(
        "item_id", "text", _words(text).alias("asked"), _named(text).alias("template")))
    # Without names in the benchmark, templates that replace them could match nothing more.
    names = not items.where(F.array_contains("template", NAME)).isEmpty()
    asked = work.store(items.select("item_id", F.explode(_window_hashes(_templates(text, names))).alias("hashes"))
                       .select("item_id", F.posexplode("hashes").alias("asked_at", "hash")).distinct())
    sizes = asked.groupBy("item_id").agg(F.count_distinct("asked_at").alias("windows"))
    known = _small(asked.select("hash").distinct())
    texts = _texts(docs, "doc_id")
    probes = F.flatten(_window_hashes(_templates(text, names), _longest_stride(sizes, names)))
    suspects = work.store(texts.select("doc_id", F.explode(probes).alias("hash"))
                          .join(known, "hash", "left_semi").select("doc_id").distinct())
    told = work.store(texts.join(_small(suspects), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", _words(text).alias("told"), _window_hashes(_templates(text, names)).alias("hashes")))
    hits = (told.select("doc_id", F.explode("hashes").alias("hashes"))
            .select("doc_id", F.posexplode("hashes").alias("found_at", "hash")).join(_small(asked), "hash"))
    placed = (hits.groupBy("doc_id", "item_id", (F.col("found_at") - F.col("asked_at")).alias("shift"))
              .agg(F.collect_set("asked_at").alias("places")))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + (WINDOW_WORDS - 1)))))
    slots = F.filter(covered, lambda p: F.get("template", p).rlike(f"[{NUMBER}{NAME}{UNIT}]"))
    values = F.array_distinct(F.transform(slots, lambda p: F.struct(
        F.get("asked", p).alias("asked"), F.get("told", p + F.col("shift")).alias("told"))))
    enough = F.col("matched") >= MIN_SHARE * F.col("windows")
    likely = (placed.groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"))
              .join(sizes, "item_id").where(enough).select("doc_id", "item_id"))
    return (placed.join(likely, ["doc_id", "item_id"]).join(items.drop("text"), "item_id").join(told.drop("hashes"), "doc_id")
            .withColumn("values", values)
            .where(F.size("values") == F.size(F.array_distinct("values.asked")))
            .groupBy("doc_id", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"),
                 F.max(F.exists("values", lambda v: v["asked"] != v["told"])).alias("reworded"))
            .join(sizes, "item_id").where(enough)
            .select("doc_id", "item_id", (F.col("matched") / F.col("windows")).alias("share"), "reworded"))
