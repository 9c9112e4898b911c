"""Licence notices in documents, by a trained paragraph classifier.

Paragraphs are lines, and lines joined with the next one where their sentence goes
on. Each is described by its words and word pairs that notices or refusals also use.
A multinomial logistic regression with sparse weights, trained on notices, their
parts, refusals and all other lines of the documents, names the licence family or
``unknown``. One in four of these lines is held out and sets how sure it must be. The family is then confirmed by comparing the
paragraph's terms with that family's notices; one that is closer to a refusal, such
as "not licensed under", is no notice. Only DataFrame functions and Spark's own
models run here.

Odd input: null and empty texts have no paragraphs. Rows are independent, so
null and repeated identifiers are kept. Extra columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.license_notices import NAMES, NOTICES, OTHER_LEGAL_WORDS, refusals

# Other lines count together as at most so many examples, or they would outweigh the notices.
OTHER_TEXT_WEIGHT = 1500
FALSE_ALARMS = 0.01
MIN_OVERLAP = 0.6
# Lines with these words may be notices, so they don't serve as examples of other text.
POSSIBLE_NOTICE = (r"(?i)licen[cs]e|permi(?:ssion|tted)|public domain|redistribut|warrant|\b(?:"
                   + "|".join(sorted({name.split()[0].split("-")[0] for names in NAMES.values() for name in names})) + ")")
OPEN_END = r"[^.!?:;\s]\s*$"
UNKNOWN = "unknown"


def _terms(text: Column) -> Column:
    """Distinct words and pairs of neighbouring words."""
    def both(words: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
                            lambda i: F.array_join(F.slice(words, i, 2), " "))
        return F.array_distinct(F.concat(words, pairs))

    spelled = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.get(F.transform(F.array(F.regexp_extract_all(spelled, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))), both), F.lit(0))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, row, paragraph, text, following)`` for each line with words; paragraphs count from 0.

    ``row`` tells documents apart whose identifiers repeat. ``following`` is the next line where the sentence may go on there, else null.
    """
    def units(lines: Column) -> Column:
        following = lambda i: F.get(lines, i + 1)
        return F.transform(lines, lambda line, i: F.struct(
            i.alias("paragraph"), line.alias("text"),
            F.when(line.rlike(OPEN_END) & following(i).rlike(r"\S"), following(i)).alias("following")))

    lines = F.get(F.transform(F.array(F.split(F.col("text").cast("string"), "\n")), units), F.lit(0))
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return numbered.select("doc_id", "row", F.inline(lines)).where(F.col("text").rlike(r"[\p{L}\p{N}]"))


class LicenseModel(NamedTuple):
    """The classifier, its classes in order, and the probability that a family needs."""

    counting: CountVectorizerModel
    classifier: LogisticRegressionModel
    families: list[str]
    needed: float

    def classify(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``terms``, ``family`` and ``probability``."""
        scored = self.classifier.transform(self.counting.transform(rows.withColumn("terms", _terms(F.col("text")))))
        chances = vector_to_array("probability")
        best = F.array_max(F.slice(chances, 2, len(self.families)))
        names = F.array(*map(F.lit, self.families))
        return (scored.withColumn("best", best)
                .withColumn("family", F.when(F.col("best") >= self.needed, F.element_at(
                    names, F.array_position(F.slice(chances, 2, len(self.families)), F.col("best")).cast("int")))
                    .otherwise(UNKNOWN))
                .withColumn("probability", F.col("best")).select(*rows.columns, "terms", "family", "probability"))


def _known_paragraphs(spark: SparkSession) -> DataFrame:
    """Labelled paragraphs: notices and their halves, refusals and legal phrases."""
    families = list(NOTICES)
    known = []
    for label, family in enumerate(families, 1):
        for notice in NOTICES[family]:
            words = notice.split()
            known += [(notice, float(label))] * 4
            if len(words) > 16:
                known += [(" ".join(words[:len(words) // 2]), float(label)), (" ".join(words[len(words) // 2:]), float(label))]
    known += [(text, 0.0) for text in (*OTHER_LEGAL_WORDS, *(r for family in families for r in refusals(family)))
              for _ in range(4)]
    return spark.createDataFrame(known, "text string, label double").withColumn("terms", _terms(F.col("text")))


def _other_lines(docs: DataFrame, counting: CountVectorizerModel) -> DataFrame:
    """``(features, spare, lines)``: every line that can't be a notice; lines with equal features are one row."""
    lines = (docs.select(F.explode(F.split(F.col("text").cast("string"), "\n")).alias("text"))
             .where(~F.col("text").rlike(POSSIBLE_NOTICE) & (F.length("text") > 0))
             .select((F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("spare"), _terms(F.col("text")).alias("terms")))
    return counting.transform(lines).groupBy("features", "spare").agg(F.count("*").alias("lines"))


def train(docs: DataFrame) -> LicenseModel:
    """Fit to the notices and all other lines; one such line in four calibrates the unknown class."""
    known = _known_paragraphs(docs.sparkSession)
    vocabulary = sorted(row[0] for row in known.select(F.explode("terms")).distinct().collect())
    counting = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features", binary=True)
    other = _other_lines(docs, counting).persist()
    total = other.where("NOT spare").agg(F.sum("lines")).first()[0] or 1
    examples = counting.transform(known).select("features", "label", F.lit(1.0).alias("weight")).union(
        other.where("NOT spare").select("features", F.lit(0.0), F.col("lines") * F.lit(min(1.0, OTHER_TEXT_WEIGHT / total))))
    regression = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=30, weightCol="weight")
    fitted = regression.fit(examples)
    # Rounded up to ten-thousandths, so that the percentile keeps few different values.
    doubt = F.ceil((1 - vector_to_array("probability")[0]) * 10_000) / 10_000
    highest = (fitted.transform(other.where("spare")).select(doubt.alias("known"), "lines")
               .agg(F.percentile("known", F.lit(1 - FALSE_ALARMS), F.col("lines"))).first()[0])
    other.unpersist()
    return LicenseModel(counting, fitted, list(NOTICES), max(0.3, highest or 0.0))


def _likeness(templates: str, terms: Column) -> Column:
    """Share of common terms with the nearest of the templates."""
    return F.array_max(F.transform(templates, lambda n: F.size(F.array_intersect(n, terms)) / F.size(F.array_union(n, terms))))


def _confirmed(rows: DataFrame, model: LicenseModel, templates: DataFrame) -> DataFrame:
    """``rows`` with the family, probability and overlap of the notice in ``text``, null where there is none."""
    terms = F.col("terms")
    overlap = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, terms)) / F.least(F.size(n), F.size(terms))))
    judged = model.classify(rows).join(F.broadcast(templates), "family", "left").withColumn("overlap", overlap)
    confirmed = (F.col("overlap") >= MIN_OVERLAP) & (_likeness("notices", terms) > _likeness("refusals", terms))
    return judged.select(*rows.columns, "probability", "overlap", "notices", F.when(confirmed, F.col("family")).alias("family"))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``(doc_id, paragraph, family, probability, overlap)``: confirmed licence notices.

    A line that is no notice by itself is judged again together with the next one,
    and counts if both are more like a notice than the next line is alone. The next
    line is then no second notice of that family.
    """
    all_terms = lambda name: F.transform(name, _terms).alias(name)
    templates = docs.sparkSession.createDataFrame(
        [(f, list(NOTICES[f]), refusals(f)) for f in NOTICES], "family string, notices array<string>, refusals array<string>"
    ).select("family", all_terms("notices"), all_terms("refusals"))
    alone = _confirmed(paragraphs(docs), model, templates).where("family IS NOT NULL OR following IS NOT NULL")
    known = F.col("family").isNotNull()
    read = alone.select("doc_id", "row", "paragraph", F.when(known, F.col("text")).otherwise(F.concat_ws(" ", "text", "following")).alias("text"),
                        F.when(~known, F.col("following")).alias("following"))
    both = F.col("following").isNull() | (_likeness("notices", _terms(F.col("text"))) > _likeness("notices", _terms(F.col("following"))))
    end = F.when(F.col("following").isNotNull(), F.struct((F.col("paragraph") + 1).alias("paragraph"), "family"))
    return (_confirmed(read, model, templates).where(F.col("family").isNotNull() & both)
            .withColumn("told", F.lag(end).over(Window.partitionBy("row").orderBy("paragraph")))
            .where(~F.col("told").eqNullSafe(F.struct("paragraph", "family")))
            .select("doc_id", "paragraph", "family", "probability", "overlap"))
