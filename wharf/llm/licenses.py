"""Licence notices in documents, found paragraph by paragraph.

A sparse logistic regression over pairs of neighbouring words is trained on the
full texts and common notices of each licence family and on ordinary paragraphs
of the corpus.  Its weights form a small table; scoring is one join of a
paragraph's word pairs with that table, so paragraphs without a telling pair
cost no more than the lookup.

A paragraph ends at a line without words, so a notice may be wrapped over
several lines and stand in a comment.  Each line is judged on its own as well,
for notices in the midst of other text.  A prediction counts only if the
paragraph or line also holds most of one of the family's known passages;
otherwise, or if the probability is no higher than ordinary text reaches, the
licence is reported as ``unknown``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib.resources import files

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm.decontamination import LOWER, UPPER, WORD, words

#: About so many ordinary paragraphs for training, and the least share of a known passage's word pairs.
SAMPLE, ALIKE = 3000, 0.8
#: A word pair in more than this share of ordinary paragraphs tells nothing; the share counts so many paragraphs without it on top.
USUAL, SMOOTHING = 0.002, 1000
#: Paragraphs of licence texts with fewer words, such as headings, are not learnt.
LEAST_WORDS = 10
ORDINARY, UNKNOWN = "ordinary", "unknown"
#: The end of a line and all lines without words that follow.
BREAK = r"\n[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\n"
#: Stands for the whole paragraph among the numbers of its lines.
WHOLE = -1


def notices(spark: SparkSession) -> DataFrame:
    """Known passages, ``family`` and ``text``: common notices, and the paragraphs of full texts that one family alone has."""
    folder = files("wharf.llm")
    short = json.loads(folder.joinpath("license_notices.json").read_text())
    rows = [(family, text) for family, texts in short.items() for text in texts]
    full = [(f.name.removesuffix(".txt"), f.read_text()) for f in folder.joinpath("license_texts").iterdir()]
    texts = spark.createDataFrame(full, "family string, text string").select("family", F.explode(F.split("text", BREAK)).alias("text"))
    texts = texts.withColumn("key", F.array_join(words(F.col("text")), " ")).where(F.size(F.split("key", " ")) >= LEAST_WORDS)
    own = texts.groupBy("key").agg(F.collect_set("family").alias("families"), F.min("text").alias("text")).where(F.size("families") == 1)
    return spark.createDataFrame(rows, "family string, text string").unionByName(own.select(F.col("families")[0].alias("family"), "text"))


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column through a generator, so that filters and later columns read it instead of working it out again."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def paragraphs(docs: DataFrame, *, id_col: str, text_col: str) -> DataFrame:
    """The paragraphs of all texts: the id, ``paragraph`` (from 0) and ``text``."""
    split = _once(docs.select(F.col(id_col), F.col(text_col).alias("whole text")), "all paragraphs", F.split("whole text", BREAK))
    return split.select(F.col(id_col), F.posexplode("all paragraphs").alias("paragraph", "text"))


def _pairs(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Each two neighbouring words of ``text`` as a hash, ``gram``, with the ``line`` that holds both, NULL if none does.

    A line takes along the first word of the next one, as every line within a paragraph has words.
    """
    lines = _once(rows.select(*keep, "text"), "lines", F.split("text", "\n")).select(*keep, "lines", F.posexplode("lines").alias("line", "here"))
    after = F.get("lines", F.col("line") + 1)
    joined = F.concat_ws(" ", "here", F.regexp_extract(F.translate(after, UPPER, LOWER), WORD, 0))
    found = _once(lines.select(*keep, "line", after.isNotNull().alias("goes_on"), joined.alias("joined")), "words", words(F.col("joined")))
    last = F.size("words") - 1
    found = found.select(*keep, "line", "goes_on", "words", F.explode(F.when(last > 0, F.sequence(F.lit(1), last))).alias("start"))
    gram = F.xxhash64(F.element_at("words", F.col("start")), F.element_at("words", F.col("start") + 1))
    return found.select(*keep, gram.alias("gram"), F.when(~F.col("goes_on") | (F.col("start") < last), F.col("line")).alias("line"))


@dataclass(frozen=True)
class LicenseModel:
    """``weights`` has a ``gram`` and its weight for each class; licences below ``least`` stay unknown."""

    weights: DataFrame
    classes: list[str]
    intercepts: list[float]
    least: float


def train(known: DataFrame, ordinary: DataFrame) -> LicenseModel:
    """Fits the regression and finds the probability that ordinary text stays below.

    ``known`` has ``family`` and ``text``; ``ordinary`` has ``text`` of paragraphs
    without a notice, a third of which serves only to find that probability.
    """
    rows = known.select("family", "text").unionByName(ordinary.select(F.lit(ORDINARY).alias("family"), "text"))
    rows = rows.withColumn("row", F.xxhash64("family", "text")).persist()
    found = _pairs(rows, ["family", "row"]).select("family", "row", "gram").distinct().persist()
    is_ordinary = F.col("family") == ORDINARY
    n_known, n = (rows.where(c).select("row").distinct().count() for c in (~is_ordinary, is_ordinary))
    usual = found.where(is_ordinary).groupBy("gram").count().where(F.col("count") > USUAL * (n + SMOOTHING))
    telling = found.where(~is_ordinary).select("gram").distinct().join(usual, "gram", "left_anti")
    kept = found.join(telling, "gram", "left_semi").select("row", F.col("gram").cast("string").alias("gram"))
    bags = rows.select("family", "row").distinct().join(kept.groupBy("row").agg(F.sort_array(F.collect_set("gram")).alias("grams")), "row", "left")
    bags = bags.withColumn("grams", F.coalesce("grams", F.array().cast("array<string>")))
    classes = sorted({row.family for row in known.select("family").distinct().collect()} | {ORDINARY})
    bags = bags.withColumn("label", F.array_position(F.lit(classes), F.col("family")).cast("double") - 1).persist()
    counted = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(bags)
    held_out = is_ordinary & (F.pmod("row", F.lit(3)) == 0)
    even = F.when(is_ordinary, F.lit(1.5 * n_known / max(n, 1))).otherwise(1.0)
    points = counted.transform(bags).withColumn("weight", even)
    model = LogisticRegression(family="multinomial", regParam=0.002, maxIter=60, weightCol="weight").fit(points.where(~held_out))
    matrix = model.coefficientMatrix.toArray()
    table = [(int(gram), [float(w) for w in matrix[:, i]]) for i, gram in enumerate(counted.vocabulary)]
    weights = known.sparkSession.createDataFrame(table, "gram long, weights array<double>")
    chance = 1 - F.get(vector_to_array("probability"), F.lit(classes.index(ORDINARY)))
    reached = model.transform(points.where(held_out)).agg(F.percentile(chance, 0.999)).first()[0]
    for cached in (rows, found, bags):
        cached.unpersist()
    return LicenseModel(weights, classes, [float(b) for b in model.interceptVector], max(0.5, reached or 0.0))


def fit_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> LicenseModel:
    """A model trained on the known passages and on one paragraph of each of about ``SAMPLE`` documents."""
    share = F.lit(SAMPLE * 1_000_000) / F.lit(max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share)
    plain = paragraphs(chosen, id_col=id_col, text_col=text_col).where(~F.col("text").rlike("(?i)licen[sc]|copyright|public domain"))
    first = plain.groupBy(id_col).agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    return train(notices(docs.sparkSession), first)


def find_licenses(docs: DataFrame, model: LicenseModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with licence notices, one row each: the id and ``notices``.

    ``notices`` lists, once for each paragraph and family, the paragraph, the
    family, its probability and the share of a known passage's telling word
    pairs that the paragraph or one of its lines holds.  A paragraph is
    ``unknown`` only if no family is sure.  NULL and empty texts have none;
    rows that share an id are reported together.
    """
    spark, classes = docs.sparkSession, model.classes
    weights = F.broadcast(model.weights)
    place = [id_col, "paragraph"]
    seen = _pairs(paragraphs(docs, id_col=id_col, text_col=text_col), place).join(weights, "gram")
    units = F.array_compact(F.array(F.lit(WHOLE), F.col("line")))
    seen = seen.withColumn("unit", F.explode(units)).dropDuplicates([*place, "unit", "gram"])
    sums = [F.sum(F.col("weights")[i]) for i in range(len(classes))]
    scored = seen.groupBy(*place, "unit").agg(F.array(*sums).alias("sums"), F.collect_set("gram").alias("grams"))
    raised = F.zip_with("sums", F.lit(model.intercepts), lambda s, b: s + b)
    # relative to the largest, which keeps the exponentials finite for long paragraphs
    scored = scored.withColumn("sums", raised).withColumn("best", F.array_max("sums"))
    scored = scored.withColumn("raised", F.transform("sums", lambda s: F.exp(s - F.col("best"))))
    total = F.aggregate("raised", F.lit(0.0), lambda t, x: t + x)
    licensed = F.transform("sums", lambda s, i: F.when(i != classes.index(ORDINARY), s))
    family = F.get(F.lit(classes), F.array_position(licensed, F.array_max(licensed)).cast("int") - 1)
    chance = 1 - F.get("raised", F.lit(classes.index(ORDINARY))) / total
    scored = scored.select(*place, "grams", family.alias("family"), chance.alias("score")).where(F.col("score") >= 0.5)

    known = _pairs(notices(spark).withColumn("notice", F.xxhash64("text")), ["family", "notice"]).join(weights, "gram")
    known = known.groupBy("family", "notice").agg(F.collect_set("gram").alias("notice_grams"))
    known = known.groupBy("family").agg(F.collect_list("notice_grams").alias("known"))
    held = F.array_max(F.transform("known", lambda notice: F.size(F.array_intersect("grams", notice)) / F.size(notice)))
    judged = scored.join(F.broadcast(known), "family", "left").withColumn("alike", F.coalesce(held, F.lit(0.0)))
    sure = (F.col("alike") >= ALIKE) & (F.col("score") >= model.least)
    judged = judged.withColumn("family", F.when(sure, F.col("family")).otherwise(F.lit(UNKNOWN)))
    judged = judged.groupBy(*place, "family").agg(F.max(F.struct("alike", "score")).alias("most"))
    notice = F.struct("paragraph", "family", F.col("most.score").alias("score"), F.col("most.alike").alias("alike"))
    merged = judged.groupBy(id_col).agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    named = F.transform(F.filter("notices", lambda x: x["family"] != UNKNOWN), lambda x: x["paragraph"])
    left = F.filter("notices", lambda x: (x["family"] != UNKNOWN) | ~F.array_contains(named, x["paragraph"]))
    return merged.withColumn("notices", left)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence families of its notices, an empty list if it has none."""
    docs = read_table(spark, folder, "documents")
    found = find_licenses(docs, fit_licenses(docs))
    listed = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce(listed, F.array().cast("array<string>")).alias("licenses"),
        F.coalesce(F.size("notices"), F.lit(0)).cast("long").alias("n_notices"),
        "notices",
    )
