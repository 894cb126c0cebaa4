"""Find and remove benchmark passages in training documents.

Texts are compared as lower-case words.  Every run of ``WINDOW`` words of a
benchmark item is a window (a shorter item is one window as a whole).  The
distinct windows form a hash set, sent to all tasks while it is small enough;
every run of as many document words is looked up in it, and a hit has to agree
in a second, independent hash of its words.

All steps are DataFrame functions.  Documents are read as they lie: only hits
are shuffled, never texts or windows of clean documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table
from wharf.llm.stored import stored

#: Consecutive words that make a benchmark passage recognisable.
WINDOW = 13
#: A document is contaminated when one word in so many belongs to a benchmark passage.
ONE_IN = 20
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Distinct windows up to this many (about 100 MB) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    """The lower-case words of a text; none for NULL."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def grams(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per run of ``length`` words in ``words``: where it starts, and two hashes of it."""
    size = F.size("words")
    starts = F.when(size >= F.col("length"), F.sequence(F.lit(1), size - F.col("length") + 1))
    gram = F.slice("words", F.col("start"), F.col("length"))
    return rows.select("*", F.explode(starts).alias("start")).select(
        *keep, "start", "length", F.xxhash64(gram).alias("gram"), F.xxhash64(F.lit(1), gram).alias("check")
    )


def benchmark_windows(benchmark: DataFrame, *, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows (``length``, ``gram``, ``check``) and the ``items`` that hold each."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    return grams(items, ["item"]).groupBy("length", "gram", "check").agg(F.collect_set("item").alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with benchmark passages, one row each.

    Columns: the id, ``text_key`` (a hash of the text, which tells rows of the
    same id apart), ``spans`` (start and length of every window found, in
    words from 1) and ``items`` (the benchmark items they belong to, sorted).
    NULL and empty texts have no words; equal rows give one row.
    """
    windows = benchmark_windows(benchmark).persist()
    lengths = [row.length for row in windows.select("length").distinct().collect()]
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    if not lengths:
        lengths = [WINDOW]
    texts = docs.select(
        F.col(id_col), F.xxhash64(text_col).alias("text_key"), words(F.col(text_col)).alias("words")
    ).withColumn("length", F.explode(F.lit(lengths)))
    hits = grams(texts, [id_col, "text_key"]).join(windows, ["length", "gram", "check"])
    return hits.groupBy(id_col, "text_key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text_key``, ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated``.

    A word is hit when any benchmark window covers it; ``spans`` is NULL where
    none does.  Other columns are left out, and texts are never shuffled.
    """
    found = find_passages(docs, benchmark, id_col=id_col, text_col=text_col).select(
        F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), "spans", "items"
    )
    rows = docs.select(id_col, F.xxhash64(text_col).alias("text_key"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    rows = rows.join(found, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    covered = F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    n_hit = F.when(F.col("spans").isNotNull(), F.size(F.array_distinct(F.flatten(covered)))).otherwise(0)
    rows = rows.withColumn("n_hit", n_hit.cast("long")).withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    contaminated = (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words"))
    return rows.select(id_col, "text_key", "n_words", "n_hit", "spans", "items", contaminated.alias("contaminated"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words that ``spans`` cover and the characters after each of them."""
    found = F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    between = F.split(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", -1)
    pieces = F.zip_with(found, F.slice(between, 2, F.size(found)), lambda word, after: F.concat(word, after))

    def kept(piece: Column, i: Column) -> Column:
        inside = F.exists(spans, lambda s: (i + 1 >= s["start"]) & (i + 1 < s["start"] + s["length"]))
        return F.when(inside, F.lit("")).otherwise(piece)

    return F.when(spans.isNull(), text).otherwise(F.concat(between[0], F.array_join(F.transform(pieces, kept), "")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, remove: str = "documents") -> DataFrame:
    """``docs`` without contaminated documents, or (``remove="spans"``) without the passages themselves.

    Clean documents, NULL and empty texts stay as they are, and so do all other
    columns, whatever their names.
    """
    judged = contamination(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans", "contaminated")
    # written first, so that Spark knows its size and moves the few hits rather than the texts
    hits = stored(judged.where("contaminated" if remove == "documents" else "spans is not null").distinct(), "contaminated")
    same = docs["doc_id"].eqNullSafe(hits["_id"]) & (F.xxhash64(docs["text"]) == hits["_key"])
    if remove == "documents":
        return docs.join(hits, same, "left_anti")
    text = without_spans(docs["text"], hits["spans"]).alias("text")
    return docs.join(hits, same, "left").select(*[text if name == "text" else docs[name] for name in docs.columns])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document consists of benchmark passages, and of which items."""
    judged = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
