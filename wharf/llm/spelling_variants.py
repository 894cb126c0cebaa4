"""Words grouped with their spelling variants: a similarity join on letter multisets.

A word is seen as the multiset of its letters, a binary vector with one place
for each letter's first, second, ... occurrence.  One inserted, deleted or
replaced letter changes at most two places.  So if the alphabet is cut into
parts, two such words agree on all parts but two: a signature is the word's
letters outside two parts, and every choice of two parts is enumerated.

One edit also leaves the first or the second half of a word whole.  Each
signature therefore carries one half as it is spelled and takes only the other
half as a multiset, which keeps words apart that merely have the same letters.
Words with an equal signature are joined and then compared exactly.

All joins here sort and merge.  The vocabulary compresses so well that Spark
would take it for a table small enough to copy through the driver, although its
signatures are many times as large.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.byte_windows import LOWER
from wharf.llm.stored import stored

WORD = re.compile("[a-zÀ-ÿ]+")
#: Words shorter or rarer than this have no variants.
MIN_LETTERS, MIN_COUNT = 5, 3
#: A word's form occurs at least so many times as often as the word.
FORM_RATIO = 2
#: Letters by how common they are, so that dealing them in turn gives parts of equal weight.
ALPHABET = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
#: Parts that the alphabet is cut into.
PARTS = 4
#: Different words that a task counts before it hands them on.
HELD_WORDS = 400_000


def word_counts(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """How often each word occurs: runs of letters, with A to Z in lower case.  NULL texts have none."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = LOWER.tobytes()
        held: Counter[str] = Counter()

        def part() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                held.update(WORD.findall((text.as_py() or b"").translate(lower).decode()))
                if len(held) > HELD_WORDS:
                    yield part()
                    held.clear()
        yield part()

    found = docs.select(text_col).mapInArrow(counts, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(word: Column) -> Column:
    """Per half and choice of two parts: one half, and the other half's letters outside the parts."""
    length = F.length(word)
    found = []
    # words that differ by one letter in length have one of these two halves in common
    for half in (F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int")):
        sides = (F.substring(word, F.lit(1), half), F.substring(word, half + 1, length)), (
            F.substring(word, length - half + 1, half),
            F.substring(word, F.lit(1), length - half),
        )
        for side, (whole, rest) in enumerate(sides):
            letters = F.array_join(F.array_sort(F.split(rest, "")), "")
            for pair in combinations(range(PARTS), 2):
                left_out = "".join(ALPHABET[part::PARTS] for part in pair)
                found.append(F.xxhash64(F.lit(side), F.lit(str(pair)), whole, F.translate(letters, left_out, "")))
    return F.array_distinct(F.array(*found))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter, both ways round.

    ``words`` has distinct ``word`` and ``n``; the pairs have ``word``, ``n``, ``near`` and ``near_n``.
    """
    signed = words.select("word", "n", F.explode(_signatures(F.col("word"))).alias("signature"))
    a, b = signed.alias("a"), signed.alias("b")
    met = a.join(b.hint("merge"), (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")))
    met = met.where(F.levenshtein("a.word", "b.word", 1) == 1)
    one = F.struct(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    two = F.struct(F.col("b.word").alias("word"), F.col("b.n").alias("n"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n"))
    return met.select(F.explode(F.array(one, two)).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that following ``form`` from each ``word`` leads to.

    Every turn doubles the number of forms followed.  A form is always more
    frequent than its word, so the ways end and hold no circle.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        if ways.join(onward, "root", "left_semi").isEmpty():
            return ways
        ways = stored(ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, *, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent word one letter away (of equally frequent
    ones the first in code-point order), if it is at least ``FORM_RATIO`` times
    as frequent as the word, else NULL.  ``root`` is where forms lead to in the
    end, the word itself if it has none.  Texts that are NULL, empty or without
    letters add nothing; repeated rows count each time.
    """
    counted = word_counts(docs, text_col=text_col)
    words = stored(counted.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    above = -F.col("best.order") >= FORM_RATIO * F.col("n")
    near = near.select("word", "n_near", F.when(above, F.col("best.near")).alias("form"), F.when(above, -F.col("best.order")).alias("form_n"))
    near = stored(near, "near-words")
    roots = _roots(near.where("form is not null"))
    found = words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
    return found.select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
