"""Passages that repeat the same words over and over, by internal pattern matching.

The words of many texts form one array.  Its blocks of ``2**k`` words, one
every half block, are looked up in the window that follows each of them: the
suffixes that begin with a block are neighbours in suffix order, and a wavelet
tree over that order finds the nearest one to the right.  Inside a passage of
period ``q`` a block of at least ``q`` words comes again after exactly ``q``
words, so the distance is a candidate period.  It is extended to both sides as
far as words that far apart are equal, and kept if the passage is long enough.

Every passage of four periods or more is found: with ``q <= 2**k < 2 * q`` a
block and its next occurrence both lie inside it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.wavelet import SuffixOrder, WaveletTree

#: Words and periods that a run has at least.
MIN_WORDS, MIN_PERIODS = 6, 4
#: The smallest block; it finds periods up to its length in runs of ``MIN_WORDS`` words.
BLOCK_LEVEL = 2
#: Words of short texts that are searched together, and bytes of text returned at once.
WORDS_AT_ONCE, BYTES_AT_ONCE = 1 << 17, 4 << 20


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """All runs of an array as sorted rows of start, length and period.

    A run has its smallest period at least ``MIN_PERIODS`` times and at least
    ``MIN_WORDS`` symbols, and no neighbouring symbol extends it.
    """
    suffixes = SuffixOrder(symbols)
    queries = []
    for k in range(BLOCK_LEVEL, len(suffixes.ranks)):
        at = np.arange(0, len(symbols), 1 << (k - 1))
        low = suffixes.ranks[k][at]
        size = suffixes.sizes[k][low]
        again = size > 1
        queries.append(np.stack((at[again], low[again], (low + size)[again], np.full(int(again.sum()), 1 << k))))
    at, low, high, block = np.concatenate(queries, axis=1) if queries else np.empty((4, 0), np.int64)
    if not len(at):
        return np.empty((0, 3), np.int64)
    after = WaveletTree(suffixes.order).successor(low, high, at)
    near = (after > at) & (after - at <= block)
    at, after = at[near], after[near]
    start = at - suffixes.reach(at, after, back=True)
    end = after + suffixes.reach(at, after)
    runs = np.unique(np.stack((start, end - start, after - at), axis=1), axis=0)
    return runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    lengths = [len(words) for words in texts]
    ends = np.cumsum(np.array(lengths) + 1)
    symbols = np.empty(int(ends[-1]), np.int64)
    symbols[ends - 1] = -1 - np.arange(len(texts))  # no word, and no two the same: runs end with their text
    for words, end in zip(texts, ends.tolist(), strict=True):
        symbols[end - 1 - len(words) : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = find_runs(symbols)
    parts = np.searchsorted(runs[:, 0], np.append(0, ends))
    for words, end, low, high in zip(texts, ends.tolist(), parts[:-1].tolist(), parts[1:].tolist(), strict=True):
        own = runs[low:high] - [end - 1 - len(words), 0, 0]
        yield own, _without_repeats(words, own)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its ``runs`` and the text ``collapsed`` to the first period of each.

    ``runs`` lists structs of ``start`` (a word's number from 0), ``length``
    and ``period`` in words, by start and period.  Words are what lies between
    ASCII white space; ``collapsed`` joins those that stay by one space.  NULL
    and empty texts have no runs and collapse to the empty text.  Repeated rows
    each give a row; other columns are left out.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, words, size = [], [], 0, 0

        def part() -> pa.RecordBatch:
            runs, collapsed = zip(*_searched(texts), strict=True)
            starts = np.cumsum([0, *map(len, runs)])
            columns = np.concatenate(runs).T
            listed = pa.ListArray.from_arrays(
                pa.array(starts, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_RUN))
            )
            return pa.RecordBatch.from_arrays([pa.array(ids), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                text = text.as_py() or b""
                ids.append(key)
                texts.append(text.split())
                words, size = words + len(texts[-1]), size + len(text)
                if words >= WORDS_AT_ONCE or size >= BYTES_AT_ONCE:
                    yield part()
                    ids, texts, words, size = [], [], 0, 0
        if ids:
            yield part()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(search, f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def repetition_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period.
    Without runs the columns of the longest one are NULL.
    """
    found = repeated_passages(docs, id_col=id_col, text_col=text_col)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.select("*", longest.alias("top"))
    length, period = -F.col("top.col1"), F.col("top.period")
    return top.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
