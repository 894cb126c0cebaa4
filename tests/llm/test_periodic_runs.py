"""Periodic passages: against a search of every period in plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from wharf.llm.periodic_runs import find_runs, repeated_passages, repetition_report


def expected(words: list) -> list:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            passage = words[start : end + period]
            smallest = not any(passage[p:] == passage[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def repetitive(draw: random.Random, size: int) -> list[str]:
    words = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(size)]
    if size and draw.random() < 0.7:
        start = draw.randrange(size)
        period = 1 + draw.randint(0, (size - start) // 4)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
    return words


def test_runs_match_search_of_all_periods():
    draw = random.Random(5)
    for _ in range(400):
        words = repetitive(draw, draw.randint(0, 80))
        symbols = np.array([ord(w) for w in words] + [-1])
        assert [tuple(run) for run in find_runs(symbols).tolist()] == expected(words)


def test_texts_searched_together_stay_apart(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(repetitive(draw, draw.randint(0, 60)))) for i in range(200)]
    rows += [(200, "x " * 5), (201, "x " * 5), (202, "no end " * 40_000), (203, None), (204, ""), (204, "\t \n")]
    docs = spark.createDataFrame([(*row, "r") for row in rows], "doc_id long, text string, runs string").coalesce(2)
    found = repeated_passages(docs).collect()
    assert sorted((r.doc_id, [tuple(run) for run in r.runs]) for r in found if r.doc_id != 202) == sorted(
        (key, expected((text or "").split())) for key, text in rows if key != 202
    )
    long = next(r for r in found if r.doc_id == 202)
    assert ([tuple(r) for r in long.runs], long.collapsed) == ([(0, 80_000, 2)], "no end")


def test_report(spark):
    docs = spark.createDataFrame([("k", "so a b a b a b a b z z z z z z end"), (None, "plain")], "doc_id string, text string")
    rows = {r.doc_id: r for r in repetition_report(docs).collect()}
    row = rows["k"]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 8, 2, 4000)
    assert row.runs_sha256 == hashlib.sha256(b"1,8,2\n9,6,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"so a b z end").hexdigest()
    plain = rows[None]
    assert tuple(plain)[1:6] == (0, None, None, None, None)
    assert plain.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert repetition_report(docs.limit(0)).count() == 0
