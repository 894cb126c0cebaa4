"""What the toxicity model learns from labelled texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from wharf.llm import toxicity

WORDS = ["".join(random.Random(i).choices("abdeiklmnorstu", k=3 + i % 6)) for i in range(900)]


def plain(seed: int, length: int = 120) -> list[str]:
    return random.Random(seed).choices(WORDS, k=length)


def texts(seeds, phrase: str = "", at: int = 60, length: int = 120) -> list[str]:
    return [" ".join([*plain(s, length)[:at], *phrase.split(), *plain(s, length)[at:]]) for s in seeds]


@pytest.mark.parametrize("phrase", ["you worthless rotten liar", "you go back home now"])
def test_a_phrase_that_is_always_the_same_is_learnt(phrase):
    model = toxicity.train(texts(range(150), phrase), texts(range(200, 700)))
    assert sum(model.score(t) >= 0.5 for t in texts(range(1000, 1100), phrase)) >= 95
    assert sum(model.score(t) >= 0.5 for t in texts(range(1100, 1200))) <= 2


def test_texts_that_turn_toxic_late_are_learnt_and_found():
    late = {"phrase": "you worthless rotten liar", "at": 4900, "length": 5000}
    model = toxicity.train(texts(range(30), **late), texts(range(200, 300), length=5000))
    assert sum(model.score(t) >= 0.5 for t in texts(range(1000, 1010), **late)) >= 9
    assert sum(model.score(t) >= 0.5 for t in texts(range(1000, 1010), length=5000)) == 0


def test_length_alone_tells_nothing():
    model = toxicity.train(texts(range(30), length=5000), texts(range(200, 300)))
    assert sum(model.score(t) >= 0.5 for t in texts(range(1000, 1010), length=5000)) == 0


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, ""), (2, None), (3, "a"), (3, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 0), (9, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert [0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect()] == [True] * 4
    assert toxicity.fit_toxicity(docs.limit(0), labels) is None
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
