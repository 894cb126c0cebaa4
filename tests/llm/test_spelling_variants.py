"""Spelling variants: against comparing all pairs of words in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from wharf.llm.spelling_variants import near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(words: Counter) -> dict:
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best is not None and words[best] >= 2 * words[word]:
            forms[word] = best
    out = {}
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        out[word] = (forms.get(word), root, n, len(near[word]), words.get(forms.get(word)))
    return out


def test_variants_match_all_pairs(spark):
    draw = random.Random(4)
    words = Counter()
    texts = []
    for _ in range(40):
        word = "".join(draw.choices("abéÿ", k=draw.randint(4, 8)))
        for _ in range(3):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "é", "bb"]) + word[at + draw.randint(0, 1) :]
            n = draw.choice([1, 3, 3, 5, 12, 30])
            words[word] += n
            texts += [f"{word.upper() if word.isascii() else word}, "] * n
    docs = spark.createDataFrame([(t,) for t in [*texts, None, "", "123 !"]], "text string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == expected(words)
    assert any(form for form, *_ in found.values())


def test_chains_lead_to_the_last_form(spark):
    counts = {"colour": 100, "colou": 40, "colo": 200, "olou": 7, "colouu": 50, "ccolouu": 10, "ccoloouu": 3}
    docs = spark.createDataFrame([(" ".join([word] * n),) for word, n in counts.items()], "text string")
    assert {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()} == expected(Counter(counts))


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([("Ab-ÉÀ9abĀé", 1), ("AB", 2)], "text string, n int")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"ab": 3, "ÉÀ": 1, "é": 1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(docs).count() == 0
    assert near_words(word_counts(docs)).count() == 0


def test_vocabulary_is_never_copied_through_the_driver(spark):
    words = spark.createDataFrame([("house", 9), ("hause", 3), ("mouse", 4)], "word string, n long")
    docs = spark.createDataFrame([("house " * 9 + "hause " * 3,)], "text string")
    for found in (near_words(words), spelling_variants(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
