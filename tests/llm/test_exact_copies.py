"""Exact copies: against grouping in plain Python, with full tries and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from wharf.llm.exact_copies import RadixTrie, document_copies, exact_copies, without_exact_copies


def expected(rows: list, keep=max) -> list:
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    return sorted(
        (key, keep(keys), len(keys), key == keep(keys), hashlib.sha256(text.encode()).hexdigest())
        for text, keys in groups.items()
        for key in keys
    )


def test_trie_keeps_texts_apart():
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(2000)]
    trie, seen = RadixTrie(), {}
    for text in texts:
        assert trie.place(text, lambda t=text: t) == text
        seen[text] = None
    assert trie.place(b"abc", lambda: b"new", grow=False) is None
    assert all(trie.place(text, lambda: b"new", grow=False) == text for text in seen)


@pytest.mark.parametrize("owned_bytes", [1, 200, 1 << 20])
def test_copies_match_plain_grouping(spark, owned_bytes):
    """Also when tries are too small for their texts, so that most go through several rounds."""
    draw = random.Random(2)
    texts = ["", None, "a", "ab", "abc", "é", "é", "long " * 30_000, "long " * 30_000 + "x"]
    rows = [(i, draw.choice(texts)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = exact_copies(docs, owned_bytes=owned_bytes)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "x", 1), (None, "x", 2), (1, "y", 3), (1, "y", 4), (None, "y", 5), (2, None, 6), (3, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long")
    found = sorted(map(tuple, exact_copies(docs, keep="smallest").drop("text_sha256").collect()), key=str)
    assert found == sorted(
        [(None, None, 2, True)] * 2 + [(1, 1, 3, True)] * 2 + [(None, 1, 3, False), (2, 2, 2, True), (3, 2, 2, False)], key=str
    )
    kept = without_exact_copies(docs.where("doc_id is not null"))
    assert kept.columns == docs.columns
    assert sorted(r.keep_id for r in kept.collect()) == [3, 4, 7]
    assert exact_copies(docs.limit(0)).count() == 0


def test_documents_table(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_copies(spark, f"{data_root}/odd").collect())) == expected(rows)
