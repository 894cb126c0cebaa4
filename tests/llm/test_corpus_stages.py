"""Stages of the corpus pipeline: columns and clean documents stay as they were."""

from __future__ import annotations

import re

import corpus_pipeline
from wharf.llm.decontamination import contamination, decontaminate

PASSAGE = " ".join(f"word{i}" for i in range(40))


def test_contamination_matches_a_search_of_all_windows(spark):
    items = [("i1", PASSAGE), ("i2", "Short Item"), ("i3", None), ("i4", "!")]
    texts = [None, "", "a short item here", "short, ITEM", PASSAGE, f"x {PASSAGE[:120]} y", "clean " * 300 + "short item", "short"]
    docs = spark.createDataFrame([(i, t, 777) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    want = {}
    for key, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            long = words(passage)
            size = min(13, len(long))
            windows = {tuple(long[i : i + size]) for i in range(len(long) - size + 1)} if long else set()
            for i in range(len(own) - size + 1 if windows else 0):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        want[key] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    judged = contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in judged} == want
    kept = decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(i, t, 777) for i, t in enumerate(texts) if not want[i][3]}
    cleaned = {r.doc_id: r.text for r in decontaminate(docs, benchmark, remove="spans").collect()}
    assert cleaned[2] == "a here" and cleaned[7] == "short" and cleaned[0] is None


def test_language_stage_keeps_clashing_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60).selectExpr("*", "'mine' as lang_pred", "doc_id as score")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r.lang_pred == "mine" and r.score == r.doc_id for r in rows)
