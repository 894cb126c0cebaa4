"""The text operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from wharf.llm import byte_bpe, decontamination, language_id, licenses, ngram_join, pii, token_counts, toxicity, warc
from wharf.llm.nearest_vectors import nearest

ODD = [(1, None), (2, ""), (3, " \n "), (4, "x"), (4, "x"), (5, "Ω 中文 😀 'll"), (6, "word " * 30_000)]
PIECES = ["a", "the", "é", "'ll", " ", "  ", "\n", "12", "中", "😀", "%%", "Σ", "<|endoftext|>", "\x1c"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 0, 1) for i, t in ODD], "doc_id long, text string, n_words int, score int")


def test_tree_encoding_equals_encoding_in_one_go():
    encoder = byte_bpe.TreeEncoder(byte_bpe.read_vocabulary(byte_bpe.VOCABULARY), leaf=8)
    rng = random.Random(1)
    for n in range(600):
        text = "".join(rng.choices(PIECES if n % 2 else PIECES[:4], k=rng.randint(0, 80)))
        ids = encoder.encode(text)
        assert ids == encoder._base.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_transducer_counts_what_the_library_counts():
    machine = token_counts.Transducer(byte_bpe.read_vocabulary(token_counts.VOCABULARY))
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    rng = random.Random(2)
    for _ in range(600):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 40)))
        assert machine.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_tokens_of_odd_rows(odd):
    rows = byte_bpe.encode_texts(odd, byte_bpe.read_vocabulary(byte_bpe.VOCABULARY)).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in rows) == sorted((i, t or "") for i, t in ODD)
    counts = token_counts.count_tokens(odd, byte_bpe.read_vocabulary(token_counts.VOCABULARY)).collect()
    assert {r.doc_id: r.n_tokens for r in counts if r.doc_id in (1, 2, 3, 4, 6)} == {1: 0, 2: 0, 3: 0, 4: 1, 6: 30_000}


def test_benchmark_windows_short_items_and_odd_rows(spark, odd):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"A {passage.upper()} b"), (2, passage[:30]), (3, None), (4, "only x!")], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, "X"), (9, None), (8, "X")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert found == {1: (22, 20, ["7"], True), 2: (10, 0, [], False), 3: (0, 0, [], False), 4: (2, 1, ["8"], True)}
    assert {r.doc_id for r in decontamination.decontaminate(docs, items).collect()} == {2, 3}
    cleaned = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items, remove="spans").collect()}
    assert cleaned == {1: "A b", 2: passage[:30], 3: None, 4: "only "}
    assert decontamination.contamination(odd, items.limit(0)).where("contaminated").count() == 0


def test_personal_data_is_found_and_masked(spark, odd):
    # made up for the test: a well-known test card number, a sample account number and reserved addresses
    text = "é mail a.b@example.com, card 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (555) 555-0100, 192.0.2.7, 1.2.3.999, GB82 WEST 1234 5698 7654 32."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = pii.find_personal_data(docs).first()
    assert [(s.kind, text[s.start : s.end]) for s in row.spans] == [
        ("email", "a.b@example.com"),
        ("ip", "192.0.2.7"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 555-0100"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    masked = pii.mask_personal_data(docs).first().text
    assert masked == "é mail <EMAIL>, card <CARD> or 4111 1111 1111 1112, <PHONE>, <IP>, 1.2.3.999, <IBAN>."
    assert all(not r.spans for r in pii.find_personal_data(odd).collect())
    assert [r.text for r in pii.mask_personal_data(odd).orderBy("doc_id").collect()] == [t for _, t in ODD]


def test_near_copies_form_components(spark, odd):
    words = [f"w{i}" for i in range(200)]
    texts = [words, words, [*words[:-1], "other"], words[:100], words[::-1], ["a", "b"], ["A", "b"]]
    docs = spark.createDataFrame([(i + 1, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {1: (196, 1), 2: (196, 1), 3: (196, 1), 4: (96, 4), 5: (196, 5), 6: (1, 6), 7: (1, 6)}
    assert {r.doc_id for r in ngram_join.without_near_copies(docs).collect()} == {1, 4, 5, 6}
    assert all(r.doc_id == r.component_id for r in ngram_join.similar_documents(odd).collect())
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:80] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table.where("vec_id % 100 = 0 OR vec_id = 60"), table).collect()
    exact = vectors.astype(float)
    for query in (0, 60, 100, 200):
        gap = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        wanted = [i for i in np.lexsort((np.arange(300), gap)).tolist() if i != query][:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == wanted
    assert {r.query_id for r in found} == {0, 60, 100, 200}


def test_neighbours_are_distinct_and_found_where_few_edges_are_kept(spark):
    rng = np.random.default_rng(5)
    plane = rng.normal(size=(1500, 2))
    groups = np.repeat(rng.normal(size=(15, 8)) * 10, 100, axis=0) + rng.normal(size=(1500, 8)) * 0.01
    for vectors in (plane.astype(np.float32), groups.astype(np.float32)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
        found = {}
        for row in nearest(table.where("vec_id % 30 = 0"), table).collect():
            found.setdefault(row.query_id, []).append(row.vec_id)
        hits, exact = 0, vectors.astype(float)
        for query, near in found.items():
            gap = ((exact - exact[query]) ** 2).sum(axis=1)
            gap[query] = np.inf
            assert len(near) == len(set(near)) == 10
            hits += len(set(near) & set(np.argsort(gap)[:10].tolist()))
        assert len(found) == 50 and hits >= 0.98 * 500


def test_languages_and_toxicity_learn_from_labels(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    judged = language_id.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id")
    assert judged.where("lang = lang_pred").count() >= 0.97 * judged.count()
    assert {r.lang_pred for r in language_id.predict_language(odd, None).collect()} == {language_id.UNDETERMINED}
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic").avg("score").collect()
    means = {r.toxic: r["avg(score)"] for r in scored}
    assert means[1] > means[0] + 0.4
    model = toxicity.fit_toxicity(docs, labels)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def test_texts_stay_without_known_languages(spark):
    texts = ["Plain text.", "Ελληνικά", None, "", "12 %"]
    for lang in (None, language_id.UNDETERMINED):
        docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


def test_licence_notices_by_family(spark):
    lines = ["Nothing to see here.", "Released under the MIT License.", "Some text.\n\nLicensed under CC BY-NC 4.0.", None, ""]
    docs = spark.createDataFrame([*enumerate(lines), *((i, f"plain words number {i}") for i in range(10, 60))], "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.fit_licenses(docs)).collect()
    assert {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in found} == {1: [(0, "MIT")], 2: [(1, "CC-BY-NC-4.0")]}


def test_warc_records_link_to_their_response(spark):
    page = "<html><script>x()</script><p>Fish &amp; chips<br>to go</p><a href='/a?b=1&amp;c=2'>more</a></html>"
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    records = warc.derivatives(warc.page_responses(pages, crawled="2026-03-01T00:00:00Z"))
    rows = {(r.target_uri, r.record_type): r for r in records.collect()}
    text, about = rows["http://a.example/", "conversion"], rows["http://a.example/", "metadata"]
    assert text.block == "Fish & chips\nto go\nmore" and text.refers_to == about.refers_to
    assert text.record_id in about.block and "outlink: /a?b=1&c=2" in about.block and text.payload_digest in about.block
    assert text.payload_digest == warc.digest(page.encode()) and rows[None, "conversion"].block == ""
    block = next(r.value for r in records.select(warc.record_text().alias("value")).collect() if "Fish" in r.value)
    assert f"Content-Length: {len(text.block)}\r\n\r\n{text.block}" in block
