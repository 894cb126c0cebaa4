"""Licence notices as they stand in files: wrapped, commented, or whole."""

from __future__ import annotations

from importlib.resources import files

import pytest

from wharf.llm import licenses

GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""
APACHE = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
int main() {}"""


def full_text(family: str) -> str:
    return files("wharf.llm").joinpath("license_texts", f"{family}.txt").read_text()


@pytest.fixture(scope="module")
def plain(spark):
    """Made-up ordinary documents."""
    return spark.createDataFrame([(i, f"plain words number {i} stand here\n\nand so on") for i in range(300)], "doc_id long, text string")


@pytest.fixture(scope="module")
def model(plain):
    return licenses.fit_licenses(plain)


def test_wrapped_notices_and_full_texts(spark, model):
    texts = {
        "Apache-2.0": APACHE, "GPL-3.0": GPL.format(3), "GPL-2.0": GPL.format(2), "MIT": full_text("MIT"),
        "BSD-3-Clause": full_text("BSD-3-Clause"), "MPL-2.0": full_text("MPL-2.0"),
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {r.name: {n.family for n in r.notices} - {licenses.UNKNOWN} for r in licenses.find_licenses(docs, model, id_col="name").collect()}
    assert found == {family: {family} for family in texts}


def test_a_licence_of_no_known_family_is_unknown(spark, model):
    # a licence made up for the test
    text = "This program is licensed under the terms of the Frobnicate Public License, version 7."
    docs = spark.createDataFrame([(1, text), (2, "The terms of the game are free to read.")], "doc_id long, text string")
    assert {r.doc_id: [n.family for n in r.notices] for r in licenses.find_licenses(docs, model).collect()} == {1: ["unknown"]}


def test_odd_rows(spark, model, plain):
    """Long texts, repeated rows, NULL and empty texts, columns named like the results, and an empty table."""
    long = "some words of a long text\n" * 50_000 + "Released under the MIT License.\n" + "and more words\n" * 50_000
    rows = [(1, long, "x"), (2, "", "x"), (3, None, None), (4, "Released under the MIT License.", "x"), (4, "Released under the MIT License.", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = licenses.find_licenses(docs, model).collect()
    assert {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in found} == {1: [(0, "MIT")], 4: [(0, "MIT")]} and len(found) == 2
    none = plain.limit(0)
    assert licenses.find_licenses(none, licenses.fit_licenses(none)).count() == 0


def test_licences_of_a_table(spark, scratch, plain):
    notice = spark.createDataFrame([(900, APACHE), (901, None)], "doc_id long, text string")
    plain.unionByName(notice).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in licenses.document_licenses(spark, scratch).collect()}
    assert len(rows) == 302 and "Apache-2.0" in rows[900].licenses
    assert all(r.licenses == [] and r.n_notices == 0 for i, r in rows.items() if i != 900)
