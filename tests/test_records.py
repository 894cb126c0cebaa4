"""Delimited records: split undoes join, edge records survive, checks order."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wharf.functions.records import (
    FIELD_SEP,
    join_record,
    log_record_check,
    log_record_columns,
    split_record,
    strip_one_cr,
)

EDGE_TEXTS = ["", "a\x01\x01", "\x01a", "\\N", " pad ", 'q"uote', "line\nbreak", "cr\r\nlf", "emoji 😀", "x\r"]


def test_split_keeps_every_field(spark):
    df = spark.createDataFrame([(t,) for t in EDGE_TEXTS], "t string")
    got = {r.t: r.f for r in df.select("t", split_record("t").alias("f")).collect()}
    assert got[""] == [""]
    assert got["a\x01\x01"] == ["a", "", ""]
    assert got["\x01a"] == ["", "a"]
    assert got["\\N"] == [None]
    assert got["x\r"] == ["x\r"]
    assert got["emoji 😀"] == ["emoji 😀"]


def test_join_writes_null_marker_and_refuses_delimiter(spark):
    df = spark.createDataFrame([("a", None, "c")], "a string, b string, c string")
    assert df.select(join_record(["a", "b", "c"]).alias("r")).first().r == f"a{FIELD_SEP}\\N{FIELD_SEP}c"
    bad = spark.createDataFrame([("x\x01y", "z")], "a string, b string")
    with pytest.raises(PySparkException):
        bad.select(join_record(["a", "b"])).collect()


field_text = st.text(alphabet=st.characters(blacklist_characters="\x01", blacklist_categories=("Cs",)), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), field_text.filter(lambda s: s != "\\N")), min_size=1, max_size=5))
def test_split_undoes_join(spark, fields):
    cols = [f"c{i}" for i in range(len(fields))]
    df = spark.createDataFrame([tuple(fields)], ", ".join(f"{c} string" for c in cols))
    back = df.select(split_record(join_record(cols)).alias("f")).first().f
    assert back == fields


# Payloads made up for the test: valid records and one of each fault.
REASONS = [
    (None, "null"),
    (b"", "empty"),
    (b"\xff\x01x", "utf8"),
    (b"2026-03-01\x01web\x01700001\x019000000000001\x01click\x01\\N\x0112", "arity"),
    (b"2026-02-30\x01web\x01700001\x019000000000001\x01click\x01\\N\x0112\x01note", "date"),
    (b"2026/03/01\x01web\x01700001\x019000000000001\x01click\x01\\N\x0112\x01note", "date"),
    (b"2026-03-01\x01web\x01 700001\x019000000000001\x01click\x01\\N\x0112\x01note", "number"),
    (b"2026-03-01\x01web\x01700001\x019000000000001\x01click\x01abc\x0112\x01note", "number"),
    (b"2026-03-01\x01web\x01700001\x019000000000001\x01click\x01-250\x0112\x01no\x01te", "arity"),
    (b"2026-03-01\x01web\x01700001\x019000000000001\x01click\x01-250\x0112\x01", "ok"),
    (b"2026-03-01\x01\\N\x01700001\x01-9\x01click\x01\\N\x0199999\x01\xc3\xa9t\xc3\xa9", "ok"),
]


def test_record_checks_in_order(spark):
    df = spark.createDataFrame([(v,) for v, _ in REASONS], "value binary")
    got = [r.reason for r in df.select(log_record_check("value").alias("reason")).collect()]
    assert got == [want for _, want in REASONS]


def test_record_columns_are_typed_and_null_marker_reads_null(spark):
    df = spark.createDataFrame([(REASONS[-1][0],)], "value binary")
    row = df.select(*log_record_columns("value")).first()
    assert row.platform is None and row.amount_cents is None
    assert row.user_key == -9 and row.duration_ms == 99999 and row.note == "été"


def test_strip_one_cr(spark):
    df = spark.createDataFrame([(b"a\r",), (b"a\r\r",), (b"",), (b"\r",)], "value binary")
    got = [bytes(r.v) for r in df.select(strip_one_cr("value").alias("v")).collect()]
    assert got == [b"a", b"a\r", b"", b""]


def test_strip_one_cr_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "value binary")
    assert df.select(strip_one_cr(F.col("value")).alias("v")).first().v is None
