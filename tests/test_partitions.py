"""Partition rules and routing, checked against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wharf.plans.partitions import (
    Layout,
    Level,
    Partition,
    PartitionError,
    add_partition,
    route,
    selection,
    validate_level,
)

def R(name: str, bound: str) -> Partition:
    return Partition(name, "range", (bound,))


def L(name: str, *values: str) -> Partition:
    return Partition(name, "list", tuple(values))


D = Partition("default", "default")


def test_first_problem_of_each_declaration():
    parts = [
        R("p_b", "2026-05-01"),
        R("p_a", "2026-04-01"),
        R("p_a", "2026-06-01"),
        D,
        D,
        R("Bad-Name", "2026-07-01"),
        L("p_list", "x"),
        Partition("default", "range", ("2026-08-01",)),
    ]
    assert validate_level("range", parts) == [
        None,
        "bound_order",
        "duplicate_name",
        None,
        "duplicate_name",
        "bad_name",
        "bad_kind",
        "bad_name",
    ]


def test_lists_overlap_only_with_earlier_valid_lists():
    parts = [L("sp_x", "ios", "web"), L("sp_y", "web", "a:b", "c,d"), L("sp_z"), L("sp_w", "a:b")]
    assert validate_level("list", parts) == [None, "overlap", "empty_list", None]
    assert validate_level(None, parts[:1]) == ["bad_level"]


def test_numeric_lists_compare_as_numbers():
    assert validate_level("list", [L("a", "10"), L("b", "010")], "bigint") == [None, "overlap"]
    assert validate_level("list", [L("a", "10"), L("b", "010")], "string") == [None, None]


def test_add_partition_refuses_and_keeps_ranges_ordered():
    layout = Layout((Level("range", "ds"),))
    layout = add_partition(layout, 0, R("p1", "2026-04-01"), "date")
    layout = add_partition(layout, 0, D, "date")
    layout = add_partition(layout, 0, R("p2", "2026-05-01"), "date")
    assert layout.level(0).names == ["p1", "p2", "default"]
    with pytest.raises(PartitionError):
        add_partition(layout, 0, R("p0", "2026-03-01"), "date")
    with pytest.raises(PartitionError):
        add_partition(layout, 0, D, "date")


def _brute_range(bounds, has_default, key):
    if key is None:
        return "default" if has_default else None
    for i, b in enumerate(bounds):
        if key < b:
            return f"r{i}"
    return "default" if has_default else None


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.integers(-50, 50), min_size=1, max_size=40, unique=True),
    st.booleans(),
    st.lists(st.one_of(st.none(), st.integers(-60, 60)), min_size=1, max_size=30),
)
def test_range_tree_matches_linear_search(spark, bounds, has_default, keys):
    bounds = sorted(bounds)
    parts = [R(f"r{i}", str(b)) for i, b in enumerate(bounds)] + ([D] if has_default else [])
    level = Level("range", "k", tuple(parts))
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = [r.p for r in df.select(route(level, F.col("k"), "int").alias("p")).collect()]
    assert got == [_brute_range(bounds, has_default, k) for k in keys]


def test_range_bounds_compare_in_key_type(spark):
    level = Level("range", "k", (R("small", "10"), D))
    df = spark.createDataFrame([(9,), (10,), (-5,), (None,)], "k bigint")
    got = [r.p for r in df.select(route(level, F.col("k"), "bigint").alias("p")).collect()]
    assert got == ["small", "default", "small", "default"]


def test_date_bounds_equal_and_just_below(spark):
    level = Level("range", "ds", (R("p_03", "2026-04-01"), R("p_04", "2026-05-01")))
    days = [dt.date(2026, 3, 31), dt.date(2026, 4, 1), dt.date(2026, 4, 30), dt.date(2026, 5, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "ds date")
    got = [r.p for r in df.select(route(level, F.col("ds"), "date").alias("p")).collect()]
    assert got == ["p_03", "p_04", "p_04", None, None]


def test_lists_match_exactly(spark):
    level = Level("list", "platform", (L("sp_mobile", "ios", "android"), L("sp_web", "web"), D))
    keys = ["ios", "iOS", " web", "web", "", None, "android "]
    df = spark.createDataFrame([(k,) for k in keys], "platform string")
    got = [r.p for r in df.select(route(level, F.col("platform"), "string").alias("p")).collect()]
    assert got == ["sp_mobile", "default", "default", "sp_web", "default", "default", "default"]


def test_selection_refuses_unknown_names():
    layout = Layout((Level("range", "ds", (R("p1", "2026-04-01"), D)),))
    selection(layout, ["p1"], None)
    with pytest.raises(PartitionError):
        selection(layout, ["p9"], None)
    with pytest.raises(PartitionError):
        selection(layout, None, ["sp_web"])
