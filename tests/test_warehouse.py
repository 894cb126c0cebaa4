"""The write protocol and the partition operations of the warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wharf.plans.partitions import PartitionError
from wharf.sources.warehouse import ColumnDef, DefinitionError, TableSpec, Warehouse

COLS = (ColumnDef("id", "bigint", "row id"), ColumnDef("ds", "date"), ColumnDef("platform", "string"), ColumnDef("note", "string"))


def _table(spark, root, name="t", **kw) -> tuple[Warehouse, str]:
    wh = Warehouse(spark, namespace="x" + root.rsplit("-", 1)[-1], root=root)
    spec = TableSpec("ods", name, COLS, pri_type="range", pri_field="ds", sub_type="list", sub_field="platform", **kw)
    wh.create_table(spec)
    t = f"ods.{name}"
    wh.add_range_partition(t, "p_03", "2026-04-01")
    wh.add_range_partition(t, "p_04", "2026-05-01")
    wh.add_default_partition(t)
    wh.add_list_partition(t, "sp_mobile", ["ios", "android"], level=1)
    wh.add_list_partition(t, "sp_web", ["web"], level=1)
    wh.add_default_partition(t, level=1)
    return wh, t


def _rows(spark):
    d = dt.date
    # Rows made up for the test, with odd keys: NULL day, padded and mixed-case platforms.
    data = [
        (1, d(2026, 3, 5), "ios", "a"),
        (2, d(2026, 4, 1), "web", None),
        (3, d(2026, 4, 30), " web", ""),
        (4, None, "iOS", "x\ny"),
        (5, d(2026, 6, 1), None, "\\N"),
        (5, d(2026, 6, 1), None, "\\N"),
    ]
    return spark.createDataFrame(data, "id bigint, ds date, platform string, note string")


def _leaves(wh, t):
    return sorted((r.id, r.part_l0, r.part_l1) for r in wh.read(t, with_partitions=True).collect())


def test_routing_and_pruned_reads(spark, scratch):
    wh, t = _table(spark, scratch)
    wh.write(_rows(spark), t)
    assert _leaves(wh, t) == [
        (1, "p_03", "sp_mobile"),
        (2, "p_04", "sp_web"),
        (3, "p_04", "default"),
        (4, "default", "default"),
        (5, "default", "default"),
        (5, "default", "default"),
    ]
    df = wh.read(t, ["p_04"], ["sp_web", "default"])
    assert sorted(r.id for r in df.collect()) == [2, 3]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part_l0" in plan and "BatchEvalPython" not in plan
    with pytest.raises(PartitionError):
        wh.read(t, ["p_99"])


def test_failed_overwrite_keeps_old_rows(spark, scratch):
    wh, t = _table(spark, scratch)
    wh.write(_rows(spark), t)
    bad = _rows(spark).where("id = 1")
    with pytest.raises(PySparkException):
        wh.write(bad, t, "p_04", "sp_web")
    assert len(_leaves(wh, t)) == 6


def test_targeted_overwrite_replaces_only_its_leaf_even_when_empty(spark, scratch):
    wh, t = _table(spark, scratch)
    wh.write(_rows(spark), t)
    wh.write(_rows(spark).where("id = 99"), t, "p_04", "sp_web")
    assert [x[0] for x in _leaves(wh, t)] == [1, 3, 4, 5, 5]
    wh.write(_rows(spark).where("id = 3"), t, "p_04")
    assert [x[0] for x in _leaves(wh, t)] == [1, 3, 4, 5, 5]
    wh.write(_rows(spark).where("id = 99"), t)
    assert _leaves(wh, t) == []


def test_append_keeps_repeats(spark, scratch):
    wh, t = _table(spark, scratch)
    wh.write(_rows(spark), t)
    wh.write(_rows(spark).where("id = 1"), t, overwrite=False)
    assert [x[0] for x in _leaves(wh, t)].count(1) == 2


def test_no_default_fails_whole_load(spark, scratch):
    wh = Warehouse(spark, namespace="y" + scratch.rsplit("-", 1)[-1], root=scratch)
    wh.create_table(TableSpec("ods", "l", COLS, pri_type="list", pri_field="platform"))
    wh.add_list_partition("ods.l", "sp_web", ["web"])
    with pytest.raises(PySparkException):
        wh.write(_rows(spark), "ods.l")
    assert wh.row_count("ods.l") == 0


def test_new_partition_moves_rows_out_of_default(spark, scratch):
    wh, t = _table(spark, scratch)
    wh.write(_rows(spark), t)
    wh.add_range_partition(t, "p_05", "2026-06-02")
    wh.add_list_partition(t, "sp_odd", [" web"], level=1)
    assert _leaves(wh, t) == [
        (1, "p_03", "sp_mobile"),
        (2, "p_04", "sp_web"),
        (3, "p_04", "sp_odd"),
        (4, "default", "default"),
        (5, "p_05", "default"),
        (5, "p_05", "default"),
    ]
    with pytest.raises(PartitionError):
        wh.add_list_partition(t, "sp_dup", ["web"], level=1)


def test_drop_truncate_and_widening(spark, scratch):
    wh, t = _table(spark, scratch)
    wh.write(_rows(spark), t)
    wh.drop_partition(t, "p_03")
    assert not wh.partition_exists(t, "p_03")
    wh.write(_rows(spark).where("id = 1"), t, overwrite=False)
    assert (1, "p_04", "sp_mobile") in _leaves(wh, t)
    wh.truncate_partition(t, "p_04", "sp_web")
    assert wh.partition_exists(t, "sp_web")
    assert 2 not in [x[0] for x in _leaves(wh, t)]
    wh.truncate_table(t)
    assert wh.row_count(t) == 0 and wh.table_exists(t)
    wh.drop_table(t)
    assert not wh.table_exists(t)


def test_sizes_add_up(spark, scratch):
    wh, t = _table(spark, scratch)
    wh.write(_rows(spark), t)
    sizes = {(r.part_l0, r.part_l1): r.size_bytes for r in wh.leaf_sizes(t).collect()}
    counts = {}
    for _, a, b in _leaves(wh, t):
        counts[(a, b)] = counts.get((a, b), 0) + 1
    assert len(sizes) == 9
    for leaf, size in sizes.items():
        assert (size > 0) == (leaf in counts)
    assert sum(sizes.values()) == wh.table_size(t)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "text"])
@pytest.mark.parametrize("compress", [True, False])
def test_formats_round_trip(spark, scratch, fmt, compress):
    wh = Warehouse(spark, namespace=f"f{fmt}{int(compress)}" + scratch.rsplit("-", 1)[-1], root=scratch)
    wh.create_table(TableSpec("ods", "f", COLS, format=fmt, compress=compress, delimiter="\x01" if fmt == "text" else None))
    # Notes made up for the test, with the characters text storage must survive.
    notes = [None, "", " pad ", "tab\there", 'q"uo"te', "a\nb", "c\r\nd", "x\r", "emoji 😀", "del\x01im", ",", "\\N"]
    df = spark.createDataFrame([(i, None, "web", n) for i, n in enumerate(notes)], "id bigint, ds date, platform string, note string")
    wh.write(df, "ods.f")
    back = {r.id: r.note for r in wh.read("ods.f").collect()}
    for i, n in enumerate(notes):
        want = None if (fmt == "text" and n == "\\N") else n
        assert back[i] == want, (i, n, back[i])
    info = wh.table_info("ods.f")
    assert info["format"] == fmt and info["compressed"] == compress


def test_string_lists_are_cast_by_position_or_refused(spark, scratch):
    wh = Warehouse(spark, namespace="s" + scratch.rsplit("-", 1)[-1], root=scratch)
    wh.create_table(TableSpec("ods", "s", COLS))
    good = spark.createDataFrame([(["1", "2026-03-01", None, "n"],)], "fields array<string>")
    wh.write_strings(good, "ods.s")
    row = wh.read("ods.s").first()
    assert row.id == 1 and row.ds == dt.date(2026, 3, 1) and row.platform is None
    for bad in (["1", "2026-03-01", "web"], ["x", "2026-03-01", "web", "n"]):
        with pytest.raises(PySparkException):
            wh.write_strings(spark.createDataFrame([(bad,)], "fields array<string>"), "ods.s")
    assert wh.row_count("ods.s") == 1


def test_binary_records_need_a_target_when_key_is_not_stored(spark, scratch):
    wh = Warehouse(spark, namespace="b" + scratch.rsplit("-", 1)[-1], root=scratch)
    wh.create_table(TableSpec("ods", "b", (ColumnDef("value", "binary"),), pri_type="list", pri_field="route"))
    wh.add_list_partition("ods.b", "r_a", ["a"])
    wh.add_default_partition("ods.b")
    payloads = [b"", b"\x00", b"\xff", b"\x08\x96\x01", b"\x0a"]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    with pytest.raises(DefinitionError):
        wh.write_records(df, "ods.b")
    wh.write_records(df, "ods.b", "r_a")
    got = sorted(bytes(r.value) for r in wh.read_records("ods.b", ["r_a"]).collect())
    assert got == sorted(payloads)


def test_locators(spark, scratch):
    wh, t = _table(spark, scratch, name="log_daily")
    wh.write(_rows(spark), t)
    assert sorted(r.id for r in wh.read_url("table://ODS/LOG_DAILY/p_04,default/*").collect()) == [2, 3, 4, 5, 5]
    wh.write_url(_rows(spark).where("id = 2"), "table://ods/log_daily/p_04/sp_web", overwrite=False)
    assert [x[0] for x in _leaves(wh, t)].count(2) == 2
    with pytest.raises(ValueError):
        wh.read_url("tables://ods/log_daily")


def test_definition_rules(spark, scratch):
    wh = Warehouse(spark, namespace="d" + scratch.rsplit("-", 1)[-1], root=scratch)
    for spec in (
        TableSpec("ods", "a", COLS, format="csv"),
        TableSpec("ods", "a", COLS, pri_type="hash", pri_field="ds"),
        TableSpec("ods", "a", COLS, sub_type="list", sub_field="platform"),
        TableSpec("ods", "a", COLS, pri_type="range", pri_field="missing"),
        TableSpec("ods", "a", (ColumnDef("part_l0", "string"),)),
        TableSpec("ods", "a", (ColumnDef("v", "binary"),), format="text"),
    ):
        with pytest.raises(DefinitionError):
            wh.create_table(spec)
    assert not wh.table_exists("ods.a")


def test_observed_leaves_when_every_row_group_is_pruned(spark, scratch):
    src = f"{scratch}/src"
    spark.range(100).select(F.col("id"), F.lit("web").alias("platform")).write.parquet(src)
    wh = Warehouse(spark, namespace="o" + scratch.rsplit("-", 1)[-1], root=scratch)
    wh.create_table(TableSpec("ods", "o", (ColumnDef("id", "bigint"), ColumnDef("platform", "string")), pri_type="list", pri_field="platform"))
    wh.add_list_partition("ods.o", "sp_web", ["web"])
    wh.add_default_partition("ods.o")
    nothing = spark.read.parquet(src).where(F.col("id") > 1000)
    assert wh.write(nothing, "ods.o", "sp_web") == set()


def _brute_leaf(ds, platform):
    if ds is None or ds >= dt.date(2026, 5, 1):
        l0 = "default"
    elif ds < dt.date(2026, 4, 1):
        l0 = "p_03"
    else:
        l0 = "p_04"
    l1 = {"ios": "sp_mobile", "android": "sp_mobile", "web": "sp_web"}.get(platform, "default")
    return l0, l1


_days = st.one_of(st.none(), st.dates(dt.date(2026, 2, 1), dt.date(2026, 6, 30)))
_platforms = st.one_of(st.none(), st.sampled_from(["ios", "android", "web", "Web", " web", "", "mini"]))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(_days, _platforms), min_size=0, max_size=25))
def test_every_row_lands_in_exactly_one_declared_leaf(spark, rows):
    import uuid

    from wharf.session import new_run_dir

    root = new_run_dir(spark, "prop")
    wh, t = _table(spark, root, name=f"p{uuid.uuid4().hex[:6]}")
    df = spark.createDataFrame(
        [(i, d, p, None) for i, (d, p) in enumerate(rows)], "id bigint, ds date, platform string, note string"
    )
    wh.write(df, t)
    got = sorted((r.id, r.part_l0, r.part_l1) for r in wh.read(t, with_partitions=True).collect())
    assert got == sorted((i, *_brute_leaf(d, p)) for i, (d, p) in enumerate(rows))


def test_partitions_declared_elsewhere_are_seen_and_kept(spark, scratch):
    wh, t = _table(spark, scratch)
    other = Warehouse(spark, namespace=wh.namespace, root=wh.root)
    assert other.partition_exists(t, "p_04") and not other.partition_exists(t, "p_06")
    wh.add_range_partition(t, "p_06", "2026-07-01")
    other.write(_rows(spark).where("id = 5"), t)
    assert _leaves(other, t) == [(5, "p_06", "default")] * 2
    other.add_range_partition(t, "p_07", "2026-08-01")
    assert wh.partition_exists(t, "p_06") and wh.partition_exists(t, "p_07")


@pytest.mark.parametrize(
    ("key", "bounds", "values"),
    [("bigint", ["10000000", "20001231"], [5, 20001230]), ("string", ["h", "q"], ["abc", "m"])],
)
def test_range_bounds_compare_like_the_key(spark, scratch, key, bounds, values):
    wh = Warehouse(spark, namespace="x" + scratch.rsplit("-", 1)[-1], root=scratch)
    columns = (ColumnDef("k", key), ColumnDef("about", "struct<userId:bigint>"))
    wh.create_table(TableSpec("ods", "r", columns, pri_type="range", pri_field="k"))
    wh.add_range_partition("ods.r", "p_a", bounds[0])
    wh.add_range_partition("ods.r", "p_b", bounds[1])
    with pytest.raises(PartitionError):
        wh.add_range_partition("ods.r", "p_c", bounds[0])
    rows = spark.createDataFrame([(v, (1,)) for v in values], f"k {key}, about struct<userId:bigint>")
    wh.write(rows, "ods.r")
    got = wh.read("ods.r", with_partitions=True)
    assert sorted((r.k, r.part_l0) for r in got.collect()) == [(values[0], "p_a"), (values[1], "p_b")]
    assert got.schema["about"].dataType.names == ["userId"]


def test_definitions_may_speak_of_tokens(spark, scratch):
    wh = Warehouse(spark, namespace="x" + scratch.rsplit("-", 1)[-1], root=scratch)
    wh.create_table(TableSpec("ods", "n", (ColumnDef("n", "bigint", "token count"),)))
    assert Warehouse(spark, namespace=wh.namespace, root=wh.root).table_info("ods.n")["col_comments"] == ["token count"]
    with pytest.raises(DefinitionError):
        wh.metadata("ods.missing")
