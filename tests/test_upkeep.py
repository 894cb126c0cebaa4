"""Deleting rows and compacting files: only the leaves concerned change, and failures change nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wharf import ColumnDef, TableSpec, Warehouse

TABLE = "ods.visits"


@pytest.fixture()
def loaded(spark):
    wh = Warehouse.for_run(spark, "upkeep")
    columns = (ColumnDef("id", "bigint"), ColumnDef("place", "string"))
    wh.create_table(TableSpec("ods", "visits", columns, pri_type="list", pri_field="place"))
    for place in ("a", "b", "c"):
        wh.add_list_partition(TABLE, f"p_{place}", [place])
    for part in range(3):
        rows = spark.range(part * 100, part * 100 + 100).select("id", F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("place"))
        wh.write(rows.unionByName(spark.createDataFrame([(None, "a")], "id bigint, place string")), TABLE, overwrite=False)
    return wh


def files(wh: Warehouse, leaf: str) -> set[str]:
    return {r[0] for r in wh.spark.read.format("binaryFile").load(f"{wh.location(TABLE)}/part_l0={leaf}/*").select("path").collect()}


def test_delete_rewrites_only_leaves_with_such_rows(spark, loaded):
    before = {leaf: files(loaded, leaf) for leaf in ("p_a", "p_b", "p_c")}
    # ids 0, 3, ... lie in p_a; every row of p_b goes; 5000 is nowhere, and NULL deletes nothing
    ids = [0, 3, 3, 5000, None, *range(1, 300, 3)]
    touched = loaded.delete_rows(TABLE, spark.createDataFrame([(i,) for i in ids], "id bigint"), "id")
    assert {leaf[0] for leaf in touched} == {"p_a", "p_b"}
    left = [r.id for r in loaded.read(TABLE).collect()]
    assert sorted(i for i in left if i is not None) == [i for i in range(300) if i % 3 != 1 and i not in (0, 3)]
    assert left.count(None) == 3
    assert files(loaded, "p_c") == before["p_c"] and not files(loaded, "p_a") & before["p_a"]
    assert loaded.delete_rows(TABLE, spark.createDataFrame([(1,)], "id bigint"), "id") == set()


def test_failed_delete_keeps_the_rows(spark, loaded):
    # made to fail for the test once rows are compared with the keys
    keys = spark.range(300).select(F.when(F.col("id") == 299, F.raise_error(F.lit("stop")).cast("bigint")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException, match="stop"):
        loaded.delete_rows(TABLE, keys, "id")
    assert loaded.row_count(TABLE) == 303


def test_compaction_bounds_files_by_size(spark, loaded):
    rows = sorted(loaded.read(TABLE).collect(), key=str)
    before = {r.part_l0: r.n_files for r in loaded.leaf_files(TABLE).collect()}
    assert all(n >= 3 for n in before.values())
    assert {leaf[0] for leaf in loaded.compact(TABLE)} == set(before)
    assert {r.part_l0: r.n_files for r in loaded.leaf_files(TABLE).collect()} == dict.fromkeys(before, 1)
    assert sorted(loaded.read(TABLE).collect(), key=str) == rows
    assert loaded.compact(TABLE) == set()


def test_compaction_keeps_as_many_files_as_the_size_allows(spark, loaded):
    size = max(r.size_bytes for r in loaded.leaf_files(TABLE).collect())
    loaded.compact(TABLE, file_bytes=size // 3)
    for r in loaded.leaf_files(TABLE).collect():
        assert 1 <= r.n_files <= 1 + r.size_bytes // (size // 3)
    assert loaded.row_count(TABLE) == 303
