"""Shared steps of the warehouse jobs: inputs, provisioning and the log table.

Every job reads its inputs from one folder holding one Parquet file per raw
table (``<folder>/<name>.parquet``) and works in a warehouse of its own,
created under the cluster's shared folder, so jobs never see each other's
tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.partitions import (
    Layout,
    Level,
    Partition,
    PartitionError,
    add_partition,
    validate_level,
)
from wharf.sources.warehouse import ColumnDef, DefinitionError, TableSpec, Warehouse, spec_from_row

LOG_COLUMNS = (
    "row_id",
    "load_batch",
    "ds",
    "platform",
    "app_id",
    "user_key",
    "action",
    "amount_cents",
    "duration_ms",
    "note",
)
LOG_DAILY = 101


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def typed_log_rows(df: DataFrame) -> DataFrame:
    """log rows with the event day as DATE, columns in declared order."""
    return df.select(*[F.col(c).cast("date").alias(c) if c == "ds" else F.col(c) for c in LOG_COLUMNS])


@dataclass
class Provisioned:
    tbl_id: int
    db_name: str
    tbl_name: str
    created: bool
    reason: str | None
    spec: TableSpec | None = None

    @property
    def table(self) -> str:
        return f"{self.db_name}.{self.tbl_name}"


def _level_partitions(pdefs: Iterable, tbl_id: int, level: int) -> list:
    rows = [r for r in pdefs if r["tbl_id"] == tbl_id and r["level"] == level]
    return sorted(rows, key=lambda r: (r["declared_ts"], r["def_id"]))


def plan_table(tdef, pdefs: list) -> tuple[TableSpec, Layout | None, str | None]:
    """The spec and partition layout of one declared table, or why it is refused."""
    spec = spec_from_row(tdef)
    problem = spec.problem()
    if problem:
        return spec, None, problem
    levels = spec.level_defs()
    declared_levels = {r["level"] for r in pdefs if r["tbl_id"] == tdef["tbl_id"]}
    for lv in declared_levels:
        if lv >= len(levels):
            return spec, None, f"partitions declared on level {lv}, which the table does not have"
    layout = Layout(tuple(Level(t, f) for t, f in levels))
    for i, (t, f) in enumerate(levels):
        rows = _level_partitions(pdefs, tdef["tbl_id"], i)
        parts = [Partition(r["part_name"], r["part_kind"], tuple(r["part_values"] or ())) for r in rows]
        problems = validate_level(t, parts, spec.column_type(f))
        for r, p, prob in zip(rows, parts, problems):
            if prob is not None:
                return spec, None, f"partition {r['part_name']!r} (def {r['def_id']}): {prob}"
            layout = add_partition(layout, i, p, spec.column_type(f))
    return spec, layout, None


def provision(
    wh: Warehouse,
    table_defs: DataFrame,
    partition_defs: DataFrame,
    only: Iterable[int] | None = None,
) -> list[Provisioned]:
    """Create every valid declared table with its partitions.

    The definition tables are catalog metadata (a handful of rows per table),
    so they are read on the Spark driver, which issues the DDL.
    """
    tdefs = sorted(table_defs.collect(), key=lambda r: r["tbl_id"])
    pdefs = partition_defs.collect()
    wanted = set(only) if only is not None else None
    out = []
    for tdef in tdefs:
        if wanted is not None and tdef["tbl_id"] not in wanted:
            continue
        spec, layout, reason = plan_table(tdef, pdefs)
        created = False
        if reason is None:
            try:
                wh.create_table(spec, layout)
                created = True
            except (DefinitionError, PartitionError) as e:
                reason = str(e)
        out.append(Provisioned(tdef["tbl_id"], tdef["db_name"], tdef["tbl_name"], created, reason, spec))
    return out


def orphan_partitions(table_defs: DataFrame, partition_defs: DataFrame) -> DataFrame:
    """Partition declarations whose table is not declared."""
    return partition_defs.join(table_defs.select("tbl_id"), "tbl_id", "left_anti")


def provisioned_warehouse(
    spark: SparkSession, folder: str, label: str, only: Iterable[int] | None = None
) -> tuple[Warehouse, list[Provisioned]]:
    wh = Warehouse.for_run(spark, label)
    report = provision(
        wh, read_table(spark, folder, "table_defs"), read_table(spark, folder, "partition_defs"), only
    )
    return wh, report


LINEAGE_COLUMNS = (
    ColumnDef("row_id", "bigint", "source row id"),
    ColumnDef("load_batch", "bigint", "load the row came with"),
)


def create_declared_table(
    spark: SparkSession,
    folder: str,
    tbl_id: int,
    label: str,
    lineage: tuple[ColumnDef, ...] = (),
    wh: Warehouse | None = None,
) -> tuple[Warehouse, str]:
    """One declared table with its partitions, optionally with lineage columns.

    Lineage columns (source ids) are stored ahead of the declared columns so
    that loads can be audited row by row; the table keeps its declared name,
    storage and partitions.
    """
    tdefs = read_table(spark, folder, "table_defs").where(F.col("tbl_id") == tbl_id).collect()
    if not tdefs:
        raise DefinitionError(f"table {tbl_id} is not declared")
    pdefs = read_table(spark, folder, "partition_defs").where(F.col("tbl_id") == tbl_id).collect()
    spec, layout, reason = plan_table(tdefs[0], pdefs)
    if reason is not None:
        raise DefinitionError(f"table {tbl_id} cannot be created: {reason}")
    if lineage:
        declared = [c for c in spec.columns if c.name not in {x.name for x in lineage}]
        spec = replace(spec, columns=tuple(lineage) + tuple(declared))
    wh = wh or Warehouse.for_run(spark, label)
    wh.create_table(spec, layout)
    return wh, f"{spec.db}.{spec.name}"


def create_log_table(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, str]:
    """The declared day-and-platform log table, keeping row_id and load_batch."""
    return create_declared_table(spark, folder, LOG_DAILY, label, LINEAGE_COLUMNS)


def loaded_log_table(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, str]:
    """The day-and-platform log table loaded with every log row, repeats kept."""
    wh, table = create_log_table(spark, folder, label)
    wh.write(typed_log_rows(read_table(spark, folder, "log_rows")), table)
    return wh, table


def log_table_spec(db: str, name: str, **kwargs) -> TableSpec:
    """A table with the log-row columns (ds as DATE)."""
    types = {
        "row_id": "bigint",
        "load_batch": "bigint",
        "ds": "date",
        "platform": "string",
        "app_id": "bigint",
        "user_key": "bigint",
        "action": "string",
        "amount_cents": "bigint",
        "duration_ms": "int",
        "note": "string",
    }
    return TableSpec(db, name, tuple(ColumnDef(c, types[c]) for c in LOG_COLUMNS), **kwargs)
