"""Loading raw inputs into declared tables, with a quarantine for bad input.

* delimited log-file lines go into the text table ranged on day;
* serialized device records go byte for byte into the binary table,
  one targeted write per declared route partition.

Validation is one column expression, so a line is checked, parsed and routed
in one pass of generated code; invalid input is written to a quarantine
folder with its ids and the reason, and never reaches the table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.records import log_record_check, log_record_columns, strip_one_cr
from wharf.jobs.common import create_declared_table, read_table
from wharf.plans.partitions import route
from wharf.sources.warehouse import ColumnDef, Warehouse

LOG_LINES = 102
DEVICE_RECORDS = 103

LINE_LINEAGE = (
    ColumnDef("line_id", "bigint", "source line id"),
    ColumnDef("file_name", "string", "delivered file"),
    ColumnDef("line_no", "int", "line number in the file"),
)


def quarantine_dir(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/quarantine/{name}"


def checked_lines(raw_lines: DataFrame) -> DataFrame:
    """Each distinct line with its first failed check and typed fields."""
    lines = raw_lines.dropDuplicates(["line_id"])
    value = strip_one_cr(F.col("value"))
    return lines.select(
        "line_id",
        "file_name",
        "line_no",
        log_record_check(value).alias("reason"),
        *log_record_columns(value),
    )


def load_delimited_lines(wh: Warehouse, table: str, raw_lines: DataFrame) -> str:
    """Load valid log-file lines; invalid ones go to the quarantine.

    Returns the quarantine folder (line_id, file_name, line_no, reason).
    """
    checked = checked_lines(raw_lines).persist(StorageLevel.MEMORY_AND_DISK)
    q = quarantine_dir(wh, "log_lines")
    checked.where(F.col("reason") != "ok").select("line_id", "file_name", "line_no", "reason").write.mode(
        "overwrite"
    ).parquet(q)
    wh.write(checked.where(F.col("reason") == "ok"), table)
    checked.unpersist()
    return q


def delimited_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load delimited log-file lines into the text table ranged on day."""
    wh, table = create_declared_table(spark, folder, LOG_LINES, "lines", LINE_LINEAGE)
    load_delimited_lines(wh, table, read_table(spark, folder, "raw_lines"))
    return wh.read(table, with_partitions=True).drop("part_l1")


def load_binary_records(wh: Warehouse, table: str, records: DataFrame, key: str = "route_key") -> str:
    """Store records byte for byte, one targeted write per declared partition.

    The route key is not stored: each write stamps its partition name.  The
    routed input is persisted once, so the writes do not rescan the source.
    NULL payloads go to the quarantine with their record id.
    """
    _, layout = wh.metadata(table)
    level = layout.level(0)
    q = quarantine_dir(wh, "device_records")
    records.where(F.col("value").isNull()).select("record_id", F.lit("null payload").alias("reason")).write.mode(
        "overwrite"
    ).parquet(q)
    target = route(level, F.col(key), "string")
    stored = records.where(F.col("value").isNotNull()).select(target.alias("_route"), "value")
    stored = stored.persist(StorageLevel.MEMORY_AND_DISK)
    for name in level.names:
        wh.write_records(stored.where(F.col("_route") == F.lit(name)).select("value"), table, name)
    stored.unpersist()
    return q


def binary_record_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store serialized device records in the binary table listed on route key."""
    wh, table = create_declared_table(spark, folder, DEVICE_RECORDS, "records")
    load_binary_records(wh, table, read_table(spark, folder, "pb_records"))
    return wh.read(table, with_partitions=True).select("part_l0", "value")


# Partitions read back by scan_binary_records.
SCAN_RECORD_PARTITIONS = ["r_north", "default"]


def scan_binary_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the undecoded records of selected partitions of the binary table."""
    wh, table = create_declared_table(spark, folder, DEVICE_RECORDS, "scanrec")
    load_binary_records(wh, table, read_table(spark, folder, "pb_records"))
    return wh.read_records(table, SCAN_RECORD_PARTITIONS)


DELIMITED_FILE_LOAD_SQL = r"""
WITH d AS (SELECT DISTINCT ON (line_id) * FROM raw_lines),
s AS (
  SELECT line_id, file_name, line_no,
    CASE WHEN right(hex(value), 2) = '0D' THEN unhex(left(hex(value), -2)) ELSE value END AS v
  FROM d),
t AS (SELECT *, CASE WHEN octet_length(v) = 0 THEN NULL ELSE try(decode(v)) END AS txt FROM s),
f AS (SELECT *, string_split(txt, chr(1)) AS p FROM t WHERE txt IS NOT NULL)
SELECT line_id, file_name, line_no,
  CAST(p[1] AS DATE) AS ds,
  nullif(p[2], '\N') AS platform,
  CAST(p[3] AS BIGINT) AS app_id,
  CAST(p[4] AS BIGINT) AS user_key,
  nullif(p[5], '\N') AS action,
  CAST(nullif(p[6], '\N') AS BIGINT) AS amount_cents,
  CAST(p[7] AS INT) AS duration_ms,
  nullif(p[8], '\N') AS note,
  CASE WHEN CAST(p[1] AS DATE) < DATE '2026-04-15' THEN 'p_early' ELSE 'p_late' END AS part_l0
FROM f
WHERE len(p) = 8
  AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(p[1] AS DATE) IS NOT NULL
  AND regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[4], '-?[0-9]+') AND try_cast(p[4] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[7], '-?[0-9]+') AND try_cast(p[7] AS INT) IS NOT NULL
  AND (p[6] = '\N' OR (regexp_full_match(p[6], '-?[0-9]+') AND try_cast(p[6] AS BIGINT) IS NOT NULL))
"""

BINARY_RECORD_LOAD_SQL = r"""
SELECT CASE route_key WHEN 'north' THEN 'r_north' WHEN 'south' THEN 'r_south' WHEN 'east' THEN 'r_east'
         WHEN 'west' THEN 'r_west' WHEN 'central' THEN 'r_central' WHEN 'polar' THEN 'r_empty'
         ELSE 'default' END AS part_l0,
       value
FROM pb_records WHERE value IS NOT NULL
"""

SCAN_BINARY_RECORDS_SQL = r"""
SELECT value FROM pb_records
WHERE value IS NOT NULL
  AND (route_key = 'north' OR route_key IS NULL
       OR route_key NOT IN ('north', 'south', 'east', 'west', 'central', 'polar'))
"""


# Partition replaced by write_binary_records.
REWRITTEN_RECORD_PARTITION = "r_north"


def write_binary_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store device records byte for byte, then replace one partition.

    After the per-partition load, partition r_north is overwritten with its
    records once each (repeated records collapsed by record id); the other
    partitions keep their rows, repeats included.
    """
    wh, table = create_declared_table(spark, folder, DEVICE_RECORDS, "writerec")
    records = read_table(spark, folder, "pb_records")
    load_binary_records(wh, table, records)
    _, layout = wh.metadata(table)
    target = route(layout.level(0), F.col("route_key"), "string")
    north = records.where(F.col("value").isNotNull() & (target == REWRITTEN_RECORD_PARTITION))
    wh.write_records(north.dropDuplicates(["record_id"]).select("value"), table, REWRITTEN_RECORD_PARTITION)
    return wh.read(table, with_partitions=True).select("part_l0", "value")


WRITE_BINARY_RECORDS_SQL = (
    f"SELECT part_l0, value FROM ({BINARY_RECORD_LOAD_SQL}) WHERE part_l0 <> 'r_north' UNION ALL "
    "SELECT 'r_north', value FROM (SELECT DISTINCT ON (record_id) * FROM pb_records "
    "WHERE value IS NOT NULL AND route_key = 'north')"
)
