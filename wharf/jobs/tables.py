"""Jobs on the day-and-platform log table and its siblings.

Each job builds its table in a warehouse of its own, loads the log rows
through :class:`~wharf.sources.warehouse.Warehouse`, applies the operation
under test (a read view, a write mode, a partition change) and returns the
stored result as a DataFrame.  The ``*_SQL`` constants state the same result
over the raw input tables, for DuckDB.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.jobs.common import (
    LOG_COLUMNS,
    LINEAGE_COLUMNS,
    create_declared_table,
    create_log_table,
    loaded_log_table,
    log_table_spec,
    read_table,
    typed_log_rows,
)
from wharf.plans.partitions import PART_COLUMNS, PartitionError
from wharf.sources.warehouse import Warehouse

LOG_BY_APP = 106

# ---------------------------------------------------------------- routing --
# The routing of the log table, as SQL over the raw log rows: monthly ranges
# on the event day (the first open below) and platform lists, both with a
# default that also takes NULL keys.
ROUTE_L0_SQL = (
    "CASE WHEN CAST(ds AS DATE) < DATE '2026-04-01' THEN 'p_202603' "
    "WHEN CAST(ds AS DATE) < DATE '2026-05-01' THEN 'p_202604' "
    "WHEN CAST(ds AS DATE) < DATE '2026-06-01' THEN 'p_202605' ELSE 'default' END"
)
ROUTE_L1_SQL = (
    "CASE WHEN platform IN ('ios', 'android') THEN 'sp_mobile' WHEN platform = 'web' THEN 'sp_web' "
    "WHEN platform = 'mini' THEN 'sp_mini' ELSE 'default' END"
)
ROUTED_LOG_SQL = (
    "SELECT row_id, load_batch, CAST(ds AS DATE) AS ds, platform, app_id, user_key, action, "
    f"amount_cents, duration_ms, note, {ROUTE_L0_SQL} AS part_l0, {ROUTE_L1_SQL} AS part_l1 FROM log_rows"
)
LOG_LEAVES_SQL = (
    "SELECT * FROM (VALUES ('p_202603'), ('p_202604'), ('p_202605'), ('default')) a(part_l0), "
    "(VALUES ('sp_mobile'), ('sp_web'), ('sp_mini'), ('default')) b(part_l1)"
)


def _routed(wh: Warehouse, table: str, df: DataFrame) -> DataFrame:
    return df.select(*df.columns, *wh.routes(table, df))


def _assert_refused(write: Callable[[], object], reason: str) -> None:
    """Run a write that must fail for ``reason``; any other error is passed on."""
    try:
        write()
    except PySparkException as e:
        if reason not in str(e):
            raise
    else:
        raise AssertionError(f"a write was accepted that should fail: {reason}")


# ------------------------------------------------------------------ reads --


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the whole partitioned log table as typed rows."""
    wh, table = loaded_log_table(spark, folder, "scan")
    return wh.read(table)


SCAN_TABLE_SQL = f"SELECT {', '.join(LOG_COLUMNS)} FROM ({ROUTED_LOG_SQL})"

# Partitions read by scan_partitions.
SCAN_PRIMARY = ["p_202604", "default"]
SCAN_SUB = ["sp_web", "default"]


def scan_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Read only named primary and sub partitions of the log table."""
    wh, table = loaded_log_table(spark, folder, "scanparts")
    return wh.read(table, SCAN_PRIMARY, SCAN_SUB).select(
        "row_id", "ds", "platform", "app_id", "action", "amount_cents", "note"
    )


SCAN_PARTITIONS_SQL = (
    "SELECT row_id, ds, platform, app_id, action, amount_cents, note "
    f"FROM ({ROUTED_LOG_SQL}) WHERE part_l0 IN ('p_202604', 'default') AND part_l1 IN ('sp_web', 'default')"
)


def scan_string_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log table as positional lists of strings."""
    wh, table = loaded_log_table(spark, folder, "strings")
    rows = wh.read_strings(table)
    return rows.select(F.get("fields", 0).cast("bigint").alias("row_id"), "fields")


SCAN_STRING_ROWS_SQL = (
    "SELECT row_id, [" + ", ".join(f"CAST({c} AS VARCHAR)" for c in LOG_COLUMNS) + "] AS fields "
    "FROM (SELECT * REPLACE (CAST(ds AS DATE) AS ds) FROM log_rows)"
)


def scan_byte_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log table as positional lists of undecoded byte fields."""
    wh, table = loaded_log_table(spark, folder, "bytes")
    rows = wh.read_bytes(table)
    return rows.select(F.decode(F.get("fields", 0), "UTF-8").cast("bigint").alias("row_id"), "fields")


SCAN_BYTE_ROWS_SQL = (
    "SELECT row_id, [" + ", ".join(f"encode(CAST({c} AS VARCHAR))" for c in LOG_COLUMNS) + "] AS fields "
    "FROM (SELECT * REPLACE (CAST(ds AS DATE) AS ds) FROM log_rows)"
)

# Locator read by scan_by_url.
SCAN_LOCATOR = "table://ods/log_daily/p_202605/sp_mobile,sp_mini"


def scan_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed rows addressed by one table locator string."""
    wh, _ = loaded_log_table(spark, folder, "byurl")
    return wh.read_url(SCAN_LOCATOR).select("row_id", "ds", "platform", "app_id", "action")


SCAN_BY_URL_SQL = (
    "SELECT row_id, ds, platform, app_id, action "
    f"FROM ({ROUTED_LOG_SQL}) WHERE part_l0 = 'p_202605' AND part_l1 IN ('sp_mobile', 'sp_mini')"
)

# ----------------------------------------------------------------- writes --

_WRITE_COLUMNS = ["row_id", "ds", "platform", "action", "part_l0", "part_l1"]


def _log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return typed_log_rows(read_table(spark, folder, "log_rows"))


def write_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the log table's whole contents with a second load."""
    wh, table = loaded_log_table(spark, folder, "overwrite")
    wh.write(_log_rows(spark, folder).where(F.col("action") == "pay"), table, overwrite=True)
    return wh.read(table, with_partitions=True).select(*_WRITE_COLUMNS)


WRITE_OVERWRITE_SQL = f"SELECT {', '.join(_WRITE_COLUMNS)} FROM ({ROUTED_LOG_SQL}) WHERE action = 'pay'"


def write_append(spark: SparkSession, folder: str) -> DataFrame:
    """Add rows to the log table and keep the existing ones."""
    wh, table = loaded_log_table(spark, folder, "append")
    wh.write(_log_rows(spark, folder).where(F.col("action") == "pay"), table, overwrite=False)
    return wh.read(table, with_partitions=True).select(*_WRITE_COLUMNS)


WRITE_APPEND_SQL = (
    f"SELECT {', '.join(_WRITE_COLUMNS)} FROM ({ROUTED_LOG_SQL}) UNION ALL "
    f"SELECT {', '.join(_WRITE_COLUMNS)} FROM ({ROUTED_LOG_SQL}) WHERE action = 'pay'"
)

# Leaf overwritten by write_partition.
TARGET_LEAF = ("p_202604", "sp_web")


def write_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite one leaf, and show a write with rows routed elsewhere fails."""
    wh, table = loaded_log_table(spark, folder, "leafwrite")
    rows = _routed(wh, table, _log_rows(spark, folder))
    in_leaf = (F.col("part_l0") == TARGET_LEAF[0]) & (F.col("part_l1") == TARGET_LEAF[1])
    wh.write(rows.where(in_leaf & F.col("amount_cents").isNotNull()), table, *TARGET_LEAF)
    outside = rows.where(F.col("part_l0") == "p_202605")
    if not outside.isEmpty():
        _assert_refused(lambda: wh.write(outside, table, *TARGET_LEAF), "row belongs to partition")
    return wh.read(table, with_partitions=True).select(
        "row_id", "ds", "platform", "amount_cents", "part_l0", "part_l1"
    )


WRITE_PARTITION_SQL = (
    "SELECT row_id, ds, platform, amount_cents, part_l0, part_l1 FROM ("
    f"{ROUTED_LOG_SQL}) WHERE NOT (part_l0 = 'p_202604' AND part_l1 = 'sp_web') OR amount_cents IS NOT NULL"
)

# Locator written by write_by_url.
WRITE_LOCATOR = "table://ods/log_daily/p_202605"


def write_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Append rows into a partition addressed by one locator string."""
    wh, table = loaded_log_table(spark, folder, "writeurl")
    rows = _routed(wh, table, _log_rows(spark, folder))
    extra = rows.where((F.col("part_l0") == "p_202605") & (F.col("action") == "share"))
    wh.write_url(extra, WRITE_LOCATOR, overwrite=False)
    return wh.read(table, with_partitions=True).select(*_WRITE_COLUMNS)


WRITE_BY_URL_SQL = (
    f"SELECT {', '.join(_WRITE_COLUMNS)} FROM ({ROUTED_LOG_SQL}) UNION ALL "
    f"SELECT {', '.join(_WRITE_COLUMNS)} FROM ({ROUTED_LOG_SQL}) WHERE part_l0 = 'p_202605' AND action = 'share'"
)


def write_string_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store lists of strings by position into a typed table."""
    wh = Warehouse.for_run(spark, "writestr")
    table = "ods.log_strings"
    wh.create_table(log_table_spec("ods", "log_strings"))
    rows = _log_rows(spark, folder)
    lists = rows.select(F.array(*[F.col(c).cast("string") for c in LOG_COLUMNS]).alias("fields"))
    wh.write_strings(lists, table, overwrite=True)
    if not lists.isEmpty():
        short = lists.select(F.slice("fields", 1, 9).alias("fields"))
        _assert_refused(lambda: wh.write_strings(short, table, overwrite=True), "a list must have")
    return wh.read(table)


WRITE_STRING_ROWS_SQL = f"SELECT {', '.join(LOG_COLUMNS)} FROM (SELECT * REPLACE (CAST(ds AS DATE) AS ds) FROM log_rows)"

# Formats and compression settings of storage_formats.
FORMAT_MATRIX = [(f, c) for f in ("parquet", "orc", "text") for c in (True, False)]


def storage_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Store the log rows in every format and compression and read them back."""
    wh = Warehouse.for_run(spark, "formats")
    rows = _log_rows(spark, folder)
    out = None
    for fmt, comp in FORMAT_MATRIX:
        name = f"log_{fmt}_{'c' if comp else 'u'}"
        wh.create_table(
            log_table_spec("ods", name, format=fmt, compress=comp, delimiter="\x01" if fmt == "text" else None)
        )
        wh.write(rows, f"ods.{name}")
        info = wh.table_info(f"ods.{name}")
        back = wh.read(f"ods.{name}").select(
            F.lit(info["format"]).alias("format"),
            F.lit(info["compressed"]).alias("compressed"),
            "row_id",
            "ds",
            "platform",
            "amount_cents",
            "note",
        )
        out = back if out is None else out.unionByName(back)
    return out


STORAGE_FORMATS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS format, {str(c).lower()} AS compressed, row_id, CAST(ds AS DATE) AS ds, "
    + ("CASE WHEN platform = '\\N' THEN NULL ELSE platform END AS platform, amount_cents, "
       "CASE WHEN note = '\\N' THEN NULL ELSE note END AS note" if f == "text" else "platform, amount_cents, note")
    + " FROM log_rows"
    for f, c in FORMAT_MATRIX
)

# ------------------------------------------------------- partition changes --


def range_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Add a range after loading; matching rows move out of the default."""
    wh = Warehouse.for_run(spark, "range")
    table = "ods.log_ranged"
    wh.create_table(log_table_spec("ods", "log_ranged", pri_type="range", pri_field="ds"))
    wh.add_range_partition(table, "p_202603", "2026-04-01")
    wh.add_range_partition(table, "p_202604", "2026-05-01")
    wh.add_default_partition(table)
    wh.write(_log_rows(spark, folder), table)
    wh.add_range_partition(table, "p_202605", "2026-06-01")
    try:
        wh.add_range_partition(table, "p_old", "2026-05-15")
    except PartitionError:
        pass
    else:
        raise AssertionError("a bound below an existing bound was accepted")
    return wh.read(table, with_partitions=True).select("row_id", "ds", "part_l0")


RANGE_PARTITION_SQL = f"SELECT row_id, CAST(ds AS DATE) AS ds, {ROUTE_L0_SQL} AS part_l0 FROM log_rows"

# List added by list_partition: application ids 700042 to 700099.
ADDED_APP_LIST = [str(a) for a in range(700042, 700100)]


def list_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Route rows into value lists on an integer key, adding a list after loading."""
    wh, table = create_declared_table(spark, folder, LOG_BY_APP, "lists", LINEAGE_COLUMNS)
    wh.write(_log_rows(spark, folder), table)
    wh.add_list_partition(table, "a_mid", ADDED_APP_LIST)
    try:
        wh.add_list_partition(table, "a_dup", ["700041", "700500"])
    except PartitionError:
        pass
    else:
        raise AssertionError("an overlapping list was accepted")
    return wh.read(table, with_partitions=True).select("row_id", "app_id", "part_l0")


LIST_PARTITION_SQL = (
    "SELECT row_id, app_id, CASE WHEN app_id = 700001 THEN 'a_hot' "
    "WHEN app_id BETWEEN 700002 AND 700041 THEN 'a_low' WHEN app_id BETWEEN 700042 AND 700099 THEN 'a_mid' "
    "ELSE 'default' END AS part_l0 FROM log_rows"
)


def default_partition(spark: SparkSession, folder: str) -> DataFrame:
    """A load fails until a catch-all partition takes unmatched keys."""
    wh = Warehouse.for_run(spark, "default")
    table = "ods.log_listed"
    wh.create_table(log_table_spec("ods", "log_listed", pri_type="list", pri_field="platform"))
    wh.add_list_partition(table, "sp_mobile", ["ios", "android"])
    wh.add_list_partition(table, "sp_web", ["web"])
    wh.add_list_partition(table, "sp_mini", ["mini"])
    rows = _log_rows(spark, folder)
    if not rows.where(wh.routes(table, rows)[0].isNull()).isEmpty():
        _assert_refused(lambda: wh.write(rows, table), "no partition of level")
        if wh.row_count(table) != 0:
            raise AssertionError("the failed load left rows behind")
    wh.add_default_partition(table)
    wh.write(rows, table)
    try:
        wh.add_default_partition(table)
    except PartitionError:
        pass
    else:
        raise AssertionError("a second default was accepted")
    return wh.read(table, with_partitions=True).select("row_id", "platform", "part_l0")


DEFAULT_PARTITION_SQL = f"SELECT row_id, platform, {ROUTE_L1_SQL} AS part_l0 FROM log_rows"


def drop_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Drop a primary range and a sub list; the next range widens downward."""
    wh, table = loaded_log_table(spark, folder, "drop")
    wh.drop_partition(table, "p_202603", level=0)
    wh.drop_partition(table, "sp_mini", level=1)
    early = _log_rows(spark, folder).where(F.col("ds") < F.lit("2026-04-01").cast("date"))
    wh.write(early, table, overwrite=False)
    return wh.read(table, with_partitions=True).select("row_id", "ds", "platform", "part_l0", "part_l1")


DROP_PARTITION_SQL = (
    f"SELECT row_id, ds, platform, part_l0, part_l1 FROM ({ROUTED_LOG_SQL}) "
    "WHERE part_l0 <> 'p_202603' AND part_l1 <> 'sp_mini' UNION ALL "
    "SELECT row_id, CAST(ds AS DATE), platform, 'p_202604', "
    "CASE WHEN platform IN ('ios', 'android') THEN 'sp_mobile' WHEN platform = 'web' THEN 'sp_web' ELSE 'default' END "
    "FROM log_rows WHERE CAST(ds AS DATE) < DATE '2026-04-01'"
)


def truncate_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Empty one primary partition and one leaf, keeping their definitions."""
    wh, table = loaded_log_table(spark, folder, "truncpart")
    wh.truncate_partition(table, "p_202605")
    wh.truncate_partition(table, "p_202604", "sp_web")
    for name in ("p_202605", "p_202604", "sp_web"):
        if not wh.partition_exists(table, name):
            raise AssertionError(f"{name} is no longer declared")
    return wh.read(table, with_partitions=True).select("row_id", "ds", "platform", "part_l0", "part_l1")


TRUNCATE_PARTITION_SQL = (
    f"SELECT row_id, ds, platform, part_l0, part_l1 FROM ({ROUTED_LOG_SQL}) "
    "WHERE part_l0 <> 'p_202605' AND NOT (part_l0 = 'p_202604' AND part_l1 = 'sp_web')"
)


def partition_row_counts(wh: Warehouse, table: str) -> DataFrame:
    """Rows per declared partition (level, name), across the other level."""
    _, layout = wh.metadata(table)
    stored = wh.read(table, with_partitions=True).select(*PART_COLUMNS)
    out = None
    for i, lv in enumerate(layout.levels):
        names = wh.spark.createDataFrame([(i, n) for n in lv.names], "level int, name string")
        counts = stored.groupBy(F.col(PART_COLUMNS[i]).alias("name")).agg(F.count(F.lit(1)).alias("n"))
        part = names.join(counts, "name", "left").select(
            "level", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def truncate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the loaded log table and keep its declared partitions."""
    wh, table = loaded_log_table(spark, folder, "trunctable")
    wh.truncate_table(table)
    if not wh.table_exists(table):
        raise AssertionError("the table is gone after truncate")
    return partition_row_counts(wh, table)


TRUNCATE_TABLE_SQL = (
    "SELECT * FROM (VALUES (0, 'p_202603', 0), (0, 'p_202604', 0), (0, 'p_202605', 0), (0, 'default', 0), "
    "(1, 'sp_mobile', 0), (1, 'sp_web', 0), (1, 'sp_mini', 0), (1, 'default', 0)) t(level, name, n_rows)"
)


def drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the loaded log table; a fresh table of the same name starts empty."""
    wh, table = loaded_log_table(spark, folder, "droptable")
    exists_before = wh.table_exists(table)
    rows_before = wh.row_count(table)
    spec, layout = wh.metadata(table)
    wh.drop_table(table)
    exists_after_drop = wh.table_exists(table)
    wh.create_table(spec, layout)
    return (
        wh.count_rows(table)
        .select(
            F.lit(exists_before).alias("exists_before"),
            F.lit(rows_before).cast("bigint").alias("rows_before"),
            F.lit(exists_after_drop).alias("exists_after_drop"),
            F.lit(wh.table_exists(table)).alias("exists_after_create"),
            F.col("n_rows").cast("bigint").alias("rows_after_create"),
        )
    )


DROP_TABLE_SQL = (
    "SELECT true AS exists_before, count(*) AS rows_before, false AS exists_after_drop, "
    "true AS exists_after_create, 0::BIGINT AS rows_after_create FROM log_rows"
)

# ------------------------------------------------------------- statistics --

# Selections counted by row_count: label, primary names, sub names.
COUNT_SELECTIONS = [
    ("all", [], []),
    ("apr", ["p_202604"], []),
    ("apr_web_mini", ["p_202604"], ["sp_web", "sp_mini"]),
    ("any_default", [], ["default"]),
    ("two_defaults", ["default"], ["default"]),
]


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of the log table for several partition selections."""
    wh, table = loaded_log_table(spark, folder, "rowcount")
    out = None
    for label, pri, sub in COUNT_SELECTIONS:
        part = wh.count_rows(table, pri, sub).select(F.lit(label).alias("label"), F.col("n_rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


ROW_COUNT_SQL = (
    f"WITH r AS ({ROUTED_LOG_SQL}) "
    "SELECT 'all' AS label, count(*) AS n_rows FROM r UNION ALL "
    "SELECT 'apr', count(*) FROM r WHERE part_l0 = 'p_202604' UNION ALL "
    "SELECT 'apr_web_mini', count(*) FROM r WHERE part_l0 = 'p_202604' AND part_l1 IN ('sp_web', 'sp_mini') UNION ALL "
    "SELECT 'any_default', count(*) FROM r WHERE part_l1 = 'default' UNION ALL "
    "SELECT 'two_defaults', count(*) FROM r WHERE part_l0 = 'default' AND part_l1 = 'default'"
)


def _leaf_counts(wh: Warehouse, table: str, with_ids: bool = False) -> DataFrame:
    stored = wh.read(table, with_partitions=True)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if with_ids:
        aggs.append(F.countDistinct("row_id").alias("n_ids"))
    counts = stored.groupBy(*PART_COLUMNS).agg(*aggs)
    out = wh.declared_leaves(table).join(counts, list(PART_COLUMNS), "left")
    cols = [F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")]
    if with_ids:
        cols.append(F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids"))
    return out.select(*PART_COLUMNS, *cols)


def table_size(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bytes and rows of the log table and of each of its leaves."""
    wh, table = loaded_log_table(spark, folder, "size")
    leaves = _leaf_counts(wh, table).join(wh.leaf_sizes(table), list(PART_COLUMNS))
    total = leaves.agg(
        F.lit(None).cast("string").alias("part_l0"),
        F.lit(None).cast("string").alias("part_l1"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("size_bytes").cast("bigint").alias("size_bytes"),
    )
    return leaves.select(*PART_COLUMNS, "n_rows", "size_bytes").unionByName(total)


def leaf_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct row ids in every declared leaf, empty ones included."""
    wh, table = loaded_log_table(spark, folder, "leafcounts")
    return _leaf_counts(wh, table, with_ids=True)


LEAF_ROW_COUNTS_SQL = (
    f"SELECT l.part_l0, l.part_l1, count(r.row_id) AS n_rows, count(DISTINCT r.row_id) AS n_ids "
    f"FROM ({LOG_LEAVES_SQL}) l LEFT JOIN ({ROUTED_LOG_SQL}) r USING (part_l0, part_l1) GROUP BY ALL"
)


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly rows spread over the leaves, relative to an even spread.

    The leaf counts are a handful of rows, so ranking them in one window is
    cheap whatever the table size.
    """
    wh, table = loaded_log_table(spark, folder, "skew")
    leaves = _leaf_counts(wh, table)
    n_leaves = len(wh.metadata(table)[1].leaves())
    total = F.sum("n_rows").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), "part_l0", "part_l1"))
    return leaves.select(
        *PART_COLUMNS,
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
        (F.col("n_rows") / (total / n_leaves)).alias("skew"),
        rank.cast("int").alias("rank"),
    )


PARTITION_SKEW_REPORT_SQL = (
    f"WITH c AS ({LEAF_ROW_COUNTS_SQL}) SELECT part_l0, part_l1, n_rows, n_rows / sum(n_rows) OVER () AS share, "
    "n_rows / (sum(n_rows) OVER () / 16) AS skew, "
    "CAST(row_number() OVER (ORDER BY n_rows DESC, part_l0, part_l1) AS INT) AS rank FROM c"
)


def routing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which key values send log rows into the default partitions."""
    wh, table = create_log_table(spark, folder, "audit")
    _, layout = wh.metadata(table)
    rows = _routed(wh, table, _log_rows(spark, folder))
    out = None
    for i, lv in enumerate(layout.levels):
        key = F.col(lv.field)
        key_text = F.date_format(key, "yyyy-MM-dd") if lv.field == "ds" else key.cast("string")
        part = (
            rows.where(F.col(PART_COLUMNS[i]) == "default")
            .groupBy(key_text.alias("key_text"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(i).alias("level"), "key_text", "n_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


ROUTING_AUDIT_SQL = (
    f"SELECT 0 AS level, strftime(ds, '%Y-%m-%d') AS key_text, count(*) AS n_rows FROM ({ROUTED_LOG_SQL}) "
    "WHERE part_l0 = 'default' GROUP BY ALL UNION ALL "
    f"SELECT 1, platform, count(*) FROM ({ROUTED_LOG_SQL}) WHERE part_l1 = 'default' GROUP BY ALL"
)

# ------------------------------------------------------ maintenance loads --

_ALL_COLUMNS = list(LOG_COLUMNS) + list(PART_COLUMNS)


def partition_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Reload April from deduplicated source rows; other partitions stay."""
    wh, table = loaded_log_table(spark, folder, "backfill")
    rows = _routed(wh, table, _log_rows(spark, folder))
    april = rows.where(F.col("part_l0") == "p_202604").dropDuplicates(["row_id"])
    wh.write(april, table, "p_202604")
    return wh.read(table, with_partitions=True).select(*_ALL_COLUMNS)


PARTITION_BACKFILL_SQL = (
    f"SELECT {', '.join(_ALL_COLUMNS)} FROM ({ROUTED_LOG_SQL}) WHERE part_l0 <> 'p_202604' UNION ALL "
    f"SELECT {', '.join(_ALL_COLUMNS)} FROM (SELECT DISTINCT ON (row_id) * FROM ({ROUTED_LOG_SQL}) "
    "WHERE part_l0 = 'p_202604')"
)


def reroute_new_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Declare a sub list for 'harmony' and move its rows out of the default."""
    wh, table = loaded_log_table(spark, folder, "reroute")
    wh.add_list_partition(table, "sp_harmony", ["harmony"], level=1)
    if "sp_harmony" not in [p["name"] for p in wh.list_partitions(table) if p["level"] == 1]:
        raise AssertionError("sp_harmony is not listed at level 1")
    return wh.read(table, with_partitions=True).select("row_id", "ds", "platform", "part_l0", "part_l1")


REROUTE_NEW_PARTITION_SQL = (
    "SELECT row_id, ds, platform, part_l0, CASE WHEN platform = 'harmony' THEN 'sp_harmony' ELSE part_l1 END "
    f"AS part_l1 FROM ({ROUTED_LOG_SQL})"
)

# ------------------------------------------------------------ request log --


def replay_requests(
    wh: Warehouse, table: str, requests: DataFrame, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The net effect of applying load requests in submission order.

    A request fails, changing nothing, when it names an undeclared partition
    or any row of its batch routes outside its scope.  A stored row survives
    when no later applied overwrite covers its leaf, so the final table is
    computed in one pass instead of one write per request:

    * rows are routed once and pre-aggregated to (batch, leaf) to check the
      requests;
    * each applied overwrite is expanded to the declared leaves it covers
      (a metadata-sized set) and the latest one per leaf is kept;
    * applied rows meet that per-leaf watermark in an equi-join.

    Returns (final rows, request log with status and reason).
    """
    spark = wh.spark
    _, layout = wh.metadata(table)
    names0 = layout.levels[0].names
    names1 = layout.levels[1].names if len(layout.levels) > 1 else []
    order = F.struct("submitted_ts", "request_id")
    reqs = requests.select("request_id", "load_batch", "pri_part", "sub_part", "overwrite", order.alias("ord"))
    routed = _routed(wh, table, rows)
    batch_leaves = routed.groupBy("load_batch", *PART_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    scope_miss = (
        F.col("part_l0").isNull()
        | (F.col("part_l1").isNull() & F.lit(bool(names1)))
        | (F.col("pri_part").isNotNull() & (F.col("part_l0") != F.col("pri_part")))
        | (F.col("sub_part").isNotNull() & (F.col("part_l1") != F.col("sub_part")))
    )
    checked = (
        reqs.join(batch_leaves, "load_batch", "left")
        .groupBy("request_id", "load_batch", "pri_part", "sub_part", "overwrite", "ord")
        .agg(F.max(F.when(F.col("n").isNotNull() & scope_miss, 1).otherwise(0)).alias("miss"))
    )
    sub_known = F.col("sub_part").isin(names1) if names1 else F.lit(False)
    unknown = (F.col("pri_part").isNotNull() & ~F.col("pri_part").isin(names0)) | (
        F.col("sub_part").isNotNull() & ~sub_known
    )
    status = F.when(unknown, "failed").when(F.col("miss") == 1, "failed").otherwise("applied")
    reason = F.when(unknown, "undeclared target partition").when(F.col("miss") == 1, "rows outside the target")
    log = checked.select("request_id", "load_batch", "pri_part", "sub_part", "overwrite", "ord", status.alias("status"), reason.alias("reason"))
    applied = log.where(F.col("status") == "applied")

    all0 = F.array(*[F.lit(n) for n in names0])
    all1 = F.array(*[F.lit(n) for n in names1]) if names1 else F.array(F.lit(None).cast("string"))
    covered = applied.where(F.col("overwrite")).select(
        F.explode(F.when(F.col("pri_part").isNull(), all0).otherwise(F.array("pri_part"))).alias("part_l0"),
        F.explode_outer(F.when(F.col("sub_part").isNull(), all1).otherwise(F.array("sub_part"))).alias("part_l1"),
        "ord",
    )
    last_overwrite = covered.groupBy(*PART_COLUMNS).agg(F.max("ord").alias("last_ow"))
    same_leaf = F.expr(" AND ".join(f"routed.{c} <=> ow.{c}" for c in PART_COLUMNS))
    stored = (
        applied.select("load_batch", "ord")
        .join(routed, "load_batch")
        .alias("routed")
        .join(last_overwrite.alias("ow"), same_leaf, "left")
        .where(F.col("last_ow").isNull() | (F.col("ord") >= F.col("last_ow")))
    )
    return stored.select(*[f"routed.{c}" for c in rows.columns]), log.drop("ord")


def write_request_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log table's load requests in order and return its contents."""
    wh, table = create_log_table(spark, folder, "replay")
    requests = read_table(spark, folder, "write_requests").where(F.col("tbl_id") == 101)
    final, log = replay_requests(wh, table, requests, _log_rows(spark, folder))
    log.write.parquet(f"{wh.root}/request_log")
    wh.write(final, table)
    return wh.read(table, with_partitions=True).select(*_ALL_COLUMNS)



WRITE_REQUEST_REPLAY_SQL = (
    f"WITH r AS ({ROUTED_LOG_SQL}), "
    "q AS (SELECT request_id, load_batch, pri_part, sub_part, overwrite, submitted_ts FROM write_requests "
    "WHERE tbl_id = 101), "
    "j AS (SELECT q.*, (q.pri_part IS NOT NULL AND q.pri_part NOT IN ('p_202603', 'p_202604', 'p_202605', 'default')) "
    "OR (q.sub_part IS NOT NULL AND q.sub_part NOT IN ('sp_mobile', 'sp_web', 'sp_mini', 'default')) AS unknown, "
    "coalesce((SELECT bool_or((q.pri_part IS NOT NULL AND r.part_l0 <> q.pri_part) OR (q.sub_part IS NOT NULL "
    "AND r.part_l1 <> q.sub_part)) FROM r WHERE r.load_batch = q.load_batch), false) AS miss FROM q), "
    "a AS (SELECT * FROM j WHERE NOT unknown AND NOT miss), "
    "x AS (SELECT r.*, a.submitted_ts AS ts, a.request_id AS rid FROM a JOIN r USING (load_batch)) "
    f"SELECT {', '.join(_ALL_COLUMNS)} FROM x WHERE NOT EXISTS (SELECT 1 FROM a o WHERE o.overwrite "
    "AND (o.submitted_ts > x.ts OR (o.submitted_ts = x.ts AND o.request_id > x.rid)) "
    "AND (o.pri_part IS NULL OR o.pri_part = x.part_l0) AND (o.sub_part IS NULL OR o.sub_part = x.part_l1))"
)


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the declared log table with its partitions, load it, read it back.

    The table comes from its declaration (columns, comment, storage, two
    partition levels and their partitions); every log row is routed on load.
    """
    wh, table = loaded_log_table(spark, folder, "create")
    return wh.read(table, with_partitions=True).select(*_ALL_COLUMNS)


CREATE_TABLE_SQL = f"SELECT {', '.join(_ALL_COLUMNS)} FROM ({ROUTED_LOG_SQL})"
