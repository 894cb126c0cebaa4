"""Reports over the log table and its sources: users, devices, column values, and what each route delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.device_records import device_reading
from wharf.functions.records import log_record_check, log_record_columns, strip_one_cr
from wharf.jobs.common import LOG_COLUMNS, loaded_log_table, read_table
from wharf.jobs.streams import bus_source
from wharf.jobs.tables import ROUTED_LOG_SQL
from wharf.operators.events import active_users
from wharf.operators.messages import earliest_deliveries
from wharf.operators.overlap import most_similar
from wharf.operators.profiles import column_profiles
from wharf.session import new_run_dir
from wharf.sources.warehouse import ColumnDef, TableSpec
from wharf.streaming.bus import Subscription, progress_dir, subscribe
from wharf.streaming.sinks import drain_files, first_deliveries


def active_user_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active users and new users, stored as a table of the warehouse."""
    wh, table = loaded_log_table(spark, folder, "activeusers")
    report = active_users(wh.read(table))
    columns = tuple(ColumnDef(f.name, f.dataType.simpleString()) for f in report.schema)
    wh.create_table(TableSpec("reports", "active_users", columns, comment="distinct users per day and over the days up to it"))
    wh.write(report, "reports.active_users")
    return wh.read("reports.active_users")


ACTIVE_USER_REPORT_SQL = """
WITH u AS (SELECT DISTINCT CAST(ds AS DATE) AS ds, user_key FROM log_rows WHERE ds IS NOT NULL),
d AS (SELECT DISTINCT ds FROM u),
f AS (SELECT user_key, min(ds) AS ds FROM u GROUP BY user_key)
SELECT d.ds, count(DISTINCT CASE WHEN u.ds = d.ds THEN user_key END) AS users_1d,
  count(DISTINCT CASE WHEN u.ds > d.ds - 7 THEN user_key END) AS users_7d, count(DISTINCT user_key) AS users_28d,
  (SELECT count(*) FROM f WHERE f.ds = d.ds) AS new_users
FROM d JOIN u ON u.ds <= d.ds AND u.ds > d.ds - 28 GROUP BY d.ds
"""


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per device its latest reading and the number of readings.

    ``readings`` has ``reading`` and ``n``, how many readings a row stands for;
    the result has the same columns, so states of several inputs are merged by
    applying this to their union.
    """
    order = F.struct(*[F.col(f"reading.{c}") for c in ("read_s", "battery", "latitude", "device_id")])
    return readings.groupBy("reading.device_id").agg(F.max(order).alias("reading"), F.sum("n").alias("n")).select("reading", "n")


def device_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's latest reading from stored records and live beacon messages.

    Payloads that are no readings are kept in quarantine with their ids.
    """
    run = new_run_dir(spark, "devices")
    sub = Subscription("device_state", "device_beacon", start_at_latest=False)
    progress = f"{run}/progress"
    firsts = first_deliveries(subscribe(spark, bus_source(folder), sub, progress), progress_dir(progress, sub))
    live = firsts.select(F.lit("msg_id").alias("kind"), F.col("msg_id").alias("id"), device_reading(F.col("value")).alias("reading"))
    live = drain_files(live, f"{run}/live", f"{run}/live_offsets")
    records = read_table(spark, folder, "pb_records").dropDuplicates(["record_id"])
    records = records.select(F.lit("record_id").alias("kind"), F.col("record_id").alias("id"), device_reading(F.col("value")).alias("reading"))
    states = []
    for source in (records, live):
        source.where("reading is null").select("kind", "id").write.mode("append").parquet(f"{run}/quarantine")
        states.append(latest_readings(source.where("reading is not null").withColumn("n", F.lit(1).cast("bigint"))))
    state = latest_readings(reduce(DataFrame.unionByName, states))
    return state.select(*[f"reading.{c}" for c in ("device_id", "read_s", "battery", "latitude")], F.col("n").alias("n_readings"))


def log_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Records and amounts per day and platform as the typed rows, the log files and the topic carry them."""
    rows = read_table(spark, folder, "log_rows").dropDuplicates(["row_id"])
    lines = read_table(spark, folder, "raw_lines").dropDuplicates(["line_id"]).select(strip_one_cr("value").alias("value"))
    bus = read_table(spark, folder, "bus_messages").where("topic = 'app_log'")
    messages = earliest_deliveries(bus, ("value",)).select("value")
    routes = {"rows": rows.select(F.col("ds").cast("date").alias("ds"), "platform", "amount_cents")}
    for route, records in (("lines", lines), ("messages", messages)):
        valid = records.where(log_record_check("value", duration="bigint") == "ok")
        routes[route] = valid.select(*log_record_columns("value")).select("ds", "platform", "amount_cents")
    union = reduce(DataFrame.unionByName, (records.withColumn("route", F.lit(route)) for route, records in routes.items()))

    def of(route: str, value):
        return F.when(F.col("route") == route, value)

    cents = F.coalesce(F.col("amount_cents"), F.lit(0)).cast("decimal(19,0)")
    counts = [F.count(of(route, 1)).alias(f"n_{route}") for route in routes]
    sums = [F.coalesce(F.sum(of(route, cents)), F.lit(0)).cast("decimal(38,0)").alias(f"{route}_cents") for route in routes]
    return union.groupBy("ds", "platform").agg(*counts, *sums)


LOG_SOURCE_RECONCILIATION_SQL = r"""
WITH texts AS (
  SELECT 'lines' AS route, try(decode(CASE WHEN right(hex(value), 2) = '0D' THEN unhex(left(hex(value), -2)) ELSE value END)) AS txt
  FROM (SELECT DISTINCT ON (line_id) * FROM raw_lines)
  UNION ALL
  SELECT 'messages', try(decode(value)) FROM (
    SELECT value, row_number() OVER (PARTITION BY msg_id ORDER BY recv_ts) AS rn FROM bus_messages WHERE topic = 'app_log')
  WHERE rn = 1),
f AS (SELECT route, string_split(txt, chr(1)) AS p FROM texts WHERE txt IS NOT NULL),
r AS (
  SELECT 'rows' AS route, CAST(ds AS DATE) AS ds, platform, amount_cents FROM (SELECT DISTINCT ON (row_id) * FROM log_rows)
  UNION ALL
  SELECT route, CAST(p[1] AS DATE), nullif(p[2], '\N'), TRY_CAST(p[6] AS BIGINT) FROM f
  WHERE len(p) = 8 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(p[1] AS DATE) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[7], '-?[0-9]+') AND TRY_CAST(p[7] AS BIGINT) IS NOT NULL
    AND (p[6] = '\N' OR (regexp_full_match(p[6], '-?[0-9]+') AND TRY_CAST(p[6] AS BIGINT) IS NOT NULL)))
SELECT ds, platform, count(*) FILTER (route = 'rows') AS n_rows, count(*) FILTER (route = 'lines') AS n_lines,
  count(*) FILTER (route = 'messages') AS n_messages,
  CAST(coalesce(sum(amount_cents) FILTER (route = 'rows'), 0) AS DECIMAL(38,0)) AS rows_cents,
  CAST(coalesce(sum(amount_cents) FILTER (route = 'lines'), 0) AS DECIMAL(38,0)) AS lines_cents,
  CAST(coalesce(sum(amount_cents) FILTER (route = 'messages'), 0) AS DECIMAL(38,0)) AS messages_cents
FROM r GROUP BY ds, platform
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the loaded log table by month partition, empty partitions included."""
    wh, table = loaded_log_table(spark, folder, "profile")
    months = wh.metadata(table)[1].level(0).names
    return column_profiles(wh.read(table, with_partitions=True).drop("part_l1"), "part_l0", months)


COLUMN_PROFILE_SQL = f"""
WITH r AS ({ROUTED_LOG_SQL}),
v AS ({" UNION ALL ".join(
    f"SELECT part_l0, '{c}' AS column_name, "
    + ("NULL" if c in ("platform", "action", "note") else "datediff('day', DATE '1970-01-01', ds)" if c == "ds" else c)
    + f"::BIGINT AS k, {c}::VARCHAR AS v FROM r" for c in LOG_COLUMNS)}),
c AS (SELECT part_l0, column_name, k, v, count(*) AS n FROM v GROUP BY ALL),
frame AS (SELECT part_l0, column_name FROM (VALUES ('p_202603'), ('p_202604'), ('p_202605'), ('default')) a(part_l0),
  (SELECT unnest({list(LOG_COLUMNS)}) AS column_name))
SELECT part_l0, column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS n_nulls, count(v) AS n_distinct,
  first(v ORDER BY k, v) FILTER (v IS NOT NULL) AS min_value,
  first(v ORDER BY k DESC, v DESC) FILTER (v IS NOT NULL) AS max_value,
  first(v ORDER BY n DESC, k, v) FILTER (v IS NOT NULL) AS top_value,
  coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM frame LEFT JOIN c USING (part_l0, column_name) GROUP BY ALL
"""


def related_apps(spark: SparkSession, folder: str) -> DataFrame:
    """For each application the ten others whose users overlap most with its own."""
    wh, table = loaded_log_table(spark, folder, "relatedapps")
    found = most_similar(wh.read(table), "app_id", "user_key", 10)
    return found.withColumnsRenamed({"item": "app_id", "related": "related_app_id"})


RELATED_APPS_SQL = """
WITH u AS (SELECT DISTINCT app_id, user_key FROM log_rows),
s AS (SELECT app_id, count(*) AS n FROM u GROUP BY app_id),
p AS (SELECT a.app_id, b.app_id AS related_app_id, count(*) AS n_shared FROM u a JOIN u b USING (user_key)
  WHERE a.app_id <> b.app_id GROUP BY ALL)
SELECT p.app_id, CAST(row_number() OVER (PARTITION BY p.app_id ORDER BY n_shared / (s.n + t.n - n_shared) DESC, related_app_id) AS INT) AS position,
  related_app_id, n_shared, n_shared / (s.n + t.n - n_shared) AS similarity
FROM p JOIN s ON s.app_id = p.app_id JOIN s t ON t.app_id = related_app_id QUALIFY position <= 10
"""
