"""Publishing jobs: batches of table rows sent to topics, under error policies."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.records import has_delimiter
from wharf.jobs.common import loaded_log_table, read_table
from wharf.jobs.records import LOG_RECORD_ORDER, log_record
from wharf.session import new_run_dir
from wharf.streaming.topics import INVALID_MESSAGE, TopicStore


def publish_text(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each log row's user key as text, tagged with its action.

    The same batch is published twice; the second publish is a replay and
    adds nothing.
    """
    store = TopicStore(spark, f"{new_run_dir(spark, 'pubtext')}/topics")
    rows = read_table(spark, folder, "log_rows")
    for _ in range(2):
        store.publish(rows, "user_keys", "log_rows", 0, value="user_key", tid="action", as_text=True)
    return store.read_text("user_keys").select("tid", "text")


PUBLISH_TEXT_SQL = "SELECT action AS tid, CAST(user_key AS VARCHAR) AS text FROM log_rows"

# Tag of the device record dump.
RECORD_DUMP_TAG = "pb_dump"


def publish_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish device records unchanged under one tag; NULL payloads are rejected.

    The rejected count is in the topic's publish report.
    """
    store = TopicStore(spark, f"{new_run_dir(spark, 'pubbytes')}/topics")
    store.publish(
        read_table(spark, folder, "pb_records"),
        "records",
        "pb_records",
        0,
        value="value",
        tid=F.lit(RECORD_DUMP_TAG),
        policy="carry_on",
    )
    return store.read("records").select("tid", "value")


PUBLISH_BYTES_SQL = "SELECT 'pb_dump' AS tid, value FROM pb_records WHERE value IS NOT NULL"


def publish_error_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Publish notes under both error policies: stop, and carry on counting rejects."""
    store = TopicStore(spark, f"{new_run_dir(spark, 'policy')}/topics")
    rows = read_table(spark, folder, "log_rows")
    rejected = None
    for policy in ("stop", "carry_on"):
        try:
            res = store.publish(rows, f"notes_{policy}", "log_rows", 0, value="note", tid="action", as_text=True, policy=policy)
            if policy == "carry_on":
                rejected = res.rejected
        except PySparkException as e:
            if policy != "stop" or INVALID_MESSAGE not in str(e):
                raise
    if rejected is None:
        rejected = rows.where(F.col("note").isNull()).count()
    out = None
    for policy in ("stop", "carry_on"):
        part = store.read_text(f"notes_{policy}").select(
            F.lit(policy).alias("policy"), "tid", "text", F.lit(rejected).cast("bigint").alias("rejected")
        )
        out = part if out is None else out.unionByName(part)
    return out


PUBLISH_ERROR_POLICY_SQL = (
    "SELECT 'carry_on' AS policy, action AS tid, note AS text, "
    "(SELECT count(*) FROM log_rows WHERE note IS NULL) AS rejected FROM log_rows WHERE note IS NOT NULL "
    "UNION ALL SELECT 'stop', action, note, (SELECT count(*) FROM log_rows WHERE note IS NULL) "
    "FROM log_rows WHERE (SELECT count(*) FROM log_rows WHERE note IS NULL) = 0"
)


def table_to_topic_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish April's log rows as delimited records, one tag per action."""
    wh, table = loaded_log_table(spark, folder, "export")
    store = TopicStore(spark, f"{wh.root}/topics")
    rows = wh.read(table, ["p_202604"])
    fields = [F.col(c) for c in LOG_RECORD_ORDER]
    record = F.when(~has_delimiter(fields), log_record(rows, strict=False))
    for _ in range(2):
        store.publish(rows, "log_export", "log_daily.p_202604", 0, value=record, tid="action", as_text=True, policy="carry_on")
    return store.read_text("log_export").select("tid", F.col("text").alias("value"))


TABLE_TO_TOPIC_EXPORT_SQL = (
    "SELECT action AS tid, concat_ws(chr(1), strftime(ds, '%Y-%m-%d'), coalesce(platform, '\\N'), "
    "CAST(app_id AS VARCHAR), CAST(user_key AS VARCHAR), action, coalesce(CAST(amount_cents AS VARCHAR), '\\N'), "
    "CAST(duration_ms AS VARCHAR), coalesce(note, '\\N')) AS value FROM log_rows "
    "WHERE CAST(ds AS DATE) >= DATE '2026-04-01' AND CAST(ds AS DATE) < DATE '2026-05-01' "
    "AND (note IS NULL OR NOT contains(note, chr(1))) AND (platform IS NULL OR NOT contains(platform, chr(1)))"
)


def publish_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all log rows as delimited records in numbered batches, and once more, which adds nothing.

    The rejected count is in the result of each publish.
    """
    store = TopicStore(spark, f"{new_run_dir(spark, 'pubbatches')}/topics")
    rows = read_table(spark, folder, "log_rows")
    record = F.when(~has_delimiter(["platform", "action", "note"]), log_record(rows, strict=False))
    for _ in range(2):
        store.publish_batches(rows, "log_records", "log_rows", value=record, tid="action", as_text=True)
    return store.read_text("log_records").select("batch", "tid", F.col("text").alias("value"))


# Without the batch, which depends on the order that Spark reads the rows in.
PUBLISHED_RECORDS_SQL = (
    "SELECT action AS tid, concat_ws(chr(1), coalesce(strftime(ds, '%Y-%m-%d'), '\\N'), coalesce(platform, '\\N'), "
    "CAST(app_id AS VARCHAR), CAST(user_key AS VARCHAR), action, coalesce(CAST(amount_cents AS VARCHAR), '\\N'), "
    "CAST(duration_ms AS VARCHAR), coalesce(note, '\\N')) AS value FROM log_rows "
    "WHERE (note IS NULL OR NOT contains(note, chr(1))) AND (platform IS NULL OR NOT contains(platform, chr(1))) "
    "AND NOT contains(action, chr(1))"
)
