"""Jobs on payment events: failures made good later, and payments far above the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.records import FIELD_SEP, NULL_TOKEN, decimal_integer, join_record, record_user_key, utf8_text
from wharf.jobs.common import loaded_log_table
from wharf.jobs.streams import bus_source
from wharf.operators.events import next_success
from wharf.session import new_run_dir
from wharf.streaming.bus import Subscription, progress_dir, subscribe
from wharf.streaming.sinks import drain_files, first_deliveries
from wharf.streaming.topics import TopicStore

#: Days within which a later success makes a failed payment good.
RECOVERY_DAYS = 7
#: A payment raises an alert above so many times its application's usual amount.
OUTLIER_FACTOR = 10
ALERT_TOPIC = "payment_alerts"


def payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Each failed payment with the success that made it good, if any.

    The stream lands each valid payment event once; the match works on what has
    landed, so the order of arrival makes no difference.
    """
    run = new_run_dir(spark, "recovery")
    sub = Subscription("payment_recovery", "pay_events", start_at_latest=False)
    progress = f"{run}/progress"
    firsts = first_deliveries(subscribe(spark, bus_source(folder), sub, progress), progress_dir(progress, sub))
    events = firsts.select("msg_id", record_user_key("value").alias("user_key"), "event_ts", (F.col("tid") == "pay_ok").alias("success"), "tid")
    events = events.where("user_key is not null and event_ts is not null and tid in ('pay_ok', 'pay_fail')").drop("tid")
    return next_success(drain_files(events, f"{run}/events", f"{run}/offsets"), RECOVERY_DAYS)


_PAYMENT_SQL = (
    "SELECT msg_id, tid, event_ts, p FROM (SELECT *, string_split(try(decode(value)), chr(1)) AS p FROM (SELECT *, "
    "row_number() OVER (PARTITION BY msg_id ORDER BY recv_ts) AS rn FROM bus_messages WHERE topic = 'pay_events'{more}) "
    "WHERE rn = 1) WHERE len(p) = 8"
)

PAYMENT_RECOVERY_SQL = f"""
WITH e AS (
  SELECT msg_id, tid, event_ts, TRY_CAST(p[4] AS BIGINT) AS user_key FROM ({_PAYMENT_SQL.format(more="")})
  WHERE event_ts IS NOT NULL AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL)
SELECT f.msg_id, f.user_key, f.event_ts AS failed_ts, s.msg_id AS recovered_msg_id, s.event_ts AS recovered_ts
FROM e f LEFT JOIN e s ON s.tid = 'pay_ok' AND s.user_key = f.user_key
  AND s.event_ts > f.event_ts AND s.event_ts <= f.event_ts + INTERVAL 7 DAY
WHERE f.tid = 'pay_fail'
QUALIFY row_number() OVER (PARTITION BY f.msg_id ORDER BY s.event_ts, s.msg_id) = 1
"""


def usual_amounts(rows: DataFrame) -> DataFrame:
    """Sum and number of each application's positive amounts, every row id once."""
    once = rows.select("row_id", "app_id", "amount_cents").dropDuplicates(["row_id"]).where("amount_cents > 0")
    return once.groupBy("app_id").agg(F.sum(F.col("amount_cents").cast("decimal(19,0)")).alias("total"), F.count("*").alias("n"))


def payment_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an alert for each payment far above what its application usually takes; read the alerts back.

    Payloads that are no payments are kept in quarantine beside the topic.  The
    stream runs twice on the same progress; the second run adds nothing.
    """
    wh, table = loaded_log_table(spark, folder, "alerts")
    run = wh.root
    # one state of history for all micro-batches, so a repeated one raises the same alerts
    usual_amounts(wh.read(table)).write.parquet(f"{run}/usual")
    usual = spark.read.parquet(f"{run}/usual")
    store = TopicStore(spark, f"{run}/topics")
    sub = Subscription("payment_alerts", "pay_events", start_at_latest=False, filter_key="tid", filter_values=("pay_ok",))
    progress = f"{run}/progress"
    parts = F.split(utf8_text("value"), FIELD_SEP, -1)
    app, amount = F.get(parts, 2), F.get(parts, 5)
    valid = (F.size(parts) == 8) & decimal_integer(app).isNotNull() & ((amount == NULL_TOKEN) | decimal_integer(amount).isNotNull())
    for _ in range(2):
        firsts = first_deliveries(subscribe(spark, bus_source(folder), sub, progress), progress_dir(progress, sub))
        payments = firsts.select(
            "msg_id", F.coalesce(valid, F.lit(False)).alias("valid"), decimal_integer(app).alias("app_id"), decimal_integer(amount).alias("amount_cents")
        )
        drain_files(payments.where("not valid").select("msg_id"), f"{run}/quarantine", f"{run}/quarantine_offsets")
        above = F.col("amount_cents") * F.col("n").cast("decimal(18,0)") > OUTLIER_FACTOR * F.col("total")
        alerts = payments.where("valid").join(usual, "app_id").where(above)
        query = store.publish_stream(
            alerts.withColumn("usual_cents", F.col("total").cast("double") / F.col("n")),
            ALERT_TOPIC,
            "payment_alerts",
            f"{run}/alert_offsets",
            msg_id="msg_id",
            tid=F.lit("outlier"),
            value=join_record(["app_id", "amount_cents", "usual_cents"]),
            as_text=True,
        )
        query.awaitTermination()
    fields = F.split("text", FIELD_SEP)
    return store.read_text(ALERT_TOPIC).select(
        "msg_id",
        fields[0].cast("bigint").alias("app_id"),
        fields[1].cast("bigint").alias("amount_cents"),
        fields[2].cast("double").alias("usual_cents"),
    )


PAYMENT_OUTLIER_ALERTS_SQL = f"""
WITH usual AS (
  SELECT app_id, avg(amount_cents) AS usual_cents FROM (SELECT DISTINCT row_id, app_id, amount_cents FROM log_rows)
  WHERE amount_cents > 0 GROUP BY app_id),
p AS (
  SELECT msg_id, TRY_CAST(p[3] AS BIGINT) AS app_id, TRY_CAST(p[6] AS BIGINT) AS amount_cents
  FROM ({_PAYMENT_SQL.format(more=" AND tid = 'pay_ok'")})
  WHERE regexp_full_match(p[3], '-?[0-9]+') AND regexp_full_match(p[6], '-?[0-9]+'))
SELECT msg_id, app_id, amount_cents, usual_cents FROM p JOIN usual USING (app_id) WHERE amount_cents > 10 * usual_cents
"""
