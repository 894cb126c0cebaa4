"""Streaming jobs over the bus: subscriptions, loads, relays and stream state.

The bus capture (``bus_messages.parquet``) is read with Spark's file stream
source through :class:`~wharf.streaming.bus.BusSource`; each job keeps its
progress (checkpoints, start positions, stream state) in a run folder of its
own under the shared folder, and runs its queries over everything available
(``availableNow``).  Stopping a job and starting it again on the same run
folder resumes from the saved progress.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.records import (
    FIELD_SEP,
    NULL_TOKEN,
    log_record_check,
    log_record_columns,
    record_user_key,
    utf8_text,
)
from wharf.jobs.common import create_declared_table, read_table
from wharf.jobs.tables import partition_row_counts
from wharf.plans.partitions import Partition
from wharf.session import make_dirs, new_run_dir
from wharf.sources.warehouse import ColumnDef, Warehouse
from wharf.streaming.bus import (
    BusSource,
    Subscription,
    group_writer,
    progress_dir,
    run_available,
    subscribe,
    subscribe_all,
)
from wharf.streaming.sinks import (
    await_all,
    dedup_within,
    drain_complete,
    drain_files,
    first_deliveries,
    load_batch_once,
    start_files,
)
from wharf.streaming.topics import TopicStore
from wharf.streaming.windows import closing_tag_counts, open_tag_counts

CAPTURE_FILE = "bus_messages.parquet"
ARCHIVE = 104
PAY_HOURLY = 109
LOG_DAILY = 101
DEDUP_HORIZON = "7 days"
#: The hour of a zone-free time; ``date_trunc`` would go through the session's time zone.
EVENT_HOUR = "event_ts - make_dt_interval(0, 0, minute(event_ts), extract(SECOND FROM event_ts))"


def bus_source(folder: str) -> BusSource:
    """The bus capture kept with the other raw tables, as one file or as a folder of files."""
    return BusSource(folder.rstrip("/"), file_glob=CAPTURE_FILE)


def declared_subscriptions(spark: SparkSession, folder: str) -> list[tuple[int, Subscription]]:
    """Declared subscriptions (a handful of rows), in id order."""
    rows = read_table(spark, folder, "subscriptions").orderBy("sub_id").collect()
    return [(r["sub_id"], Subscription.from_row(r)) for r in rows]


def _deliveries_per_subscription(
    spark: SparkSession,
    source: BusSource,
    subs: list[tuple[int, Subscription]],
    run: str,
    columns: list[str],
) -> DataFrame:
    """Serve several subscriptions at once, with one query and one scan per topic."""
    topics: dict[str, dict[int, Subscription]] = {}
    for sub_id, sub in subs:
        topics.setdefault(sub.topic, {})[sub_id] = sub
    started = []
    for topic, own in topics.items():
        stream = subscribe_all(spark, source, own, f"{run}/progress").select("sub_id", *columns)
        writer = stream.writeStream.option("checkpointLocation", f"{run}/offsets/{topic}")
        started.append((stream, f"{run}/out/{topic}", start_files(stream, f"{run}/out/{topic}", writer)))
    await_all([query for *_, query in started])
    return reduce(DataFrame.unionByName, (spark.read.schema(stream.schema).parquet(out) for stream, out, _ in started))


# ------------------------------------------------------------ subscriptions --


def stream_text(spark: SparkSession, folder: str) -> DataFrame:
    """Receive audit messages as UTF-8 text; other payloads go to quarantine."""
    run = new_run_dir(spark, "streamtext")
    sub = Subscription("text_reader", "audit_trail", start_at_latest=False)
    stream = subscribe(spark, bus_source(folder), sub, f"{run}/progress")
    ok = F.col("value").isNull() | F.is_valid_utf8("value")
    decoded = stream.select("msg_id", "value", ok.alias("ok"))

    def each(df: DataFrame, batch_id: int) -> None:
        df.persist()
        df.where(~F.col("ok")).select("msg_id", F.lit("not utf-8").alias("reason")).write.mode("overwrite").parquet(
            f"{run}/quarantine/batch={batch_id}"
        )
        df.where(F.col("ok")).select("msg_id", F.decode("value", "UTF-8").alias("text")).write.mode(
            "overwrite"
        ).parquet(f"{run}/out/batch={batch_id}")
        df.unpersist()

    make_dirs(spark, f"{run}/out")  # a capture without files has no micro-batch
    run_available(group_writer(spark, decoded, sub, f"{run}/progress").foreachBatch(each))
    return spark.read.schema("msg_id bigint, text string, batch int").parquet(f"{run}/out").select("msg_id", "text")


def stream_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Receive device beacons as raw bytes, exactly as delivered."""
    run = new_run_dir(spark, "streambytes")
    sub = Subscription("byte_reader", "device_beacon", start_at_latest=False)
    stream = subscribe(spark, bus_source(folder), sub, f"{run}/progress").select("msg_id", "value")
    return drain_files(stream, f"{run}/out", "", group_writer(spark, stream, sub, f"{run}/progress"))


def stream_filter_attr(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose chosen attribute is in the subscription's value set."""
    subs = [
        (i, replace(s, start_at_latest=False))
        for i, s in declared_subscriptions(spark, folder)
        if s.group == "audit_copy" or (s.group == "pay_watch" and s.topic == "audit_trail")
    ]
    run = new_run_dir(spark, "filterattr")
    return _deliveries_per_subscription(spark, bus_source(folder), subs, run, ["msg_id", "tid", "recv_ts"])


def stream_include_attr(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the chosen attribute alongside each payload."""
    subs = [
        (i, replace(s, start_at_latest=False, filter_key=None, filter_values=()))
        for i, s in declared_subscriptions(spark, folder)
        if s.group in ("beacon_sink", "replay_all")
    ]
    run = new_run_dir(spark, "includeattr")
    return _deliveries_per_subscription(spark, bus_source(folder), subs, run, ["msg_id", "attr_value", "value"])


def subscription_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Serve every declared subscription: start, filter and included attribute."""
    run = new_run_dir(spark, "delivery")
    subs = declared_subscriptions(spark, folder)
    return _deliveries_per_subscription(spark, bus_source(folder), subs, run, ["msg_id", "attr_value", "value"])


def stream_start_position(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries consumed by each subscription from its start position."""
    run = new_run_dir(spark, "startpos")
    subs = [(i, replace(s, filter_key=None, filter_values=())) for i, s in declared_subscriptions(spark, folder)]
    got = _deliveries_per_subscription(spark, bus_source(folder), subs, run, ["msg_id", "recv_ts"])
    ids = spark.createDataFrame([(i,) for i, _ in subs], "sub_id bigint")
    stats = got.groupBy("sub_id").agg(F.count(F.lit(1)).alias("n"), F.min("recv_ts").alias("first_recv_ts"))
    return ids.join(stats, "sub_id", "left").select(
        "sub_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_deliveries"), "first_recv_ts"
    )


# Consumer groups of stream_consumer_group.
GROUPS = (
    Subscription("pay_watch", "pay_events", True, "tid", ("pay_ok", "pay_fail")),
    Subscription("replay_all", "pay_events", False),
)


def stream_consumer_group(spark: SparkSession, folder: str) -> DataFrame:
    """Each group receives its selection exactly once, independently of others.

    Each group runs twice on its own checkpoint: the second run resumes and
    finds nothing new, as after a stop and restart.
    """
    declared = {(s.group, s.topic): s for _, s in declared_subscriptions(spark, folder)}
    run = new_run_dir(spark, "groups")
    progress = f"{run}/progress"
    result = None
    for g in GROUPS:
        sub = declared.get((g.group, g.topic), g)
        sub = replace(sub, filter_key=g.filter_key, filter_values=g.filter_values, include_key=None)
        for _ in range(2):
            stream = subscribe(spark, bus_source(folder), sub, progress).select("msg_id", "recv_ts")
            got = drain_files(stream, f"{run}/out/{g.group}", "", group_writer(spark, stream, sub, progress))
        part = got.select(F.lit(g.group).alias("group_name"), "msg_id", "recv_ts")
        result = part if result is None else result.unionByName(part)
    return result


# ----------------------------------------------------------- stream loads --


def topic_to_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid app-log payloads into the day-and-platform table by leaf."""
    wh, table = create_declared_table(
        spark, folder, LOG_DAILY, "todaily", (ColumnDef("msg_id", "bigint", "bus message id"),)
    )
    run = wh.root
    sub = Subscription("daily_loader", "app_log", start_at_latest=False)
    progress = f"{run}/progress"
    firsts = first_deliveries(subscribe(spark, bus_source(folder), sub, progress), progress_dir(progress, sub))
    stream = firsts.select(
        "msg_id", log_record_check(F.col("value")).alias("reason"), *log_record_columns(F.col("value"))
    )
    marks = f"{run}/progress/commits"

    def each(df: DataFrame, batch_id: int) -> None:
        df.persist()
        df.where(F.col("reason") != "ok").select("msg_id", "reason").write.mode("overwrite").parquet(
            f"{run}/quarantine/batch={batch_id}"
        )
        load_batch_once(
            spark,
            marks,
            batch_id,
            df.where(F.col("reason") == "ok"),
            lambda rows: wh.write(rows, table, overwrite=False),
            lambda: wh.read(table),
        )
        df.unpersist()

    run_available(stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{run}/load_offsets"))
    return wh.read(table, with_partitions=True).select(
        "msg_id", "ds", "platform", "app_id", "user_key", "action", "amount_cents", "duration_ms", "note", "part_l0", "part_l1"
    )


def archive_rows(df: DataFrame) -> DataFrame:
    """Deliveries in the archive table's shape."""
    return df.select("msg_id", "tid", "value", F.to_date("recv_ts").alias("recv_day"))


def archive_once(wh: Warehouse, table: str, marks: str, deliveries: DataFrame, batch_id: int) -> None:
    """Archive one micro-batch, also if an earlier attempt ended between its write and its mark.

    Repeated deliveries are equal rows, so the rows that the same micro-batch
    has already stored are taken off one for one.
    """
    rows = archive_rows(deliveries).select(F.lit(batch_id).cast("bigint").alias("fetch"), "*")
    load_batch_once(
        wh.spark,
        marks,
        batch_id,
        rows,
        lambda left: wh.write(left, table, overwrite=False),
        lambda: wh.read(table).where(F.col("fetch") == batch_id).select(rows.columns),
        key=None,
    )


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every delivery of all topics into the weekly ORC archive."""
    wh, table = create_declared_table(
        spark, folder, ARCHIVE, "archive", (ColumnDef("fetch", "bigint", "micro-batch that stored the delivery"),)
    )
    run = wh.root
    stream = bus_source(folder).read_stream(spark)

    def each(df: DataFrame, batch_id: int) -> None:
        archive_once(wh, table, f"{run}/progress/commits", df, batch_id)

    run_available(stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{run}/progress/offsets"))
    return wh.read(table, with_partitions=True).drop("fetch")


# Retention cut-off of archive_retention: weeks ending on or before it go.
RETENTION_CUTOFF = "2026-04-05"


def archive_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Drop archive weeks ending on or before the cut-off; report what remains."""
    wh, table = create_declared_table(spark, folder, ARCHIVE, "retention")
    wh.write(archive_rows(read_table(spark, folder, "bus_messages")), table)
    _, layout = wh.metadata(table)
    for p in layout.level(0).partitions:
        if p.kind == "range" and p.values[0] <= RETENTION_CUTOFF:
            wh.drop_partition(table, p.name, level=0)
    counts = partition_row_counts(wh, table)
    return counts.where(F.col("level") == 0).select(F.col("name").alias("part_l0"), "n_rows")


def pay_day_ranges(first_day: str = "2026-03-01", last_day: str = "2026-05-31") -> list[Partition]:
    """Daily ranges h_MMDD, each bounded by the next midnight."""
    day = dt.date.fromisoformat(first_day)
    end = dt.date.fromisoformat(last_day)
    out = []
    while day <= end:
        nxt = day + dt.timedelta(days=1)
        out.append(Partition(f"h_{day:%m%d}", "range", (f"{nxt:%Y-%m-%d} 00:00:00",)))
        day = nxt
    return out


def pay_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream payment events into the hourly pay table by day and tag."""
    wh, table = create_declared_table(spark, folder, PAY_HOURLY, "payhourly")
    _, layout = wh.metadata(table)
    have = set(layout.level(0).names)
    wh.declare_partitions(table, 0, [p for p in pay_day_ranges() if p.name not in have])
    if not layout.level(1).has_default:
        wh.add_default_partition(table, level=1)
    run = wh.root
    sub = Subscription("pay_loader", "pay_events", start_at_latest=False)
    text = utf8_text(F.col("value"))
    parts = F.split(text, FIELD_SEP, -1)
    amount = F.get(parts, 5)
    valid = (
        text.isNotNull()
        & (F.size(parts) == 8)
        & ((amount == F.lit(NULL_TOKEN)) | (amount.rlike(r"^-?[0-9]+\z") & amount.try_cast("bigint").isNotNull()))
        & F.col("event_ts").isNotNull()
    )
    progress = f"{run}/progress"
    stream = (
        first_deliveries(subscribe(spark, bus_source(folder), sub, progress), progress_dir(progress, sub))
        .select(
            "msg_id",
            F.expr(EVENT_HOUR).alias("event_hour"),
            "tid",
            F.when(amount != F.lit(NULL_TOKEN), amount.try_cast("bigint")).alias("amount_cents"),
            valid.alias("valid"),
        )
    )
    marks = f"{run}/progress/commits"

    def each(df: DataFrame, batch_id: int) -> None:
        df.persist()
        df.where(~F.col("valid")).select("msg_id").write.mode("overwrite").parquet(f"{run}/quarantine/batch={batch_id}")
        load_batch_once(
            spark,
            marks,
            batch_id,
            df.where(F.col("valid")),
            lambda rows: wh.write(rows, table, overwrite=False),
            lambda: wh.read(table),
        )
        df.unpersist()

    run_available(stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{run}/load_offsets"))
    return wh.read(table, with_partitions=True)


# ---------------------------------------------------------------- relays --

RELAY_TOPIC = "pay_watch_relay"


def topic_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Relay pay_ok / pay_fail messages for pay_watch, each message once."""
    declared = {(s.group, s.topic): s for _, s in declared_subscriptions(spark, folder)}
    sub = declared.get(
        ("pay_watch", "pay_events"), Subscription("pay_watch", "pay_events", True, "tid", ("pay_ok", "pay_fail"))
    )
    sub = replace(sub, filter_key="tid", filter_values=("pay_ok", "pay_fail"))
    run = new_run_dir(spark, "relay")
    store = TopicStore(spark, f"{run}/topics")
    progress = f"{run}/progress"
    for _ in range(2):
        # a NULL payload is an earliest delivery too; the publish then rejects it
        stream = first_deliveries(subscribe(spark, bus_source(folder), sub, progress), progress_dir(progress, sub))
        q = store.publish_stream(
            stream,
            RELAY_TOPIC,
            f"relay.{sub.group}",
            f"{progress_dir(progress, sub)}/relay_offsets",
            msg_id="msg_id",
            tid="tid",
            event_ts="event_ts",
            policy="carry_on",
        )
        q.awaitTermination()
    return store.read(RELAY_TOPIC).select("msg_id", "tid", "value")


def _republish(spark: SparkSession, folder: str, topic: str, as_text: bool, label: str) -> tuple[TopicStore, dict]:
    run = new_run_dir(spark, label)
    store = TopicStore(spark, f"{run}/topics")
    sub = Subscription(f"{label}_copier", topic, start_at_latest=False)
    progress = f"{run}/progress"
    stream = subscribe(spark, bus_source(folder), sub, progress)
    totals: dict = {}
    q = store.publish_stream(
        stream,
        f"{topic}_copy",
        f"copy.{topic}",
        f"{progress_dir(progress, sub)}/offsets",
        totals=totals,
        tid="tid",
        as_text=as_text,
        policy="carry_on",
    )
    q.awaitTermination()
    return store, totals


def stream_publish_text(spark: SparkSession, folder: str) -> DataFrame:
    """Republish app-log text to a second topic, each micro-batch once."""
    store, _ = _republish(spark, folder, "app_log", True, "pubtext")
    return store.read_text("app_log_copy").select("tid", "text")


def stream_publish_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Republish device beacons unchanged to a second topic."""
    store, _ = _republish(spark, folder, "device_beacon", False, "pubbytes")
    return store.read("device_beacon_copy").select("tid", "value")


# ----------------------------------------------------------- stream state --


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop redeliveries of a message seen within the previous seven days."""
    run = new_run_dir(spark, "dedup")
    stream = bus_source(folder).read_stream(spark)
    return dedup_within(
        stream,
        "msg_id",
        "recv_ts",
        DEDUP_HORIZON,
        f"{run}/out",
        f"{run}/state",
        f"{run}/progress/offsets",
        ["msg_id", "recv_ts", "topic", "tid"],
    )


def stream_windowed_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages per topic and tag in ten-minute event-time windows."""
    run = new_run_dir(spark, "windows")
    firsts = first_deliveries(bus_source(folder).read_stream(spark), run)
    got = drain_complete(open_tag_counts(firsts), f"{run}/out", f"{run}/progress/offsets")
    return got.select(F.col("window.start").alias("window_start"), "topic", "tid", "n_messages")


def stream_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed tag counts finalized once a one-hour watermark passes them."""
    run = new_run_dir(spark, "latedrop")
    counts = closing_tag_counts(bus_source(folder).read_stream(spark))
    return drain_files(counts, f"{run}/out", f"{run}/progress/offsets")


def _record_events(spark: SparkSession, folder: str, topics: tuple[str, ...], run: str) -> DataFrame:
    """First deliveries on record topics with a producer time and a user key."""
    stream = bus_source(folder).read_stream(spark).where(F.col("topic").isin(*topics))
    return (
        first_deliveries(stream.select("msg_id", "event_ts", "recv_ts", "value"), run)
        .select("msg_id", "event_ts", record_user_key(F.col("value")).alias("user_key"))
        .where(F.col("event_ts").isNotNull() & F.col("user_key").isNotNull())
    )


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """App-log sessions per user, split by more than thirty idle minutes."""
    run = new_run_dir(spark, "sessions")
    sessions = (
        _record_events(spark, folder, ("app_log",), run)
        .groupBy("user_key", F.session_window("event_ts", "30 minutes"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count(F.lit(1)).alias("n_events"),
        )
    )
    got = drain_complete(sessions, f"{run}/out", f"{run}/progress/offsets")
    return got.select("user_key", "session_start", "session_end", "n_events")


def stream_first_seen_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: first event, its message and the number of messages seen."""
    run = new_run_dir(spark, "firstseen")
    users = (
        _record_events(spark, folder, ("app_log", "pay_events"), run)
        .groupBy("user_key")
        .agg(F.min(F.struct("event_ts", "msg_id")).alias("first"), F.count(F.lit(1)).alias("n_messages"))
    )
    got = drain_complete(users, f"{run}/out", f"{run}/progress/offsets")
    return got.select(
        "user_key",
        F.col("first.event_ts").alias("first_event_ts"),
        F.col("first.msg_id").alias("first_msg_id"),
        "n_messages",
    )



# ------------------------------------------------------- reference queries --
# DuckDB SQL over the raw tables stating what each stream job returns.

_ATTR_SQL = "CASE WHEN {key} = 'tid' THEN b.tid ELSE b.attrs[{key}] END"
_FILTER_SQL = (
    "(s.filter_key IS NULL OR len(s.filter_values) = 0 OR "
    f"coalesce(list_contains(s.filter_values, {_ATTR_SQL.format(key='s.filter_key')}), false))"
)
_START_SQL = "(NOT s.start_at_latest OR b.recv_ts > s.subscribed_ts)"

STREAM_TEXT_SQL = (
    "SELECT msg_id, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS text FROM bus_messages "
    "WHERE topic = 'audit_trail' AND (value IS NULL OR try(decode(value)) IS NOT NULL)"
)

STREAM_BYTES_SQL = "SELECT msg_id, value FROM bus_messages WHERE topic = 'device_beacon'"

STREAM_FILTER_ATTR_SQL = (
    "SELECT s.sub_id, b.msg_id, b.tid, b.recv_ts FROM subscriptions s JOIN bus_messages b ON b.topic = s.topic "
    f"WHERE (s.group_name = 'audit_copy' OR (s.group_name = 'pay_watch' AND s.topic = 'audit_trail')) AND {_FILTER_SQL}"
)

STREAM_INCLUDE_ATTR_SQL = (
    f"SELECT s.sub_id, b.msg_id, {_ATTR_SQL.format(key='s.include_key')} AS attr_value, b.value "
    "FROM subscriptions s JOIN bus_messages b ON b.topic = s.topic WHERE s.group_name IN ('beacon_sink', 'replay_all')"
)

SUBSCRIPTION_DELIVERY_SQL = (
    f"SELECT s.sub_id, b.msg_id, {_ATTR_SQL.format(key='s.include_key')} AS attr_value, b.value "
    f"FROM subscriptions s JOIN bus_messages b ON b.topic = s.topic WHERE {_START_SQL} AND {_FILTER_SQL}"
)

STREAM_START_POSITION_SQL = (
    "SELECT s.sub_id, count(b.msg_id) AS n_deliveries, min(b.recv_ts) AS first_recv_ts FROM subscriptions s "
    f"LEFT JOIN bus_messages b ON b.topic = s.topic AND {_START_SQL} GROUP BY s.sub_id"
)

STREAM_CONSUMER_GROUP_SQL = (
    "SELECT 'pay_watch' AS group_name, msg_id, recv_ts FROM bus_messages WHERE topic = 'pay_events' "
    "AND tid IN ('pay_ok', 'pay_fail') AND recv_ts > (SELECT subscribed_ts FROM subscriptions "
    "WHERE group_name = 'pay_watch' AND topic = 'pay_events') "
    "UNION ALL SELECT 'replay_all', msg_id, recv_ts FROM bus_messages WHERE topic = 'pay_events'"
)

_EARLIEST_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY recv_ts) AS rn "
    "FROM bus_messages {where}) WHERE rn = 1"
)
_PARTS_SQL = (
    "SELECT *, string_split(txt, chr(1)) AS p FROM (SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 "
    "THEN NULL ELSE try(decode(value)) END AS txt FROM ({inner}))"
)
_INT_SQL = "(regexp_full_match({f}, '-?[0-9]+') AND try_cast({f} AS {t}) IS NOT NULL)"
_LOG_RECORD_OK_SQL = (
    "txt IS NOT NULL AND len(p) = 8 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_cast(p[1] AS DATE) IS NOT NULL AND "
    + " AND ".join(_INT_SQL.format(f=f, t=t) for f, t in (("p[3]", "BIGINT"), ("p[4]", "BIGINT"), ("p[7]", "INT")))
    + " AND (p[6] = '\\N' OR " + _INT_SQL.format(f="p[6]", t="BIGINT") + ")"
)

TOPIC_TO_DAILY_TABLE_SQL = (
    "SELECT msg_id, CAST(p[1] AS DATE) AS ds, nullif(p[2], '\\N') AS platform, CAST(p[3] AS BIGINT) AS app_id, "
    "CAST(p[4] AS BIGINT) AS user_key, nullif(p[5], '\\N') AS action, CAST(nullif(p[6], '\\N') AS BIGINT) "
    "AS amount_cents, CAST(p[7] AS INT) AS duration_ms, nullif(p[8], '\\N') AS note, "
    "CASE WHEN CAST(p[1] AS DATE) < DATE '2026-04-01' THEN 'p_202603' WHEN CAST(p[1] AS DATE) < DATE '2026-05-01' "
    "THEN 'p_202604' WHEN CAST(p[1] AS DATE) < DATE '2026-06-01' THEN 'p_202605' ELSE 'default' END AS part_l0, "
    "CASE WHEN nullif(p[2], '\\N') IN ('ios', 'android') THEN 'sp_mobile' WHEN nullif(p[2], '\\N') = 'web' "
    "THEN 'sp_web' WHEN nullif(p[2], '\\N') = 'mini' THEN 'sp_mini' ELSE 'default' END AS part_l1 "
    f"FROM ({_PARTS_SQL.format(inner=_EARLIEST_SQL.format(where=" WHERE topic = 'app_log'"))}) "
    f"WHERE {_LOG_RECORD_OK_SQL}"
)

# Weekly archive ranges: named after the first day of each week from
# 2026-03-01, the first one open below.
_WEEK_SQL = (
    "'w_' || strftime(DATE '2026-03-01' + INTERVAL (7 * greatest(0, floor(datediff('day', DATE '2026-03-01', "
    "CAST(recv_ts AS DATE)) / 7))) DAY, '%Y%m%d')"
)
_TAG_GROUP_SQL = (
    "CASE WHEN tid IN ('pay_ok', 'pay_fail', 'refund', 'pay_retry') THEN 't_pay' "
    "WHEN tid IN ('hb', 'geo', 'battery') THEN 't_beacon' ELSE 'default' END"
)

TOPIC_ARCHIVE_SQL = (
    f"SELECT msg_id, tid, value, CAST(recv_ts AS DATE) AS recv_day, {_WEEK_SQL} AS part_l0, "
    f"{_TAG_GROUP_SQL} AS part_l1 FROM bus_messages"
)

ARCHIVE_RETENTION_SQL = (
    "SELECT w.part_l0, count(a.part_l0) AS n_rows FROM (VALUES ('w_20260405'), ('w_20260412'), ('w_20260419'), "
    "('w_20260426'), ('w_20260503'), ('w_20260510'), ('w_20260517'), ('w_20260524'), ('w_20260531')) w(part_l0) "
    f"LEFT JOIN (SELECT {_WEEK_SQL} AS part_l0 FROM bus_messages WHERE CAST(recv_ts AS DATE) >= DATE '2026-04-05') a "
    "USING (part_l0) GROUP BY w.part_l0"
)

PAY_HOURLY_LOAD_SQL = (
    "SELECT msg_id, date_trunc('hour', event_ts) AS event_hour, tid, CAST(nullif(p[6], '\\N') AS BIGINT) "
    "AS amount_cents, 'h_' || strftime(greatest(CAST(event_ts AS DATE), DATE '2026-03-01'), '%m%d') AS part_l0, "
    "CASE WHEN tid = 'pay_ok' THEN 't_ok' ELSE 'default' END AS part_l1 "
    f"FROM ({_PARTS_SQL.format(inner=_EARLIEST_SQL.format(where=" WHERE topic = 'pay_events'"))}) "
    "WHERE txt IS NOT NULL AND len(p) = 8 AND event_ts IS NOT NULL AND (p[6] = '\\N' OR "
    + _INT_SQL.format(f="p[6]", t="BIGINT") + ")"
)

TOPIC_RELAY_SQL = (
    "SELECT msg_id, tid, value FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY recv_ts) AS rn "
    "FROM bus_messages WHERE topic = 'pay_events' AND tid IN ('pay_ok', 'pay_fail') "
    "AND recv_ts > (SELECT subscribed_ts FROM subscriptions WHERE group_name = 'pay_watch' "
    "AND topic = 'pay_events')) WHERE rn = 1 AND value IS NOT NULL"
)

STREAM_PUBLISH_TEXT_SQL = (
    "SELECT tid, decode(value) AS text FROM bus_messages WHERE topic = 'app_log' AND value IS NOT NULL "
    "AND try(decode(value)) IS NOT NULL"
)

STREAM_PUBLISH_BYTES_SQL = "SELECT tid, value FROM bus_messages WHERE topic = 'device_beacon' AND value IS NOT NULL"

STREAM_DEDUP_SQL = (
    "SELECT msg_id, recv_ts, topic, tid FROM (SELECT DISTINCT msg_id, recv_ts, topic, tid FROM bus_messages) "
    "QUALIFY lag(recv_ts) OVER (PARTITION BY msg_id ORDER BY recv_ts) IS NULL "
    "OR recv_ts > lag(recv_ts) OVER (PARTITION BY msg_id ORDER BY recv_ts) + INTERVAL 7 DAY"
)

STREAM_WINDOWED_TAG_COUNTS_SQL = (
    "SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start, topic, tid, count(*) AS n_messages "
    f"FROM ({_EARLIEST_SQL.format(where='')}) WHERE event_ts IS NOT NULL GROUP BY ALL"
)

_USER_EVENTS_SQL = (
    "SELECT msg_id, event_ts, CAST(p[4] AS BIGINT) AS user_key FROM ("
    + _PARTS_SQL.format(inner=_EARLIEST_SQL.format(where=" WHERE topic IN {topics}"))
    + ") WHERE txt IS NOT NULL AND len(p) = 8 AND event_ts IS NOT NULL AND "
    + _INT_SQL.format(f="p[4]", t="BIGINT")
)

STREAM_SESSIONS_SQL = (
    "SELECT user_key, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_events FROM ("
    "SELECT *, sum(CASE WHEN gap IS NULL OR gap > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (PARTITION BY user_key "
    "ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session FROM (SELECT *, event_ts - lag(event_ts) OVER "
    f"(PARTITION BY user_key ORDER BY event_ts) AS gap FROM ({_USER_EVENTS_SQL.format(topics="('app_log')")}))) "
    "GROUP BY user_key, session"
)

STREAM_FIRST_SEEN_USER_SQL = (
    "SELECT user_key, min(event_ts) AS first_event_ts, arg_min(msg_id, (event_ts, msg_id)) AS first_msg_id, "
    f"count(*) AS n_messages FROM ({_USER_EVENTS_SQL.format(topics="('app_log', 'pay_events')")}) "
    "GROUP BY user_key"
)
