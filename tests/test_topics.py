"""Topics: publish then subscribe is the identity; restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wharf.session import rename_path
from wharf.streaming.bus import Subscription, group_writer, subscribe, subscribe_all
from wharf.streaming.sinks import dedup_within, drain_files
from wharf.streaming.topics import TopicStore


def _messages(spark, ids, tid="t", base=dt.datetime(2026, 3, 1)):
    rows = [(i, tid, {"iname": f"i{i % 3}"} if i % 5 else None, f"m{i}".encode(), base + dt.timedelta(minutes=i)) for i in ids]
    return spark.createDataFrame(rows, "msg_id bigint, tid string, attrs map<string,string>, value binary, event_ts timestamp_ntz")


def _publish(store, spark, ids, batch, producer="p1", tid="t"):
    return store.publish(
        _messages(spark, ids, tid), "topic_a", producer, batch, msg_id="msg_id", tid="tid", attrs="attrs", event_ts="event_ts", files=1
    )


def test_publish_is_atomic_per_batch_and_replays_are_skipped(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    assert _publish(store, spark, [1, 2, 3], 0).published == 3
    assert _publish(store, spark, [1, 2, 3], 0).skipped
    assert sorted(r.msg_id for r in store.read("topic_a").collect()) == [1, 2, 3]


def test_text_policies(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    df = spark.createDataFrame([("a", "x"), ("b", None), ("c", "é")], "tid string, note string")
    with pytest.raises(PySparkException):
        store.publish(df, "notes", "p", 0, value="note", tid="tid", as_text=True)
    assert store.read("notes").count() == 0
    res = store.publish(df, "notes", "p", 1, value="note", tid="tid", as_text=True, policy="carry_on")
    assert (res.published, res.rejected) == (2, 1)
    assert sorted(r.text for r in store.read_text("notes").collect()) == ["x", "é"]
    assert [(r.batch, r.published, r.rejected) for r in store.report("notes").collect()] == [(1, 2, 1)]
    nums = spark.createDataFrame([(5,), (-7,)], "n bigint")
    store.publish(nums, "nums", "p", 0, value="n", tid=F.lit("k"), as_text=True)
    assert sorted(r.text for r in store.read_text("nums").collect()) == ["-7", "5"]


def _consume(spark, store, sub, progress, out):
    stream = subscribe(spark, store.source(), sub, progress).select("msg_id", "attr_value")
    return drain_files(stream, out, "", group_writer(spark, stream, sub, progress))


def test_restart_resumes_and_groups_are_independent(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    progress = f"{scratch}/progress"
    a = Subscription("g_a", "topic_a", start_at_latest=False, include_key="iname")
    _publish(store, spark, [1, 2], 0)
    first = _consume(spark, store, a, progress, f"{scratch}/out_a")
    assert sorted(r.msg_id for r in first.collect()) == [1, 2]
    _publish(store, spark, [3, 4], 1)
    _publish(store, spark, [5], 0, producer="p2")
    again = _consume(spark, store, a, progress, f"{scratch}/out_a")
    assert sorted(r.msg_id for r in again.collect()) == [1, 2, 3, 4, 5]
    assert {r.msg_id: r.attr_value for r in again.collect()}[5] is None
    b = Subscription("g_b", "topic_a", start_at_latest=False)
    assert _consume(spark, store, b, progress, f"{scratch}/out_b").count() == 5


def test_start_at_latest_skips_backlog_once(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    progress = f"{scratch}/progress"
    _publish(store, spark, [1, 2], 0)
    late = Subscription("late", "topic_a", start_at_latest=True)
    assert _consume(spark, store, late, progress, f"{scratch}/out").count() == 0
    _publish(store, spark, [3], 1)
    assert sorted(r.msg_id for r in _consume(spark, store, late, progress, f"{scratch}/out").collect()) == [3]


def test_filter_and_fetch_bound(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    for b in range(4):
        _publish(store, spark, [10 * b + 1, 10 * b + 2], b)
    sub = Subscription("f", "topic_a", start_at_latest=False, filter_key="iname", filter_values=("i1",), batch_count=1)
    stream = subscribe(spark, store.source(), sub, f"{scratch}/progress").select("msg_id")
    seen = []

    def each(df, batch_id):
        seen.append(batch_id)

    q = group_writer(spark, stream, sub, f"{scratch}/progress").foreachBatch(each).trigger(availableNow=True).start()
    q.awaitTermination()
    assert len(seen) == 4
    got = _consume(spark, store, Subscription("f2", "topic_a", False, "iname", ("i1",)), f"{scratch}/p2", f"{scratch}/o2")
    assert sorted(r.msg_id for r in got.collect()) == [1, 22, 31]


def test_empty_topic_then_later_segments(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    _publish(store, spark, [1], 0)
    sub = Subscription("e", "topic_b", start_at_latest=False)
    assert _consume(spark, store, sub, f"{scratch}/progress", f"{scratch}/out").count() == 0


def test_dedup_within_horizon(spark, scratch):
    src = f"{scratch}/in"
    base = dt.datetime(2026, 3, 1)
    # Deliveries made up for the test: a copy, a redelivery inside and one past seven days.
    batches = [
        [(1, base), (1, base), (2, base)],
        [(1, base + dt.timedelta(days=3)), (3, base + dt.timedelta(days=3))],
        [(1, base + dt.timedelta(days=11)), (2, base + dt.timedelta(days=7))],
    ]
    schema = "msg_id bigint, recv_ts timestamp_ntz"
    out = None
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        out = dedup_within(stream, "msg_id", "recv_ts", "7 days", f"{scratch}/out", f"{scratch}/state", f"{scratch}/ck", ["msg_id", "recv_ts"])
    got = sorted((r.msg_id, r.recv_ts) for r in out.collect())
    assert got == [(1, base), (1, base + dt.timedelta(days=11)), (2, base), (3, base + dt.timedelta(days=3))]


def test_tag_filter_reaches_the_scan(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    _publish(store, spark, [1, 2], 0, tid="keep")
    sub = Subscription("plan", "topic_a", start_at_latest=False, filter_key="tid", filter_values=("keep",))
    stream = subscribe(spark, store.source(), sub, f"{scratch}/progress")
    q = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    plan = q._jsq.explainInternal(False)
    assert "In(tid, [keep])" in plan or "EqualTo(tid,keep)" in plan
    assert "topic=topic_a" in plan  # only the topic's own folder is scanned
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_start_position_ignores_session_time_zone(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    _publish(store, spark, [1], 0)
    cutoff = store.read("topic_a").agg(F.max("recv_ts")).first()[0]
    _publish(store, spark, [2], 1)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        sub = Subscription("tz", "topic_a", start_at_latest=True, subscribed_ts=cutoff)
        got = _consume(spark, store, sub, f"{scratch}/progress", f"{scratch}/out")
        assert sorted(r.msg_id for r in got.collect()) == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_batch_that_appears_late_is_delivered(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    other = TopicStore(spark, f"{scratch}/elsewhere")
    _publish(other, spark, [1], 7, producer="slow")  # received first, visible last
    _publish(store, spark, [2], 0)
    sub = Subscription("late", "topic_a", start_at_latest=True)
    assert _consume(spark, store, sub, f"{scratch}/progress", f"{scratch}/out").count() == 0
    assert rename_path(spark, other.batch_dir("topic_a", "slow", 7), store.batch_dir("topic_a", "slow", 7))
    got = _consume(spark, store, sub, f"{scratch}/progress", f"{scratch}/out")
    assert [r.msg_id for r in got.collect()] == [1]


def test_stream_is_published_by_many_tasks_once(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    spark.range(4000).withColumn("value", F.encode(F.col("id").cast("string"), "UTF-8")).repartition(4).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long, value binary").parquet(f"{scratch}/in").repartition(4)
    for attempt in range(2):  # a second checkpoint re-runs the micro-batch
        store.publish_stream(stream, "copy", "copier", f"{scratch}/ck{attempt}", msg_id="id").awaitTermination()
    got = store.read("copy")
    assert got.select("msg_id").distinct().count() == got.count() == 4000
    assert got.select(F.input_file_name()).distinct().count() == 4


def test_one_reader_serves_several_groups(spark, scratch):
    """Each group keeps its start, filter and attribute, also when the reader goes on after a stop."""
    store = TopicStore(spark, f"{scratch}/topics")
    _publish(store, spark, [1, 2], 0)
    subs = {
        7: Subscription("all", "topic_a", start_at_latest=False),
        8: Subscription("new", "topic_a", start_at_latest=True, include_key="iname"),
        9: Subscription("some", "topic_a", start_at_latest=False, filter_key="iname", filter_values=("i1",), batch_count=1),
    }

    def served():
        stream = subscribe_all(spark, store.source(), subs, f"{scratch}/progress").select("sub_id", "msg_id", "attr_value")
        return sorted(map(tuple, drain_files(stream, f"{scratch}/out", f"{scratch}/offsets").collect()))

    first = [(7, 1, None), (7, 2, None), (9, 1, None)]
    assert served() == first
    _publish(store, spark, [4, 5], 1)
    assert served() == sorted([*first, (7, 4, None), (7, 5, None), (8, 4, "i1"), (8, 5, None), (9, 4, None)])
