"""Large publishes in batches, and mirrors that go on after stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wharf.streaming import topics
from wharf.streaming.bus import ENVELOPE, BusSource, Subscription
from wharf.streaming.mirror import start_mirror
from wharf.streaming.sinks import drain_files, first_deliveries
from wharf.streaming.topics import PublishResult, TopicStore


def test_stopped_publish_goes_on_with_the_same_batches(spark, scratch, monkeypatch):
    store = TopicStore(spark, f"{scratch}/topics")
    rows = spark.range(1000).select(F.when(F.col("id") % 100 != 0, F.col("id").cast("string")).alias("text"))
    moves = []

    def stopping(*args):
        moves.append(args)
        if len(moves) == 3:
            raise KeyboardInterrupt
        return rename(*args)

    rename = topics.rename_path
    monkeypatch.setattr(topics, "rename_path", stopping)
    with pytest.raises(KeyboardInterrupt):
        store.publish_batches(rows, "t", "p", value="text", as_text=True, batch_rows=100)
    assert sorted(r["count"] for r in store.read("t").groupBy("batch").count().collect()) == [100, 100]
    monkeypatch.setattr(topics, "rename_path", rename)
    # the same rows in another order
    again = rows.orderBy(F.desc("text"))
    assert store.publish_batches(again, "t", "p", value="text", as_text=True, batch_rows=100) == PublishResult(990, 10)
    assert store.publish_batches(again, "t", "p", value="text", as_text=True, batch_rows=100).skipped
    texts = store.read_text("t")
    assert sorted(int(r.text) for r in texts.collect()) == [i for i in range(1000) if i % 100]
    assert texts.select("msg_id").distinct().count() == 990
    sizes = {r["batch"]: r["count"] for r in texts.groupBy("batch").count().collect()}
    assert sizes == {i: 100 for i in range(9)} | {9: 90}
    assert store.publish_batches(rows.limit(0), "t", "empty", value="text", as_text=True) == PublishResult(0, 0)


def _deliver(spark, live, batch, rows):
    """Rows of topic, msg_id and payload, as one producer batch in each topic."""
    at = dt.datetime(2026, 3, 1 + batch)
    full = [(i, 0, "tag", {"src": "s"} if i % 2 else None, value, at, at, topic, "p", batch) for topic, i, value in rows]
    spark.createDataFrame(full, ENVELOPE).coalesce(1).write.mode("append").partitionBy("topic", "producer", "batch").parquet(live)


def test_mirror_follows_and_resumes(spark, scratch):
    live, standby = f"{scratch}/live", TopicStore(spark, f"{scratch}/standby")

    def copied():
        return sorted((r.topic, r.msg_id, bytes(r.value), (r.attrs or {}).get("src")) for r in standby.read().collect())

    def start():
        return start_mirror(BusSource(live, partitioned=True), standby, f"{scratch}/offsets", batch_count=1)

    _deliver(spark, live, 0, [("a", 1, b"x"), ("a", 1, b"x"), ("b", 2, b"\xff"), ("b", 3, None)])
    mirror = start()
    mirror.processAllAvailable()
    first = [("a", 1, b"x", "s"), ("a", 1, b"x", "s"), ("b", 2, b"\xff", None)]
    assert copied() == first
    assert [(r.published, r.rejected) for r in standby.report("b").collect()] == [(1, 1)]
    _deliver(spark, live, 1, [("b", 4, b""), ("c", 5, None)])
    mirror.processAllAvailable()
    assert mirror.isActive
    mirror.stop()
    _deliver(spark, live, 2, [("a", 6, b"y")])
    mirror = start()
    mirror.processAllAvailable()
    mirror.stop()
    assert copied() == sorted([*first, ("b", 4, b"", None), ("a", 6, b"y", None)])
    assert [(r.published, r.rejected) for r in standby.report("c").collect()] == [(0, 1)]


def test_repeated_fetch_adds_only_missing_topics(spark, scratch):
    store = TopicStore(spark, f"{scratch}/topics")
    rows = spark.createDataFrame([("a", 1, b"x"), ("b", 2, b"y")], "topic string, msg_id bigint, value binary")
    rows = rows.selectExpr("*", "'t' as tid", "cast(null as map<string,string>) as attrs", "cast(null as timestamp_ntz) as event_ts")
    store.publish_topics(rows.where("topic = 'a'"), "p", 0)
    assert store.publish_topics(rows, "p", 0) == {"a": PublishResult(0, 0, skipped=True), "b": PublishResult(1, 0)}
    assert sorted(r.msg_id for r in store.read().collect()) == [1, 2]


def test_first_deliveries_survive_a_long_stop(spark, scratch):
    """A file of first deliveries nine days older than the newest one is still read."""
    schema = "msg_id bigint, recv_ts timestamp_ntz"
    at = dt.datetime(2026, 3, 1)

    def firsts():
        return first_deliveries(spark.readStream.schema(schema).parquet(f"{scratch}/bus"), f"{scratch}/run")

    def receive(i):
        spark.createDataFrame([(i, at)], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/bus")

    receive(1)
    drain_files(firsts(), f"{scratch}/out", f"{scratch}/offsets")
    receive(2)
    firsts()
    folder = f"{scratch}/run/first/batch=1".removeprefix("file:")
    for name in os.listdir(folder):
        old = os.stat(f"{folder}/{name}").st_mtime - 9 * 86_400
        os.utime(f"{folder}/{name}", (old, old))
    receive(3)
    out = drain_files(firsts(), f"{scratch}/out", f"{scratch}/offsets")
    assert sorted(r.msg_id for r in out.collect()) == [1, 2, 3]


def test_a_fetch_takes_five_batches_unless_told_otherwise():
    assert Subscription("g", "t").batch_count == 5
    assert Subscription("g", "t", batch_count=None).batch_count is None
