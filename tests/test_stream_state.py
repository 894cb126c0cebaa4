"""Stream state across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wharf.streaming.sinks import drain_files, first_deliveries
from wharf.streaming.windows import closing_tag_counts

SCHEMA = "msg_id bigint, topic string, tid string, event_ts timestamp_ntz, recv_ts timestamp_ntz, value binary"
T0 = dt.datetime(2026, 3, 1, 10, 0)


def _m(i, event_min, recv_min, value=b"v"):
    return (i, "app_log", "open", T0 + dt.timedelta(minutes=event_min), T0 + dt.timedelta(minutes=recv_min), value)


def _append(spark, src, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)


def test_first_delivery_wins_across_restarts(spark, scratch):
    src = f"{scratch}/bus"
    # Deliveries made up for the test: the later copy of 1 differs and must lose.
    _append(spark, src, [_m(1, 0, 5, b"first"), _m(1, 0, 9, b"later"), _m(2, 1, 6)])
    stream = spark.readStream.schema(SCHEMA).parquet(src)
    got = first_deliveries(stream, f"{scratch}/run", "7 days")
    drain_files(got, f"{scratch}/out", f"{scratch}/ck")
    _append(spark, src, [_m(1, 0, 60 * 24, b"replay"), _m(3, 2, 70)])
    stream = spark.readStream.schema(SCHEMA).parquet(src)
    got = first_deliveries(stream, f"{scratch}/run", "7 days")
    out = drain_files(got, f"{scratch}/out", f"{scratch}/ck")
    rows = sorted((r.msg_id, bytes(r.value)) for r in out.collect())
    assert rows == [(1, b"first"), (2, b"v"), (3, b"v")]


def test_windows_close_and_late_messages_drop(spark, scratch):
    src = f"{scratch}/bus"
    _append(spark, src, [_m(1, 1, 1), _m(2, 3, 3), _m(3, 95, 95)])
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    drain_files(closing_tag_counts(spark.readStream.schema(SCHEMA).parquet(src)), out, ck)
    # A message made up for the test, two hours late for its closed window.
    _append(spark, src, [_m(4, 2, 130), _m(5, 200, 200)])
    res = drain_files(closing_tag_counts(spark.readStream.schema(SCHEMA).parquet(src)), out, ck)
    counts = {r.window_start: r.n_messages for r in res.collect()}
    assert counts[T0] == 2
    assert T0 + dt.timedelta(minutes=90) in counts
    assert res.where(F.col("window_start") == T0).count() == 1


def test_batch_applied_once_after_a_crash(spark, scratch):
    from wharf.session import make_dirs
    from wharf.streaming.sinks import load_batch_once

    out = f"{scratch}/table"
    rows = spark.createDataFrame([(1,), (2,)], "msg_id bigint")

    def write(df):
        df.write.mode("append").parquet(out)

    def stored():
        return spark.read.parquet(out)

    marks = f"{scratch}/marks"
    assert load_batch_once(spark, marks, 0, rows, write, stored)
    assert not load_batch_once(spark, marks, 0, rows, write, stored)
    # A crash after the write of batch 1 but before it was marked done.
    write(spark.createDataFrame([(3,)], "msg_id bigint"))
    make_dirs(spark, f"{marks}/started/batch=1")
    load_batch_once(spark, marks, 1, spark.createDataFrame([(3,), (4,)], "msg_id bigint"), write, stored)
    assert sorted(r.msg_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4]
