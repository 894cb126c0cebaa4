"""A bus capture that is a folder of files, in no order of time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wharf.jobs.payments import payment_outlier_alerts
from wharf.jobs.streams import stream_text, topic_relay
from wharf.streaming.bus import ENVELOPE
from wharf.streaming.sinks import first_deliveries


def _capture(spark, folder: str, rows: list[tuple]) -> None:
    """Deliveries (message, topic, tag, payload, receive time), each in a file of its own."""
    df = spark.createDataFrame(rows, "msg_id long, topic string, tid string, text string, t string")
    df = df.withColumns({"value": F.encode("text", "UTF-8"), "recv_ts": F.col("t").cast("timestamp_ntz"), "producer": F.lit("p"), "batch": F.lit(0)})
    missing = {f.name: F.lit(None) for f in ENVELOPE if f.name not in df.columns}
    df = df.withColumns(missing).select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE])
    for *_, at in rows:
        df.where(F.col("recv_ts") == F.lit(at).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(f"{folder}/bus_messages.parquet")


def test_text_is_read_from_every_file(spark, scratch):
    _capture(spark, scratch, [(n, "audit_trail", "a", f"text {n}", f"2026-03-0{n} 10:00:00") for n in range(1, 8)])
    assert sorted(map(tuple, stream_text(spark, scratch).collect())) == [(n, f"text {n}") for n in range(1, 8)]


def test_relay_takes_the_earliest_delivery_of_all_files(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/subscriptions.parquet").write.parquet(f"{scratch}/subscriptions.parquet")
    _capture(spark, scratch, [(5, "pay_events", "pay_ok", f"day {day}", f"2026-06-0{day} 10:00:00") for day in range(9, 1, -1)])
    assert [(r.msg_id, bytes(r.value)) for r in topic_relay(spark, scratch).collect()] == [(5, b"day 2")]


@pytest.mark.parametrize("files", [1, 7])
def test_alerts_do_not_depend_on_the_files(spark, data_root, scratch, files):
    for name in ("log_rows", "table_defs", "partition_defs", "bus_messages"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(files).write.parquet(f"{scratch}/{name}.parquet")
    want = sorted(map(tuple, payment_outlier_alerts(spark, f"{data_root}/sf0.001").collect()))
    assert want and sorted(map(tuple, payment_outlier_alerts(spark, scratch).collect())) == want


def test_a_topic_without_messages_is_read_again(spark, scratch):
    schema = "msg_id long, recv_ts timestamp_ntz"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/in")
    for _ in range(2):
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        assert first_deliveries(stream, f"{scratch}/run").isStreaming
