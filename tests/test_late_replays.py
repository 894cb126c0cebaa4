"""Messages delivered again long after their first delivery, and strict record checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wharf.functions.records import _DAY, _INTEGER
from wharf.plans.locator import parse_locator
from wharf.streaming.bus import run_available
from wharf.streaming.sinks import first_deliveries


def test_replay_after_ten_days_is_the_same_message(spark, scratch):
    rows = [(1, "2026-03-01 10:00:00"), (1, "2026-03-11 10:00:00"), (2, "2026-03-02 10:00:00")]
    df = spark.createDataFrame(rows, "msg_id long, t string").select("msg_id", F.col("t").cast("timestamp_ntz").alias("recv_ts"))
    df.where("recv_ts < '2026-03-05'").write.parquet(f"{scratch}/in")
    first_deliveries(spark.readStream.schema(df.schema).parquet(f"{scratch}/in"), f"{scratch}/run")
    df.where("recv_ts > '2026-03-05'").write.mode("append").parquet(f"{scratch}/in")
    firsts = first_deliveries(spark.readStream.schema(df.schema).parquet(f"{scratch}/in"), f"{scratch}/run")
    run_available(
        firsts.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp")
    )
    assert sorted(r.msg_id for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2]


def test_numbers_and_days_end_where_the_field_ends(spark):
    row = spark.range(1).select(
        F.lit("12\n").rlike(_INTEGER).alias("a"), F.lit("12").rlike(_INTEGER).alias("b"), F.lit("2026-03-01\n").rlike(_DAY).alias("c")
    ).first()
    assert tuple(row) == (False, True, False)


@pytest.mark.parametrize("text", ["table://d/t/,", "table://d/t/p_1,", "table://d/t/p_1/,sp"])
def test_empty_partition_names_are_refused(text):
    with pytest.raises(ValueError):
        parse_locator(text)
