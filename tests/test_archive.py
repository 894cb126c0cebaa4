"""The archive after a stop between a micro-batch's write and its mark."""

from __future__ import annotations

from pyspark.sql import functions as F

from wharf.jobs.streams import archive_once
from wharf.sources.warehouse import ColumnDef, TableSpec, Warehouse


def test_a_repeated_micro_batch_adds_nothing(spark, scratch):
    wh = Warehouse(spark, namespace="x" + scratch.rsplit("-", 1)[-1], root=scratch)
    columns = ("fetch bigint", "msg_id bigint", "tid string", "value binary", "recv_day date")
    wh.create_table(TableSpec("ods", "archive", tuple(ColumnDef(*c.split()) for c in columns)))
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "msg_id bigint, tid string")
    rows = rows.withColumn("value", F.encode("tid", "UTF-8")).withColumn("recv_ts", F.lit("2026-03-01 10:00:00").cast("timestamp_ntz"))
    archive_once(wh, "ods.archive", f"{scratch}/marks", rows, 0)
    # as if the run had ended before the mark: a fresh folder of marks that only knows the start
    spark.range(1).write.parquet(f"{scratch}/again/started/batch=0")
    archive_once(wh, "ods.archive", f"{scratch}/again", rows, 0)
    archive_once(wh, "ods.archive", f"{scratch}/again", rows, 1)  # equal deliveries of a later fetch are kept
    assert sorted((r.fetch, r.msg_id) for r in wh.read("ods.archive").collect()) == [(0, 1), (0, 1), (0, 2), (1, 1), (1, 1), (1, 2)]
