"""Exactly-once sinks for streaming results, and stateful stream operators.

* :func:`drain_files` appends a stream to a Parquet folder with Spark's file
  sink, whose commit log makes every micro-batch visible exactly once, also
  after a restart or a re-run batch.
* :func:`drain_complete` keeps the complete result of a streaming
  aggregation: each micro-batch replaces the folder's contents with the
  aggregation's full state, so the folder always holds one consistent result.
* :func:`dedup_within` drops redeliveries seen within a time horizon, exactly,
  with its keyed state kept as versioned Parquet beside the progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from wharf.session import list_children, make_dirs, path_exists
from wharf.streaming.bus import ntz_literal, run_available

#: Writers of one day's deduplication state in a micro-batch.
STATE_FILES = 16


def drain_files(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    writer: DataStreamWriter | None = None,
) -> DataFrame:
    """Run ``stream`` over all available input into ``out_dir``; read it back."""
    w = writer if writer is not None else stream.writeStream.option("checkpointLocation", checkpoint)
    run_available(w.format("parquet").option("path", out_dir))
    return stream.sparkSession.read.schema(stream.schema).parquet(out_dir)


def start_files(stream: DataFrame, out_dir: str, writer: DataStreamWriter) -> StreamingQuery:
    """Start (without waiting) a file-sink query over all available input."""
    return writer.format("parquet").option("path", out_dir).trigger(availableNow=True).start()


def drain_complete(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation in complete mode; keep its latest result."""

    def each(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    run_available(
        stream.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint)
    )
    spark = stream.sparkSession
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(out_dir)


def dedup_within(
    stream: DataFrame,
    key: str,
    time_col: str,
    horizon: str | None,
    out_dir: str,
    state_dir: str,
    checkpoint: str,
    columns: list[str],
) -> DataFrame:
    """Emit a delivery unless the same key was received within ``horizon`` before, or ever before if it is None.

    Rows equal in (key, time) are one delivery.  Every earlier delivery counts,
    emitted or not, so a redelivery after more than ``horizon`` is emitted
    again, and within a micro-batch the earliest delivery of a key wins.  The
    input is expected in time order across micro-batches.

    Per micro-batch, deliveries are ordered per key with a window (small
    groups: one message's deliveries) and the gap to the previous delivery
    takes the key's last time from the state, semi-joined with the batch's
    keys first so only matching state rows move.  The state is append-only:
    each batch adds (key, last time) under ``batch=<id>/day=<day>``, and a
    lookup reads only the days within ``horizon`` of the batch (partition
    pruning), so nothing is rewritten as the state grows.  Output and state
    are written under the batch id and the batch is marked done last, so a
    re-run batch is skipped and a restart resumes where the last one ended.
    """
    spark: SparkSession = stream.sparkSession
    state_schema = f"{key} bigint, last_ts timestamp_ntz, batch int, day date"
    marks = f"{state_dir}/_done"

    def each(df: DataFrame, batch_id: int) -> None:
        if path_exists(spark, f"{marks}/batch={batch_id}"):
            return
        deliveries = df.select(*columns).dropDuplicates([key, time_col]).persist()
        oldest = deliveries.agg(F.min(time_col)).first()[0]
        if oldest is None:
            deliveries.unpersist()
            make_dirs(spark, f"{marks}/batch={batch_id}")
            return
        recent = F.lit(True)
        if horizon is not None:
            recent = F.col("day") >= F.to_date(ntz_literal(oldest) - F.expr(f"INTERVAL {horizon}"))
        if list_children(spark, state_dir):
            prev = (
                spark.read.schema(state_schema)
                .option("basePath", state_dir)
                .parquet(state_dir)
                .where((F.col("batch") < batch_id) & recent)
                .join(deliveries.select(key).distinct(), key, "left_semi")
                .groupBy(key)
                .agg(F.max("last_ts").alias("last_ts"))
            )
        else:
            prev = spark.createDataFrame([], f"{key} bigint, last_ts timestamp_ntz")
        w = Window.partitionBy(key).orderBy(time_col)
        joined = deliveries.join(prev, key, "left").withColumn(
            "_before", F.coalesce(F.lag(time_col).over(w), F.col("last_ts"))
        )
        new = F.col("_before").isNull()
        if horizon is not None:
            new |= F.col(time_col) > F.col("_before") + F.expr(f"INTERVAL {horizon}")
        emitted = joined.where(new).select(*columns)
        emitted.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        latest = deliveries.groupBy(key).agg(F.max(time_col).alias("last_ts"))
        # a micro-batch is mostly one day: its keys are spread over several writers
        dated = latest.withColumn("day", F.to_date("last_ts"))
        spread = dated.repartition("day", F.pmod(F.xxhash64(key), F.lit(STATE_FILES)))
        spread.write.mode("overwrite").partitionBy("day").parquet(f"{state_dir}/batch={batch_id}")
        deliveries.unpersist()
        make_dirs(spark, f"{marks}/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    schema = stream.select(*columns).schema
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir).select(*columns)


def first_deliveries(stream: DataFrame, run_dir: str, horizon: str | None = None, key: str = "msg_id") -> DataFrame:
    """A stream of each message's first delivery, through an exact dedup stage.

    The bus stream is reduced by :func:`dedup_within` (the earliest delivery
    of a message wins, repeats are dropped, however late unless ``horizon`` limits
    how far back they count) into a table of
    first deliveries under ``run_dir``; the returned streaming DataFrame reads
    that table, so later stateful steps see each message once.
    """
    spark = stream.sparkSession
    columns = stream.columns
    dedup_within(
        stream,
        key,
        "recv_ts",
        horizon,
        f"{run_dir}/first",
        f"{run_dir}/first_state",
        f"{run_dir}/first_offsets",
        columns,
    )
    schema = StructType(list(stream.schema.fields)).add("batch", IntegerType())
    make_dirs(spark, f"{run_dir}/first")
    # after a long stop the file source would skip first deliveries a week older than the newest ones
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{run_dir}/first").drop("batch")


def load_batch_once(
    spark: SparkSession,
    marks: str,
    batch_id: int,
    rows: DataFrame,
    write: Callable[[DataFrame], object],
    stored_keys: Callable[[], DataFrame] | None = None,
    key: str | None = "msg_id",
) -> bool:
    """Apply one micro-batch to a table exactly once.

    The batch is marked started before the write and done after it.  A batch
    already done is skipped.  A batch that started but never finished (the
    write may have committed before a crash) is re-applied without the keys
    already stored, read from ``stored_keys``, or with no ``key`` without the
    rows already stored, one for one; with no ``stored_keys`` it is re-applied
    whole.  Returns whether anything was written.
    """
    done = f"{marks}/done/batch={batch_id}"
    started = f"{marks}/started/batch={batch_id}"
    if path_exists(spark, done):
        return False
    if path_exists(spark, started) and stored_keys is not None:
        stored = stored_keys()
        rows = rows.exceptAll(stored) if key is None else rows.join(stored.select(key).distinct(), key, "left_anti")
    make_dirs(spark, started)
    write(rows)
    make_dirs(spark, done)
    return True


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()

