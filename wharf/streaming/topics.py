"""Publishing: a topic store of immutable Parquet segments.

Layout::

    <root>/topic=<topic>/producer=<producer>/batch=<n>/part-*.parquet

Each publish of a batch writes a staging folder and renames it to its
``batch=<n>`` folder in one step; a batch that already exists is skipped, so
replaying a publish (a retried job, a re-run micro-batch) adds nothing.  A
producer id must therefore change whenever its batch numbering restarts.

Invalid messages follow the error policy: ``stop`` (the default) fails the
whole publish before anything is visible; ``carry_on`` publishes the valid
ones and counts the rejects.  A text message is invalid when its payload is
NULL or not valid UTF-8; a byte message when its payload is NULL.  Write
errors always fail.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StringType

from wharf.session import list_children, observed_metric, path_exists, rename_path
from wharf.streaming.bus import ENVELOPE, BusSource

#: How the error of a publish that stops at an invalid message begins.
INVALID_MESSAGE = "invalid message in publish"
POLICIES = ("stop", "carry_on")
_REPORT = "_report"
#: Messages in each batch of a large publish.
BATCH_ROWS = 10_000


@dataclass(frozen=True)
class PublishResult:
    published: int
    rejected: int
    skipped: bool = False


def _col(c: Column | str | None) -> Column | None:
    if c is None:
        return None
    return F.col(c) if isinstance(c, str) else c


def _messages(df: DataFrame, value, tid, attrs, msg_id, event_ts, as_text: bool, *others: str) -> DataFrame:
    """Messages built from rows, with ``_valid`` telling which ones a topic takes, and ``others`` of the columns."""
    v = _col(value)
    vtype = df.select(v).schema.fields[0].dataType
    if isinstance(vtype, BinaryType):
        payload = v
        valid = v.isNotNull() & (F.is_valid_utf8(v) if as_text else F.lit(True))
    elif as_text:
        text = v.cast("string") if not isinstance(vtype, StringType) else v
        payload = F.encode(text, "UTF-8")
        valid = text.isNotNull()
    else:
        raise TypeError("byte publishing needs a BINARY payload column")
    return df.select(
        (_col(msg_id) if msg_id is not None else F.lit(None).cast("bigint")).alias("msg_id"),
        (_col(tid) if tid is not None else F.lit(None).cast("string")).alias("tid"),
        (_col(attrs) if attrs is not None else F.lit(None).cast("map<string,string>")).alias("attrs"),
        payload.alias("value"),
        (_col(event_ts) if event_ts is not None else F.lit(None).cast("timestamp_ntz")).alias("event_ts"),
        valid.alias("_valid"),
        *others,
    )


def _envelope(rows: DataFrame, msg_id: Column, *others: str) -> DataFrame:
    """Messages as they are stored, received now."""
    recv = F.localtimestamp()
    return rows.select(
        msg_id.cast("bigint").alias("msg_id"),
        F.lit(None).cast("int").alias("seq"),
        "tid",
        "attrs",
        "value",
        F.coalesce(F.col("event_ts"), recv).alias("event_ts"),
        recv.alias("recv_ts"),
        *others,
    )


class TopicStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_dir(self, topic: str, producer: str, batch: int) -> str:
        return f"{self.root}/topic={topic}/producer={producer}/batch={int(batch)}"

    def source(self) -> BusSource:
        return BusSource(self.root, partitioned=True)

    def read(self, topic: str | None = None) -> DataFrame:
        """Every published message (of one topic), as a batch DataFrame."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], ENVELOPE)
        df = self.source().read(self.spark)
        return df if topic is None else df.where(F.col("topic") == topic)

    def read_text(self, topic: str) -> DataFrame:
        return self.read(topic).withColumn("text", F.decode(F.col("value"), "UTF-8"))

    def publish(
        self,
        df: DataFrame,
        topic: str,
        producer: str,
        batch: int,
        value: Column | str = "value",
        tid: Column | str | None = None,
        attrs: Column | str | None = None,
        msg_id: Column | str | None = None,
        event_ts: Column | str | None = None,
        as_text: bool = False,
        policy: str = "stop",
        files: int | None = None,
    ) -> PublishResult:
        """Publish the rows of ``df`` as one batch of ``producer``.

        With ``as_text`` a non-binary value is stringified and encoded as
        UTF-8; binary values are taken as they are.  ``tid`` is a column or,
        given as a plain tag with ``lit``, one fixed tag for the batch.
        ``files`` fixes the number of segment files of the batch, else each
        task writes its own.  A subscription's fetch bound counts files, so it
        never takes more batches than that; small batches that a fetch should
        take whole are written as one file.
        """
        if policy not in POLICIES:
            raise ValueError(f"policy must be one of {POLICIES}")
        final = self.batch_dir(topic, producer, batch)
        if path_exists(self.spark, final):
            return PublishResult(0, 0, skipped=True)

        rows = _messages(df, value, tid, attrs, msg_id, event_ts, as_text)
        obs = Observation(f"publish_{uuid.uuid4().hex}")
        rows = rows.observe(
            obs,
            F.count(F.when(F.col("_valid"), 1)).alias("published"),
            F.count(F.when(~F.col("_valid"), 1)).alias("rejected"),
        )
        if policy == "stop":
            rows = rows.where(
                F.when(~F.col("_valid"), F.raise_error(F.lit(f"{INVALID_MESSAGE} to {topic}")))
                .otherwise(F.lit(True))
            )
        else:
            rows = rows.where(F.col("_valid"))
        if msg_id is None:
            mid = F.xxhash64(F.lit(producer), F.lit(int(batch)), F.monotonically_increasing_id())
        else:
            mid = F.col("msg_id")
        out = _envelope(rows, mid)
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        if files:
            out = out.repartition(int(files))
        out.write.parquet(staging)
        counts = {k: int(observed_metric(obs, k) or 0) for k in ("published", "rejected")}
        self.spark.createDataFrame(
            [(counts["published"], counts["rejected"])], "published bigint, rejected bigint"
        ).coalesce(1).write.json(f"{staging}/{_REPORT}")
        if not rename_path(self.spark, staging, final):
            return PublishResult(0, 0, skipped=True)
        return PublishResult(counts["published"], counts["rejected"])

    def publish_topics(self, df: DataFrame, producer: str, batch: int, **columns) -> dict[str, PublishResult]:
        """Publish byte messages to the topics that their ``topic`` column names, one batch of ``producer`` each.

        All topics are written at once; each topic's batch then appears whole.
        A topic that has the batch already is skipped, so a repeated call adds
        what is missing.  NULL payloads are rejected and counted per topic.
        """
        given = {"value": "value", "tid": "tid", "attrs": "attrs", "msg_id": "msg_id", "event_ts": "event_ts"} | columns
        rows = _messages(df, *(given[c] for c in ("value", "tid", "attrs", "msg_id", "event_ts")), False, "topic")
        valid = F.count(F.when(F.col("_valid"), 1)).alias("published")
        counts = rows.groupBy("topic").agg(valid, F.count(F.when(~F.col("_valid"), 1)).alias("rejected")).collect()
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        _envelope(rows.where("_valid"), F.col("msg_id"), "topic").write.partitionBy("topic").parquet(staging)
        found = {}
        for topic, published, rejected in counts:
            made = f"{staging}/topic={topic}"
            report = self.spark.createDataFrame([(published, rejected)], "published bigint, rejected bigint")
            report.coalesce(1).write.json(f"{made}/{_REPORT}")
            new = rename_path(self.spark, made, self.batch_dir(topic, producer, batch))
            found[topic] = PublishResult(published, rejected) if new else PublishResult(0, 0, skipped=True)
        return found

    def publish_batches(
        self,
        df: DataFrame,
        topic: str,
        producer: str,
        value: Column | str = "value",
        tid: Column | str | None = None,
        attrs: Column | str | None = None,
        msg_id: Column | str | None = None,
        event_ts: Column | str | None = None,
        as_text: bool = False,
        batch_rows: int = BATCH_ROWS,
    ) -> PublishResult:
        """Publish a large table as batches 0, 1, 2, ... of ``producer``, each full but the last.

        Invalid messages are rejected and counted.  The messages are first
        numbered and laid out by batch beside the topics, then each batch
        appears whole.  A publish that stopped halfway goes on with the batches
        laid out before, whatever order its input has by now, so no message is
        lost or repeated; one that had ended adds nothing.
        """
        plan = f"{self.root}/_batches/topic={topic}/producer={producer}"
        laid_out, counted = f"{plan}/laid_out", f"{plan}/counts"
        resumed = path_exists(self.spark, f"{laid_out}/_SUCCESS")
        if not resumed:
            rows = _messages(df, value, tid, attrs, msg_id, event_ts, as_text)
            # the upper bits of the number are the writing task, the lower ones count its rows
            numbered = rows.where("_valid").withColumn("_row", F.monotonically_increasing_id())
            rejected = rows.where("not _valid").count()
            numbered.write.mode("overwrite").parquet(f"{plan}/numbered")
            numbered = self.spark.read.schema(numbered.schema).parquet(f"{plan}/numbered")
            task, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
            sizes = sorted(numbered.groupBy(task.alias("task")).count().collect())
            starts = dict(zip((t for t, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
            published = sum(n for _, n in sizes)
            first = self.spark.createDataFrame(list(starts.items()), "_task bigint, _first bigint")
            batches = numbered.withColumn("_task", task).join(F.broadcast(first), "_task")
            batches = batches.withColumn("batch", F.floor((F.col("_first") + place) / batch_rows))
            mid = F.xxhash64(F.lit(producer), F.col("_first") + place) if msg_id is None else F.col("msg_id")
            counts = self.spark.createDataFrame([(published, rejected)], "published bigint, rejected bigint")
            counts.coalesce(1).write.mode("overwrite").json(counted)
            messages = _envelope(batches.withColumn("msg_id", mid), F.col("msg_id"), "batch").repartition("batch")
            messages.write.mode("overwrite").partitionBy("batch").parquet(laid_out)
        waiting = sorted(int(name.split("=")[1]) for name in list_children(self.spark, laid_out) if name.startswith("batch="))
        for batch in waiting:
            rename_path(self.spark, f"{laid_out}/batch={batch}", self.batch_dir(topic, producer, batch))
        published, rejected = self.spark.read.schema("published bigint, rejected bigint").json(counted).first()
        return PublishResult(published, rejected, skipped=resumed and not waiting)

    def report(self, topic: str) -> DataFrame:
        """Published and rejected counts per (producer, batch) of a topic.

        Each batch carries its report inside its folder, so the counts appear
        together with the batch and survive restarts.
        """
        pattern = f"{self.root}/topic={topic}/producer=*/batch=*/{_REPORT}"
        empty = self.spark.createDataFrame([], "producer string, batch bigint, published bigint, rejected bigint")
        if not path_exists(self.spark, f"{self.root}/topic={topic}"):
            return empty
        try:
            rows = self.spark.read.schema("published bigint, rejected bigint").json(pattern)
        except AnalysisException:
            return empty
        path = F.input_file_name()
        return rows.select(
            F.regexp_extract(path, "/producer=([^/]+)/", 1).alias("producer"),
            F.regexp_extract(path, "/batch=([0-9]+)/", 1).cast("bigint").alias("batch"),
            "published",
            "rejected",
        )

    def publish_stream(
        self,
        stream: DataFrame,
        topic: str,
        producer: str,
        checkpoint: str,
        totals: dict | None = None,
        trigger: dict | None = None,
        **kwargs,
    ) -> StreamingQuery:
        """Continuously publish a stream, one producer batch per micro-batch.

        The micro-batch id is the batch number, so a re-run micro-batch is
        skipped as a replay, and all its tasks write at once.  ``totals``
        (optional) accumulates the counts reported by each publish.
        ``trigger`` is what ``DataStreamWriter.trigger`` takes, such as
        ``{"processingTime": "1 minute"}`` for a stream that keeps running; by
        default the query stops after the input available now.
        """

        def each(batch_df: DataFrame, batch_id: int) -> None:
            res = self.publish(batch_df, topic, producer, batch_id, **kwargs)
            if totals is not None:
                totals["published"] = totals.get("published", 0) + res.published
                totals["rejected"] = totals.get("rejected", 0) + res.rejected

        return (
            stream.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
