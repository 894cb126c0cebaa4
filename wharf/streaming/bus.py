"""Subscriptions: reading topics as Structured Streaming sources.

Deliveries land as Parquet files in the *envelope* shape below, either in a
topic store (:mod:`wharf.streaming.topics`, one folder per topic, producer
and batch) or as capture files of the bus.  A subscription reads them with
Spark's file stream source and adds, all as column expressions:

* the start position: with ``start_at_latest`` the backlog present at first
  subscription is skipped.  What was there is saved once beside the group's
  progress, so restarts resume and never skip again;
* an attribute filter: ``tid`` means the tag column, any other key the
  ``attrs`` map; NULL attrs or a missing key drop the message;
* an included attribute, delivered as the nullable column ``attr_value``;
* a fetch bound: ``batch_count`` producer batches (files) per micro-batch.

Progress is one checkpoint per (topic, group), so groups are independent.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wharf.session import make_dirs, path_exists

# One delivery of a message.  topic, producer and batch come last because in
# a topic store they are folder names rather than file columns.
ENVELOPE = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("seq", IntegerType()),
        StructField("tid", StringType()),
        StructField("attrs", MapType(StringType(), StringType())),
        StructField("value", BinaryType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("recv_ts", TimestampNTZType()),
        StructField("topic", StringType()),
        StructField("producer", StringType()),
        StructField("batch", LongType()),
    ]
)


@dataclass(frozen=True)
class BusSource:
    """A folder of envelope Parquet files.

    ``file_glob`` names what is read inside ``path`` (for a capture kept next
    to other tables), be it one file or a folder of files; ``partitioned`` is
    true for a topic store, whose topic / producer / batch come from folder
    names, and ``extra_partitions`` names further integer folder levels below
    them.
    """

    path: str
    file_glob: str | None = None
    partitioned: bool = False
    extra_partitions: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        out = StructType(list(ENVELOPE.fields))
        for name in self.extra_partitions:
            out = out.add(name, LongType())
        return out

    @property
    def files(self) -> str:
        """The path or pattern that Spark reads; as a plain path, a stream would take only a folder."""
        return f"{self.path}/{{{self.file_glob}}}" if self.file_glob else self.path

    def _reader(self, reader):
        reader = reader.schema(self.schema)
        if self.partitioned:
            reader = reader.option("basePath", self.path)
        return reader

    def read(self, spark: SparkSession) -> DataFrame:
        """All deliveries so far, as a batch DataFrame."""
        return self._reader(spark.read).parquet(self.files)

    def read_stream(self, spark: SparkSession, max_files: int | None = None, topic: str | None = None) -> DataFrame:
        """Deliveries as they land, of one topic if given.

        In a topic store only that topic's folder is read, so ``max_files``
        counts its files alone.  The files of a capture are no producer batches
        and in no order of time, so a fetch takes all that are there.
        """
        # the file source would skip files a week older than the newest one, such as restored segments
        reader = self._reader(spark.readStream).option("maxFileAge", "36500d")
        if max_files and not self.file_glob:
            reader = reader.option("maxFilesPerTrigger", int(max_files))
        if topic is None:
            return reader.parquet(self.files)
        if not self.partitioned:
            return reader.parquet(self.files).where(F.col("topic") == topic)
        own = f"{self.path}/topic={topic}"
        make_dirs(spark, own)
        inside = StructType([f for f in self.schema if f.name != "topic"])
        rows = reader.schema(inside).option("basePath", own).parquet(own)
        return rows.withColumn("topic", F.lit(topic)).select(self.schema.names)


#: Producer batches that a subscription takes per fetch unless told otherwise.
DEFAULT_BATCHES = 5


@dataclass(frozen=True)
class Subscription:
    """A consumer group on a topic; ``batch_count`` None lifts the bound on a fetch."""

    group: str
    topic: str
    start_at_latest: bool = True
    filter_key: str | None = None
    filter_values: tuple[str, ...] = ()
    include_key: str | None = None
    batch_count: int | None = DEFAULT_BATCHES
    subscribed_ts: datetime | None = None

    @staticmethod
    def from_row(row) -> Subscription:
        """From a row shaped like a subscription declaration."""
        return Subscription(
            group=row["group_name"],
            topic=row["topic"],
            start_at_latest=bool(row["start_at_latest"]),
            filter_key=row["filter_key"],
            filter_values=tuple(row["filter_values"] or ()),
            include_key=row["include_key"],
            batch_count=row["batch_count"],
            subscribed_ts=row["subscribed_ts"],
        )

    @property
    def name(self) -> str:
        return f"{self.topic}.{self.group}"


def attribute(key: str) -> Column:
    """The value of message attribute ``key``: the tag column for ``tid``."""
    if key == "tid":
        return F.col("tid")
    return F.try_element_at(F.col("attrs"), F.lit(key))


def attribute_filter(sub: Subscription) -> Column:
    """Predicate of the subscription's filter; NULL (dropped) for a missing attribute.

    On the tag column it is a plain ``IN``, which reaches the Parquet scan.
    """
    if sub.filter_key is None or not sub.filter_values:
        return F.lit(True)
    return attribute(sub.filter_key).isin(list(sub.filter_values))


def included_attribute(sub: Subscription) -> Column:
    if sub.include_key is None:
        return F.lit(None).cast("string")
    return attribute(sub.include_key)


def progress_dir(progress_root: str, sub: Subscription) -> str:
    return f"{progress_root.rstrip('/')}/{sub.topic}/{sub.group}"


def start_position(
    spark: SparkSession, source: BusSource, sub: Subscription, progress_root: str
) -> datetime | None:
    """The receive time after which the group consumes; None for everything.

    Decided once, at first subscription, and saved beside the progress.
    """
    if not sub.start_at_latest:
        return None
    saved = f"{progress_dir(progress_root, sub)}/start"
    if path_exists(spark, saved):
        text = spark.read.schema("cutoff string").json(saved).first()["cutoff"]
        return datetime.fromisoformat(text) if text else None
    cutoff = sub.subscribed_ts
    if cutoff is None:
        cutoff = (
            source.read(spark).where(F.col("topic") == sub.topic).agg(F.max("recv_ts")).first()[0]
        )
    text = cutoff.isoformat(sep=" ") if cutoff is not None else None
    spark.createDataFrame([(text,)], "cutoff string").coalesce(1).write.json(saved)
    return cutoff


def backlog(spark: SparkSession, source: BusSource, sub: Subscription, progress_root: str) -> DataFrame | None:
    """The producer batches of a topic store that the group skips; None for no such list.

    They are the batches visible at first subscription.  A batch whose publish
    began earlier but ended later is not among them, so it is delivered.
    """
    if not (sub.start_at_latest and source.partitioned and sub.subscribed_ts is None):
        return None
    saved = f"{progress_dir(progress_root, sub)}/backlog"
    if not path_exists(spark, f"{saved}/_SUCCESS"):
        seen = source.read(spark).where(F.col("topic") == sub.topic).select("producer", "batch").distinct()
        seen.write.mode("overwrite").parquet(saved)
    return spark.read.schema("producer string, batch bigint").parquet(saved)


def ntz_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def subscribe(
    spark: SparkSession, source: BusSource, sub: Subscription, progress_root: str
) -> DataFrame:
    """The group's deliveries as a streaming DataFrame.

    Columns are the envelope plus ``attr_value``.  Start the query with
    :func:`group_writer`, which ties it to the group's checkpoint.
    """
    df = source.read_stream(spark, max_files=sub.batch_count, topic=sub.topic)
    skipped = backlog(spark, source, sub, progress_root)
    if skipped is not None:
        df = df.join(skipped, ["producer", "batch"], "left_anti").select(df.columns)
    else:
        cutoff = start_position(spark, source, sub, progress_root)
        if cutoff is not None:
            df = df.where(F.col("recv_ts") > ntz_literal(cutoff))
    return df.where(attribute_filter(sub)).withColumn("attr_value", included_attribute(sub))


def subscribe_all(
    spark: SparkSession, source: BusSource, subs: dict[int, Subscription], progress_root: str
) -> DataFrame:
    """The deliveries of several subscriptions to one topic, read once for all of them.

    A delivery gives one row per subscription that takes it, with the envelope,
    ``sub_id`` (its key in ``subs``) and ``attr_value``.  Each subscription keeps
    its own start position, filter and attribute; a fetch is bounded by the
    smallest of their bounds.  The query that reads the stream has one progress
    for all, so use :func:`subscribe` for groups that stop and go on their own.
    """
    (topic,) = {sub.topic for sub in subs.values()}
    bound = min((sub.batch_count for sub in subs.values() if sub.batch_count), default=None)
    df = source.read_stream(spark, max_files=bound, topic=topic)
    columns, skipped, served = df.columns, None, []
    for sub_id, sub in subs.items():
        takes = attribute_filter(sub)
        old = backlog(spark, source, sub, progress_root)
        if old is not None:
            old = old.withColumn("_sub", F.lit(sub_id))
            skipped = old if skipped is None else skipped.unionByName(old)
            takes &= ~F.coalesce(F.array_contains("_skips", F.lit(sub_id)), F.lit(False))
        else:
            cutoff = start_position(spark, source, sub, progress_root)
            if cutoff is not None:
                takes &= F.col("recv_ts") > ntz_literal(cutoff)
        row = F.struct(F.lit(sub_id).cast("bigint").alias("sub_id"), included_attribute(sub).alias("attr_value"))
        served.append(F.when(takes, row))
    if skipped is not None:
        skips = skipped.groupBy("producer", "batch").agg(F.collect_set("_sub").alias("_skips"))
        df = df.join(skips, ["producer", "batch"], "left")
    taken = df.select(*columns, F.explode(F.array_compact(F.array(*served))).alias("_for"))
    return taken.select(*columns, "_for.*")


def group_writer(
    spark: SparkSession, stream: DataFrame, sub: Subscription, progress_root: str
) -> DataStreamWriter:
    """A writer bound to the group's checkpoint; one active reader per group."""
    for q in spark.streams.active:
        if q.name == sub.name:
            raise RuntimeError(f"group {sub.group!r} already reads topic {sub.topic!r}")
    return (
        stream.writeStream.queryName(sub.name)
        .option("checkpointLocation", f"{progress_dir(progress_root, sub)}/offsets")
    )


def watermarked(df: DataFrame, column: str, delay: str, as_name: str | None = None) -> DataFrame:
    """``df`` with a watermark on a timestamp column without time zone.

    Spark keeps watermarks on TIMESTAMP columns, so the column is copied as
    one (named ``as_name``, default ``<column>_time``); only differences of
    times matter to a watermark, so the session time zone does not.
    """
    name = as_name or f"{column}_time"
    return df.withColumn(name, F.col(column).cast("timestamp")).withWatermark(name, delay)


def dedup_messages(df: DataFrame, horizon: str) -> DataFrame:
    """Drop repeated deliveries of a msg_id received within ``horizon``.

    Spark's keyed state forgets a message once the receive-time watermark is
    ``horizon`` past it, so the state holds one horizon of messages.  Within a
    micro-batch an arbitrary delivery is kept, which is exact when deliveries
    of a message are copies; ``wharf.streaming.sinks.first_deliveries`` keeps
    the earliest one whatever they carry.
    """
    return watermarked(df, "recv_ts", horizon).dropDuplicatesWithinWatermark(["msg_id"])


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Run a query over everything available now, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
