"""Event-time window counts over message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.streaming.bus import watermarked


def closing_tag_counts(stream: DataFrame, window: str = "10 minutes", delay: str = "1 hour") -> DataFrame:
    """Distinct messages per topic and tag in event-time windows that close.

    A window is emitted once the event-time watermark (the newest event time
    seen minus ``delay``) passes its end; a message arriving after that is
    dropped, and a message delivered again within ``delay`` counts once.  Runs
    in append mode, so the state holds only the open windows.
    """
    events = watermarked(stream.where(F.col("event_ts").isNotNull()), "event_ts", delay)
    return (
        events.dropDuplicatesWithinWatermark(["msg_id"])
        .groupBy(F.window("event_ts_time", window), "topic", "tid")
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "topic",
            "tid",
            "n_messages",
        )
    )


def open_tag_counts(stream: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Messages per topic and tag in event-time windows that never close.

    Late messages, however late, count in their own window; run in complete
    mode.  Expects one row per message (see ``first_deliveries``).
    """
    return (
        stream.where(F.col("event_ts").isNotNull())
        .groupBy(F.window("event_ts", window), "topic", "tid")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )
