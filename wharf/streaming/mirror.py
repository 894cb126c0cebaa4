"""A standby copy of a topic store that follows the original as it grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wharf.streaming.bus import DEFAULT_BATCHES, BusSource
from wharf.streaming.topics import TopicStore


def start_mirror(
    source: BusSource,
    standby: TopicStore,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    batch_count: int | None = DEFAULT_BATCHES,
    name: str = "mirror",
) -> StreamingQuery:
    """Copy every delivery of all topics to the topic of the same name in ``standby``, until the query is stopped.

    Tags, attributes and payload bytes stay as they are and repeated deliveries
    stay repeated.  NULL payloads are rejected; ``standby.report(topic)`` counts
    them.  ``trigger`` is what ``DataStreamWriter.trigger`` takes and says when
    fetches happen (by default as soon as the last one is done); a fetch takes
    ``batch_count`` producer batches, None for all there are.  Started again on
    the same ``checkpoint`` and ``name``, the mirror goes on where it stopped: a
    fetch that was cut off is repeated and adds only the topics still missing.
    """

    def copy(fetched: DataFrame, fetch: int) -> None:
        fetched.persist()
        standby.publish_topics(fetched, name, fetch)
        fetched.unpersist()

    deliveries = source.read_stream(standby.spark, max_files=batch_count)
    writer = deliveries.writeStream.queryName(name).foreachBatch(copy).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()
