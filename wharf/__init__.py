"""wharf: partitioned warehouse tables and message topics on Spark.

Tables carry named two-level partitions (range, list and a catch-all
default) on top of ordinary Spark catalog tables; topics are folders of
Parquet segments read with Spark's file stream source.  Everything is a
DataFrame, so results compose with ordinary Spark queries.
"""

from wharf.plans.partitions import Layout, Level, Partition, PartitionError
from wharf.sources.warehouse import ColumnDef, TableSpec, Warehouse, DefinitionError
from wharf.streaming.bus import BusSource, Subscription, subscribe
from wharf.streaming.topics import TopicStore, PublishResult

__all__ = [
    "BusSource",
    "ColumnDef",
    "DefinitionError",
    "Layout",
    "Level",
    "Partition",
    "PartitionError",
    "PublishResult",
    "Subscription",
    "TableSpec",
    "TopicStore",
    "Warehouse",
    "subscribe",
]
