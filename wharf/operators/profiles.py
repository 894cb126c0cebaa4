"""What the columns of a table hold: missing, distinct, extreme and most frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sort_number(name: str, kind: T.DataType) -> Column:
    """What orders a column's values before their text does: the number itself, or NULL for strings."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.lit(None).cast("bigint")
    if isinstance(kind, T.DateType):
        return F.unix_date(value).cast("bigint")
    if isinstance(kind, T.IntegralType):
        return value.cast("bigint")
    raise TypeError(f"column {name} is {kind.simpleString()}; profiles take integers, dates and strings")


def column_profiles(rows: DataFrame, by: str, groups: Sequence[str] = ()) -> DataFrame:
    """One row per value of ``by`` and other column, with exact counts and values as text.

    Integers and dates compare as such and strings by their UTF-8 bytes; of
    equally frequent values the smallest counts.  Each of ``groups`` gets its
    rows even where ``rows`` has none for it.

    Equal values are counted first, before and after one shuffle.  So a value
    that fills most of a column is a single row by the time a group meets.
    """
    fields = [f for f in rows.schema if f.name != by]
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            _sort_number(f.name, f.dataType).alias("number"),
            F.col(f"`{f.name}`").cast("string").alias("text"),
        )
        for f in fields
    ]
    melted = rows.select(F.col(f"`{by}`").alias(by), F.explode(F.array(*cells)).alias("cell")).select(by, "cell.*")
    counted = melted.groupBy(by, "column_name", "number", "text").agg(F.count("*").alias("n"))
    frame = [(group, f.name, None, None, 0) for group in groups for f in fields]
    counted = counted.unionByName(rows.sparkSession.createDataFrame(frame, counted.schema))

    known = F.col("text").isNotNull()
    value = F.when(known, F.struct("number", "text"))
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), F.col("number"), F.col("text"))))
    found = counted.groupBy(by, "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("n_nulls"),
        F.count("text").alias("n_distinct"),
        F.min(value)["text"].alias("min_value"),
        F.max(value)["text"].alias("max_value"),
        top.alias("top"),
    )
    return found.select(
        *found.columns[:-1], F.col("top.text").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).cast("bigint").alias("top_count")
    )
