"""Bounded samples of labelled rows for fitting models on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document is kept from training: one part in ``parts``, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts)) == part


def sample_classes(rows: DataFrame, wanted: int, *, id_col: str, class_col: str) -> DataFrame:
    """About ``wanted`` rows of each class, or all of a smaller one.

    Rows are chosen by a hash of their id, so every run takes the same ones.
    Rows without a class are left out.
    """
    known = rows.where(F.col(class_col).isNotNull())
    sizes = {row[class_col]: row["count"] for row in known.groupBy(class_col).count().collect()}
    if not sizes:
        return known
    shares = F.create_map(*[F.lit(x) for value, n in sizes.items() for x in (value, min(1.0, wanted / n))])
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.try_element_at(shares, F.col(class_col)) * 1_000_000)
