"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from wharf.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh table and read back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs no recomputation of what came before.  The shuffle files of
    those steps are no longer needed; Spark deletes them once the driver has
    collected its garbage, so that is asked for here rather than left to chance.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
