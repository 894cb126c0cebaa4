"""A revenue table per day and application, kept up to date as load batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.jobs.common import read_table, typed_log_rows
from wharf.plans.partitions import DEFAULT, Partition
from wharf.sources.warehouse import ColumnDef, TableSpec, Warehouse

#: Load batches are taken in so many runs.
RUNS = 3
PAYMENTS, REVENUE = "reports.payments", "reports.daily_revenue"
PAYMENT_COLUMNS = {"row_id": "bigint", "ds": "date", "app_id": "bigint", "user_key": "bigint", "amount_cents": "bigint"}
REVENUE_COLUMNS = {
    "ds": "date",
    "app_id": "bigint",
    "n_rows": "bigint",
    "n_users": "bigint",
    "gross_cents": "decimal(38,0)",
    "refund_cents": "decimal(38,0)",
}


def daily_revenue(rows: DataFrame) -> DataFrame:
    """Rows, users, income and refunds per day and application; NULL is a day of its own."""
    cents = F.col("amount_cents").cast("decimal(19,0)")
    sums = {"gross_cents": F.sum(F.when(cents > 0, cents)), "refund_cents": F.sum(F.when(cents < 0, -cents))}
    return rows.groupBy("ds", "app_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_key").alias("n_users"),
        *[F.coalesce(total, F.lit(0)).cast("decimal(38,0)").alias(name) for name, total in sums.items()],
    )


def create_revenue_tables(wh: Warehouse) -> None:
    """The revenue table and the rows it was computed from, both with one partition per day."""
    for table, columns in ((PAYMENTS, PAYMENT_COLUMNS), (REVENUE, REVENUE_COLUMNS)):
        db, name = table.split(".")
        wh.create_table(TableSpec(db, name, tuple(ColumnDef(*c) for c in columns.items()), pri_type="list", pri_field="ds"))
        wh.add_default_partition(table)  # rows without a day


def refresh_revenue(wh: Warehouse, batch: DataFrame) -> set[str]:
    """Takes in a batch of log rows; returns the names of the day partitions computed anew.

    Rows whose ``row_id`` is stored already are skipped.  A day is computed
    anew when the revenue table does not yet count all rows stored for it.  So
    a run that failed half-way leaves the earlier revenue in place, and giving
    it the same batch again finishes the work.
    """
    batch = batch.select(*PAYMENT_COLUMNS)
    days = [r.ds for r in batch.select("ds").distinct().collect()]
    names = {day: DEFAULT if day is None else f"d_{day:%Y%m%d}" for day in sorted(days, key=str)}
    if not names:
        return set()
    for table in (PAYMENTS, REVENUE):
        declared = set(wh.metadata(table)[1].level(0).names)
        new = [Partition(name, "list", (str(day),)) for day, name in names.items() if name not in declared]
        if new:
            wh.declare_partitions(table, 0, new)

    # rows of one id have the same day, so only the partitions of these days can hold them
    stored = wh.read(PAYMENTS, list(names.values())).select("row_id")
    wh.write(batch.dropDuplicates(["row_id"]).join(stored, "row_id", "left_anti"), PAYMENTS, overwrite=False)
    rows = wh.read(PAYMENTS, list(names.values()), with_partitions=True).groupBy("part_l0").agg(F.count("*").alias("n"))
    counted = wh.read(REVENUE, list(names.values()), with_partitions=True).groupBy("part_l0").agg(F.sum("n_rows").alias("n_counted"))
    behind = rows.join(counted, "part_l0", "left").where(~F.col("n").eqNullSafe(F.col("n_counted")))
    stale = [r.part_l0 for r in behind.collect()]
    if stale:
        wh.write(daily_revenue(wh.read(PAYMENTS, stale)), REVENUE, keep_untouched=True)
    return set(stale)


def daily_revenue_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue table after all load batches have arrived in several runs."""
    wh = Warehouse.for_run(spark, "revenue")
    create_revenue_tables(wh)
    rows = typed_log_rows(read_table(spark, folder, "log_rows"))
    for run in range(RUNS):
        refresh_revenue(wh, rows.where(F.pmod("load_batch", F.lit(RUNS)) == run))
    return wh.read(REVENUE)


DAILY_REVENUE_SQL = """
SELECT CAST(ds AS DATE) AS ds, app_id, count(*) AS n_rows, count(DISTINCT user_key) AS n_users,
  CAST(coalesce(sum(amount_cents) FILTER (amount_cents > 0), 0) AS DECIMAL(38,0)) AS gross_cents,
  CAST(coalesce(-sum(amount_cents) FILTER (amount_cents < 0), 0) AS DECIMAL(38,0)) AS refund_cents
FROM (SELECT DISTINCT ON (row_id) * FROM log_rows) GROUP BY ALL
"""
