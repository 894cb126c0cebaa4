"""The revenue table over several runs, on rows made up for the test."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wharf.jobs import revenue
from wharf.sources.warehouse import Warehouse


def test_runs_touch_only_days_with_new_rows(spark, monkeypatch):
    def batch(*rows):
        """Rows of day ``row_id // 10`` in April; ids from 90 on have none."""
        dated = [(i, date(2026, 4, i // 10) if i < 90 else None, *r) for i, *r in rows]
        return spark.createDataFrame(dated, "row_id long, ds date, app_id long, user_key long, amount_cents long")

    def table():
        return {(str(r.ds), r.app_id): tuple(map(int, r[2:])) for r in wh.read(revenue.REVENUE).collect()}

    wh = Warehouse.for_run(spark, "revenue")
    revenue.create_revenue_tables(wh)
    first = batch((10, 1, 7, 100), (11, 1, 7, -30), (20, 2, 8, None), (99, 1, 9, 5))
    assert revenue.refresh_revenue(wh, first) == {"d_20260401", "d_20260402", "default"}
    assert table() == {("2026-04-01", 1): (2, 1, 100, 30), ("2026-04-02", 2): (1, 1, 0, 0), ("None", 1): (1, 1, 5, 0)}
    assert revenue.refresh_revenue(wh, first) == set()
    assert revenue.refresh_revenue(wh, first.limit(0)) == set()

    before, second = table(), batch((10, 1, 7, 100), (12, 1, 8, 1), (30, 1, 7, 2))
    compute, fails = revenue.daily_revenue, F.raise_error(F.lit("stopped for the test")).cast("bigint")
    monkeypatch.setattr(revenue, "daily_revenue", lambda rows: compute(rows).withColumn("n_users", fails))
    with pytest.raises(PySparkException, match="stopped for the test"):
        revenue.refresh_revenue(wh, second)
    assert table() == before
    monkeypatch.undo()
    assert revenue.refresh_revenue(wh, second) == {"d_20260401", "d_20260403"}
    assert table() == before | {("2026-04-01", 1): (3, 2, 101, 30), ("2026-04-03", 1): (1, 1, 2, 0)}
