"""Jobs against their reference SQL (DuckDB over the raw tables).

Each job runs through the real operators (create, write, change, read back)
while the reference computes from the raw Parquet files.  Runs on the
smallest sample and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from wharf.jobs import  loads, publishing, reports, streams, tables

RAW_TABLES = [
    "bus_messages", "log_rows", "raw_lines", "pb_records", "write_requests",
    "table_defs", "partition_defs", "subscriptions",
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_table_size_adds_up(spark, data_root):
    rows = tables.table_size(spark, f"{data_root}/sf0.001").collect()
    total = [r for r in rows if r.part_l0 is None][0]
    leaves = [r for r in rows if r.part_l0 is not None]
    assert len(leaves) == 16
    assert total.size_bytes == sum(r.size_bytes for r in leaves)
    assert total.n_rows == sum(r.n_rows for r in leaves)
    assert all((r.size_bytes > 0) == (r.n_rows > 0) for r in leaves)


def test_published_batches_are_full_and_numbered(spark, folder):
    rows = publishing.publish_batches(spark, folder)
    records = Counter((r.tid, r.value) for r in rows.collect())
    assert records == Counter(_duck(folder).execute(publishing.PUBLISHED_RECORDS_SQL).fetchall())
    sizes = sorted((r["batch"], r["count"]) for r in rows.groupBy("batch").count().collect())
    assert [batch for batch, _ in sizes] == list(range(len(sizes)))
    assert len(sizes) <= 1 + sum(records.values()) / 2000 and all(size <= 10_000 for _, size in sizes)


def test_latest_device_readings(spark, folder):
    """Against a decoder that reads the payloads byte by byte."""

    def number(data: bytes, at: int) -> tuple[int, int]:
        value = 0
        for i in range(9):
            value |= (data[at + i] & 127) << 7 * i
            if data[at + i] < 128:
                return value, at + i + 1
        raise ValueError

    def reading(data: bytes | None) -> tuple | None:
        try:
            fields, at = [], 0
            for tag in (8, 16, 24):
                assert data[at] == tag
                value, at = number(data, at + 1)
                fields.append(value)
            assert data[at] == 37 and len(data) >= at + 5
            fields.append(int.from_bytes(data[at + 1 : at + 5], "little", signed=True))
            if at + 5 < len(data):
                assert data[at + 5] == 42
                length, at = number(data, at + 6)
                assert len(data) == at + length
            return tuple(fields)
        except (AssertionError, IndexError, TypeError, ValueError):
            return None

    values = _duck(folder).execute(
        "SELECT value FROM (SELECT DISTINCT ON (record_id) * FROM pb_records) UNION ALL SELECT value FROM ("
        "SELECT value, row_number() OVER (PARTITION BY msg_id ORDER BY recv_ts) AS rn FROM bus_messages "
        "WHERE topic = 'device_beacon') WHERE rn = 1"
    )
    found: dict = {}
    for (value,) in values.fetchall():
        if (r := reading(value)) is not None:
            found.setdefault(r[0], []).append(r[1:])
    want = {(device, *max(seen), len(seen)) for device, seen in found.items()}
    assert {tuple(r) for r in reports.device_latest_state(spark, folder).collect()} == want
