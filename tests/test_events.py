"""Successes after failures and active users: against plain Python over random events."""

from __future__ import annotations

import datetime as dt
import random

from wharf.operators.events import active_users, next_success

T0 = dt.datetime(2026, 3, 1)


def test_next_success(spark):
    draw = random.Random(7)
    # few distinct times, so that many events share one
    rows = [(i, draw.choice([1, 1, 2, 3]), T0 + dt.timedelta(hours=6 * draw.randrange(120)), draw.random() < 0.2) for i in range(400)]
    found = {r.msg_id: (r.recovered_msg_id, r.recovered_ts) for r in next_success(
        spark.createDataFrame(rows, "msg_id bigint, user_key bigint, event_ts timestamp_ntz, success boolean"), 7
    ).collect()}
    want = {}
    for key, user, failed, success in rows:
        if not success:
            later = [(ts, i) for i, u, ts, ok in rows if ok and u == user and failed < ts <= failed + dt.timedelta(days=7)]
            want[key] = min(later)[::-1] if later else (None, None)
    assert found == want and (None, None) in want.values()


def test_active_users(spark):
    draw = random.Random(8)
    rows = [(T0.date() + dt.timedelta(days=draw.choice([0, 1, 5, 8, 30, 31, 58, 90])), draw.randrange(40)) for _ in range(150)]
    found = active_users(spark.createDataFrame([*rows, (None, 99)], "ds date, user_key bigint")).collect()
    want = set()
    for day in {day for day, _ in rows}:
        spans = [len({u for d, u in rows if 0 <= (day - d).days < span}) for span in (1, 7, 28)]
        want.add((day, *spans, sum(min(d for d, v in rows if v == u) == day for u in {u for _, u in rows})))
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert active_users(spark.createDataFrame([(None, 1)], "ds date, user_key bigint")).count() == 0
