"""Operators on what users do over time: the next success after a failure, and active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_success(events: DataFrame, within_days: int) -> DataFrame:
    """Each failure with the same user's first later success, if that comes within so many days.

    ``events`` has ``msg_id``, ``user_key``, ``event_ts`` and the flag
    ``success``.  Of successes at the same time the one of the smallest
    ``msg_id`` counts; a success at the very time of the failure does not.

    The next success is either later on the same day or the first one of the
    next day that has any.  So one task sorts the events of one user and day,
    never all events of a user.
    """
    events = events.select("*", F.to_date("event_ts").alias("_day"))
    found = F.struct(F.col("event_ts").alias("ts"), F.col("msg_id").alias("id"))
    success = F.when(F.col("success"), found)
    # backwards in time, so the last success seen is the next one; at one time failures come before successes
    backwards = Window.partitionBy("user_key", "_day").orderBy(F.desc("event_ts"), "success", F.desc("msg_id"))
    same_day = events.withColumn("_next", F.last(success, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    later_days = Window.partitionBy("user_key").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_key", "_day").agg(F.min(success).alias("_first"))
    days = days.select("user_key", "_day", F.last("_first", ignorenulls=True).over(later_days).alias("_later"))
    failures = same_day.where(~F.col("success")).join(days, ["user_key", "_day"])
    match = F.coalesce("_next", "_later")
    in_time = F.col("match.ts") <= F.col("event_ts") + F.expr(f"INTERVAL {within_days} DAYS")
    return failures.withColumn("match", match).select(
        "msg_id",
        "user_key",
        F.col("event_ts").alias("failed_ts"),
        F.when(in_time, F.col("match.id")).alias("recovered_msg_id"),
        F.when(in_time, F.col("match.ts")).alias("recovered_ts"),
    )


def active_users(rows: DataFrame, day: str = "ds", user: str = "user_key", spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Distinct users per day and over the ``spans`` of days that end on it, and each day's new users.

    One row per day that has rows; rows without a day are left out.  A user who
    was active on a day counts from then until the span has passed or the user
    is active again, whichever is first.  So each active day adds one to a
    span's count and later takes it off again, and running sums over the days
    give exact counts without repeating a user for every day of a span.
    """
    days = rows.select(F.col(day).cast("date").alias("day"), F.col(user).alias("user")).where("day is not null").distinct()
    own = Window.partitionBy("user").orderBy("day")
    days = days.select("day", F.lead("day").over(own).alias("again"), F.lag("day").over(own).isNull().cast("bigint").alias("new"))
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def change(at, new, values):
        return F.struct(at.alias("day"), new.alias("new"), *[v.alias(f"n_{span}") for span, v in zip(spans, values, strict=True)])

    changes = [change(F.col("day"), F.col("new"), [one] * len(spans))]
    for span in spans:
        end = F.least(F.date_add("day", span), F.col("again"))
        changes.append(change(end, zero, [-one if s == span else zero for s in spans]))
    sums = [F.sum(c).alias(c) for c in ("new", *(f"n_{span}" for span in spans))]
    daily = days.select(F.explode(F.array(*changes)).alias("c")).select("c.*").groupBy("day").agg(*sums)
    # one row per calendar day is left, so one task can add them up
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(F.col("day").alias(day), *[F.sum(f"n_{s}").over(so_far).alias(f"users_{s}d") for s in spans], F.col("new").alias("new_users"))
    active = rows.select(F.col(day).cast("date").alias(day)).distinct()
    return running.join(F.broadcast(active), day, "left_semi")
