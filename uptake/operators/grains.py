"""The shared grains every analysis is built from.

Events are first counted per (user, feature, day).  That aggregate combines
map-side before its shuffle, so a single heavy account cannot overload a
task, and its output is bounded by the number of active days rather than
the number of events.  The day rows are then hash-partitioned by
``user_id``: every later window or aggregate keyed by the pair (or by the
user) finds its distribution already satisfied and adds no exchange, and the
join with the users table on ``user_id`` is co-partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import PAIR, days_between, event_date, week_start


def active_days(events: DataFrame) -> DataFrame:
    """``user_id, feature, event_date, daily_uses`` for every active day."""
    return events.groupBy("user_id", "feature", event_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("daily_uses"))


def daily_counts(events: DataFrame) -> DataFrame:
    """``active_days``, partitioned by user."""
    return active_days(events).repartition("user_id")


def active_days_from_grain(grain: DataFrame) -> DataFrame:
    """Day rows (as ``active_days``) from the valid part of ``classified_day_grain``."""
    valid = grain.where(F.col("reason").isNull() & F.col("user_id").isNotNull() & F.col("feature").isNotNull())
    return valid.select("user_id", "feature", "event_date", F.col("n").alias("daily_uses"))


def daily_from_grain(grain: DataFrame) -> DataFrame:
    """``active_days_from_grain``, partitioned by user."""
    return active_days_from_grain(grain).repartition("user_id")


def weekly_counts(daily: DataFrame) -> DataFrame:
    """Active weeks from day rows: ``user_id, feature, week_start, uses_this_week, active_days,
    first_date, last_date`` (first and last active date inside the week)."""
    return daily.groupBy("user_id", "feature", week_start("event_date").alias("week_start")).agg(
        F.sum("daily_uses").alias("uses_this_week"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def pair_stats_from_weeks(weekly: DataFrame) -> DataFrame:
    """Lifetime statistics per pair from week rows (no distinct count needed: days roll up to weeks)."""
    return weekly.groupBy(*PAIR).agg(
        F.sum("uses_this_week").alias("total_uses"),
        F.sum("active_days").alias("active_days"),
        F.count(F.lit(1)).alias("active_weeks"),
        F.min("first_date").alias("first_use_date"),
        F.max("last_date").alias("last_use_date"),
    ).withColumn("engagement_span_days", days_between("last_use_date", "first_use_date"))


def pair_stats(events: DataFrame) -> DataFrame:
    """``user_id, feature, total_uses, active_days, active_weeks, first_use_date, last_use_date,
    engagement_span_days`` for every pair with an event."""
    return pair_stats_from_weeks(weekly_counts(daily_counts(events)))


def days_up_to(daily: DataFrame, as_of=None) -> tuple[DataFrame, Column]:
    """Day rows dated on or before ``as_of`` and the bound used.

    ``as_of`` defaults to the latest day in ``daily``, as a scalar subquery
    over the same day rows, so that the subquery and the main plan share
    one shuffle of the events instead of reading them twice.  Filtering day
    rows by date is the same as filtering events by date, since the date is
    a key of the day grain.
    """
    bound = latest_day(daily) if as_of is None else (as_of if isinstance(as_of, Column)
                                                      else F.lit(as_of).cast("date"))
    return daily.where(F.col("event_date") <= bound), bound


def latest_day(daily: DataFrame) -> Column:
    """Latest active day of the day rows, as a scalar subquery."""
    return daily.select(F.max("event_date")).scalar()


def pair_window(order_col: str) -> Window:
    """Window over one pair's rows ordered by ``order_col``."""
    return Window.partitionBy(*PAIR).orderBy(order_col)


def upto_current(window: Window) -> Window:
    """Running frame: from the first row of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
