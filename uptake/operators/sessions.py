"""Sittings: runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import event_date


def _joined(rows: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Rows of the same keys joined where none of them is more than ``gap_minutes`` from those before it."""
    w = Window.partitionBy(*keys).orderBy("session_start")
    # Stretches can overlap, so the latest end so far counts, not that of the row before.
    before = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.make_dt_interval(mins=F.lit(gap_minutes))
    begins = F.when(before.isNull() | (F.col("session_start") > before + pause), 1).otherwise(0)
    numbered = rows.withColumn("begins", begins).withColumn(
        "session", F.sum("begins").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "session")


def stretches(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id, session_start, session_end, uses, features``: sessions within each day.

    An account with a large share of all events is spread over its days.
    """
    days = events.select("user_id", "feature", event_date("event_time").alias("day"),
                         F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"))
    return _joined(days, ["user_id", "day"], gap_minutes).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.count(F.lit(1)).alias("uses"), F.collect_set("feature").alias("features")).drop("day", "session")


def joined_stretches(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The sessions that stretches or earlier sessions of each user make up together, with the same columns."""
    return _joined(rows, ["user_id"], gap_minutes).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("uses").alias("uses"),
        F.array_distinct(F.flatten(F.collect_list("features"))).alias("features")).drop("session")


def counted_features(sessions: DataFrame) -> DataFrame:
    """Sessions with the number of their features instead of the names."""
    return sessions.select("user_id", "session_start", "session_end", "uses",
                           F.size("features").cast("long").alias("features_used"))


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per user and session: start, end, uses and distinct features.

    A session ends where the next event comes more than ``gap_minutes`` later.
    Events are first joined into stretches within each day; the window over a
    whole user then holds stretches only, each of them at least a pause or a
    midnight apart.
    """
    return counted_features(joined_stretches(stretches(events, gap_minutes), gap_minutes))
