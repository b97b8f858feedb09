"""The streaming jobs.  Each ``run_*`` function starts its query with an
available-now trigger (process what is there, then stop), so it can run on a
schedule or continuously; the result readers give the sink's current state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.config import LEVELS
from uptake.functions.columns import PAIR, event_date, tier_name, tier_rank, week_start
from uptake.operators import sessions
from uptake.operators.grains import active_days, pair_stats_from_weeks, weekly_counts
from uptake.operators.history import tier_history_from_days, time_to_tier_from_history
from uptake.plans import buckets
from uptake.session import shared_dir
from uptake.sources import raw, schemas
from uptake.streaming.feeds import raw_event_stream, read_appended, read_latest, run_to_end, write_batch


def _start(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append"):
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )


# ---- validation --------------------------------------------------------------

def run_event_validation(spark: SparkSession, source: str, out: str) -> None:
    """Validate the feed: typed valid rows to ``out/valid``, refused rows with reason to ``out/quarantine``."""
    stream = raw.classify_events(raw_event_stream(spark, source))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(raw.valid_events(batch), os.path.join(out, "valid"), batch_id)
        write_batch(raw.rejected_events(batch), os.path.join(out, "quarantine"), batch_id)
        batch.unpersist()

    run_to_end(_start(stream, os.path.join(out, "_checkpoint"), handle))


def validated_events(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, os.path.join(out, "valid"), schemas.EVENTS).select(*schemas.EVENTS.fieldNames())


def quarantined_events(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, os.path.join(out, "quarantine"), schemas.REJECTED).select(
        *schemas.REJECTED.fieldNames()
    )


# ---- weekly counts -------------------------------------------------------------

WEEKLY = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("feature", T.StringType()),
    T.StructField("week_start", T.DateType()), T.StructField("uses_this_week", T.LongType()),
])


def run_weekly_usage(spark: SparkSession, source: str, out: str) -> None:
    """Keep weekly counts per pair current; the streaming aggregate holds one counter per pair and week."""
    valid = raw.valid_events(raw.classify_events(raw_event_stream(spark, source)))
    counts = valid.groupBy(*PAIR, week_start(event_date("event_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("uses_this_week")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out, "weekly"), batch_id)

    run_to_end(_start(counts, os.path.join(out, "_checkpoint"), handle, "update"))


def weekly_usage_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, os.path.join(out, "weekly"), [*PAIR, "week_start"], WEEKLY)


# ---- tables of pairs ---------------------------------------------------------------

def _run_over_days(spark: SparkSession, source: str, out: str, table: str,
                   derive: Callable[[DataFrame], DataFrame]) -> None:
    """Keep ``table`` equal to ``derive(day counts of all events so far)``.

    Each micro-batch is counted per pair and day, added to the stored day
    counts, and replaces those buckets of the table that its pairs fall into.
    A batch that is repeated after a stop counts once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored_days = os.path.join(out, "days")
        days = buckets.merge_days(active_days(batch).checkpoint(), stored_days, batch_id)
        buckets.replace_buckets(derive(days.repartition("user_id")), os.path.join(out, table), batch_id,
                                buckets.written_buckets(spark, stored_days, batch_id))

    shared_dir(spark)
    valid = raw.valid_events(raw.classify_events(raw_event_stream(spark, source)))
    run_to_end(_start(valid, os.path.join(out, "_checkpoint"), handle))


PAIR_TIERS = "user_id string, feature string, total_uses long, active_weeks long, adoption_tier string"


def _tiers(days: DataFrame) -> DataFrame:
    tier = tier_name(tier_rank("total_uses", "active_weeks")).alias("adoption_tier")
    return pair_stats_from_weeks(weekly_counts(days)).select(*PAIR, "total_uses", "active_weeks", tier)


def run_pair_tiers(spark: SparkSession, source: str, out: str) -> None:
    """Keep every pair's current tier."""
    _run_over_days(spark, source, out, "pair_tiers", _tiers)


def pair_tiers_table(spark: SparkSession, out: str) -> DataFrame:
    return buckets.read_table(spark, os.path.join(out, "pair_tiers"), PAIR_TIERS)


MILESTONES = "user_id string, feature string, level string, reached_date date"


def _milestones(days: DataFrame) -> DataFrame:
    ttt = time_to_tier_from_history(tier_history_from_days(days))
    levels = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(f"{lv}_date").alias("reached_date"))
                       for lv in LEVELS])
    return ttt.select(*PAIR, F.inline(levels)).where(F.col("reached_date").isNotNull())


def run_tier_milestones(spark: SparkSession, source: str, out: str) -> None:
    """Keep the date each pair first reached each level; late rows can move or withdraw a date."""
    _run_over_days(spark, source, out, "milestones", _milestones)


def tier_milestones_table(spark: SparkSession, out: str) -> DataFrame:
    return buckets.read_table(spark, os.path.join(out, "milestones"), MILESTONES)


# ---- sessions -----------------------------------------------------------------------

SESSIONS = ("user_id string, session_start timestamp_ntz, session_end timestamp_ntz, uses long, "
            "features array<string>")
USER = ("user_id",)


def run_user_sessions(spark: SparkSession, source: str, out: str, gap_minutes: int = 30) -> None:
    """Keep every user's sessions; late rows lengthen, join or add sessions however old they are.

    Each micro-batch is cut into stretches, which are joined with the stored
    sessions of the users' buckets; those buckets are then replaced.  A batch
    that is repeated after a stop counts once.  Keep ``gap_minutes`` the same
    for all runs over one ``out``.
    """
    table = os.path.join(out, "sessions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in buckets.versions(spark, table):
            return
        shared_dir(spark)
        new = sessions.stretches(batch, gap_minutes).checkpoint()
        touched = buckets.buckets_of(new, USER)
        old = buckets.read_before(spark, table, batch_id, touched, SESSIONS)
        merged = sessions.joined_stretches(old.unionByName(new), gap_minutes)
        buckets.replace_buckets(merged, table, batch_id, touched, USER)

    valid = raw.valid_events(raw.classify_events(raw_event_stream(spark, source)))
    run_to_end(_start(valid, os.path.join(out, "_checkpoint"), handle))


def user_sessions_table(spark: SparkSession, out: str) -> DataFrame:
    return sessions.counted_features(buckets.read_table(spark, os.path.join(out, "sessions"), SESSIONS))


# ---- daily feature users ------------------------------------------------------------

FEATURE_DAY_USES = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("uses", T.LongType()),
])
FEATURE_DAY_USERS = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("users", T.LongType()),
])


def run_feature_daily_users(spark: SparkSession, source: str, out: str) -> None:
    """Live daily uses and exact distinct users per feature.

    Uses are a streaming count per (feature, day).  Users are exact: a
    streaming de-duplication keeps each (feature, day, user) once and a
    count per (feature, day) follows it; both state stores grow with the
    distinct keys, not with the events.
    """
    valid = raw.valid_events(raw.classify_events(raw_event_stream(spark, source)))
    dated = valid.select("feature", "user_id", event_date("event_time").alias("event_date"))
    uses = dated.groupBy("feature", "event_date").agg(F.count(F.lit(1)).alias("uses"))
    users = dated.dropDuplicates(["feature", "event_date", "user_id"]).groupBy("feature", "event_date").agg(
        F.count(F.lit(1)).alias("users")
    )
    q1 = _start(uses, os.path.join(out, "_checkpoint_uses"),
                lambda b, i: write_batch(b, os.path.join(out, "uses"), i), "update")
    q2 = _start(users, os.path.join(out, "_checkpoint_users"),
                lambda b, i: write_batch(b, os.path.join(out, "users"), i), "update")
    try:
        run_to_end(q1)
        run_to_end(q2)
    finally:
        # If one fails, the other must not run on alone.
        q1.stop()
        q2.stop()


def feature_daily_users_table(spark: SparkSession, out: str) -> DataFrame:
    uses = read_latest(spark, os.path.join(out, "uses"), ["feature", "event_date"], FEATURE_DAY_USES)
    users = read_latest(spark, os.path.join(out, "users"), ["feature", "event_date"], FEATURE_DAY_USERS)
    return uses.join(users, ["feature", "event_date"], "left").select(
        "feature", "event_date", "uses", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )
