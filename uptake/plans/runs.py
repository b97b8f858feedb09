"""Jobs that maintain tables or run streams, as functions of ``(spark, data_dir)``.

Without an explicit ``output_dir`` each run writes below a fresh folder in
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.plans import change_log, lifecycle, reach, snapshots, weekly_partitions
from uptake.plans.tables import Inputs, output_folder
from uptake.streaming import jobs as streams


def lifecycle_batch_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every adoption table for the raw exports; one row per table with its row count."""
    return lifecycle.lifecycle_batch_run(spark, data_dir, output_dir)


def adoption_snapshot_as_of(spark: SparkSession, data_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Tier snapshot as of a date (default: the latest event date), kept as a dated partition."""
    return snapshots.adoption_snapshot_as_of(spark, data_dir, as_of, output_dir)


def weekly_counts_by_week(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Week-partitioned weekly counts, rewriting only the weeks touched by new event files."""
    out = output_folder(spark, "weekly_counts", output_dir)
    return weekly_partitions.ingest_new_files(spark, Inputs(spark, data_dir).path("feature_events"), out)


def tier_change_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The tier change log, merged into its table."""
    return change_log.tier_change_log_table(spark, data_dir, output_dir)


def streaming_event_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the event feed as a stream; returns the valid sink."""
    out = output_folder(spark, "stream_validation", output_dir)
    streams.run_event_validation(spark, Inputs(spark, data_dir).path("feature_events"), out)
    return streams.validated_events(spark, out)


def streaming_weekly_usage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Weekly counts per pair kept current from the event stream."""
    out = output_folder(spark, "stream_weekly", output_dir)
    streams.run_weekly_usage(spark, Inputs(spark, data_dir).path("feature_events"), out)
    return streams.weekly_usage_table(spark, out)


def streaming_pair_tiers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current tier per pair kept current from the event stream."""
    out = output_folder(spark, "stream_pair_tiers", output_dir)
    streams.run_pair_tiers(spark, Inputs(spark, data_dir).path("feature_events"), out)
    return streams.pair_tiers_table(spark, out)


def streaming_tier_milestones(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dates on which pairs first reached each level, corrected as late rows arrive."""
    out = output_folder(spark, "stream_milestones", output_dir)
    streams.run_tier_milestones(spark, Inputs(spark, data_dir).path("feature_events"), out)
    return streams.tier_milestones_table(spark, out)


def streaming_feature_daily_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily uses and exact distinct users per feature from the event stream."""
    out = output_folder(spark, "stream_daily_users", output_dir)
    streams.run_feature_daily_users(spark, Inputs(spark, data_dir).path("feature_events"), out)
    return streams.feature_daily_users_table(spark, out)


def streaming_user_sessions(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            gap_minutes: int = 30) -> DataFrame:
    """Sessions per user kept current from the event stream."""
    out = output_folder(spark, "stream_sessions", output_dir)
    streams.run_user_sessions(spark, Inputs(spark, data_dir).path("feature_events"), out, gap_minutes)
    return streams.user_sessions_table(spark, out)


def reach_for_date_range(spark: SparkSession, data_dir: str, ranges=None, output_dir: str | None = None) -> DataFrame:
    """Uses and distinct users per feature in any ranges of dates, from a summary that takes in new event files."""
    out = output_folder(spark, "reach", output_dir)
    reach.update_summary(spark, Inputs(spark, data_dir).path("feature_events"), out)
    return reach.reach(reach.read_summary(spark, out), ranges)
