"""One job per report: ``job(spark, data_dir, ...) -> DataFrame``.

``data_dir`` holds the input tables (``feature_events``, ``app_users``,
``product_events``, ``product_users``, ``feature_catalog``).  Jobs over the
raw export validate it on the way in; those that publish a table also write
the quarantine of refused rows beside it, in ``output_dir`` or in a fresh
run folder under the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.config import TierRules
from uptake.operators import (activity, approx, experience, funnel, history, levels, onboarding, outlook, quality,
                              series, sessions, spelling, tiers)
from uptake.operators.grains import daily_from_grain, weekly_counts
from uptake.plans.tables import Inputs, day_grain, latest_date, output_folder, publish, write_table
from uptake.session import HASHED_SIDES, checkpoint_in_small_tasks, settings
from uptake.sources import raw, schemas, warehouse
from uptake.sources.io import read_table

# Stricter tier rules under consideration.
PROPOSED_RULES = TierRules(occasional_uses=4, regular_uses=12, power_uses=40, regular_weeks=4, power_weeks=8)


def _published_events_report(spark, data_dir, name, build, output_dir=None, with_users=False) -> DataFrame:
    """Quarantine refused rows, build the report from the valid events and publish it.

    ``build`` takes the day grain.  The export is read once: its classified
    day grain (valid day counts plus counted refused rows) is checkpointed
    in the shared checkpoint folder, and both the quarantine and the report
    are written from it.
    """
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, name, output_dir)
    grain = checkpoint_in_small_tasks(raw.classified_day_grain(inputs.classified()))
    publish(raw.rejected_from_grain(grain), out, "rejected_events")
    daily = daily_from_grain(grain)
    result = build(daily, inputs.users()) if with_users else build(daily)
    return publish(result, out, name)


def _tiers_from_days(daily):
    return tiers.usage_standing(tiers.pair_tier_stats_from_days(daily)).select(*tiers.TIER_COLUMNS)


def _segmented_from_days(daily, users):
    return tiers.segment_pairs(tiers.pair_tier_stats_from_days(daily), users)


def _funnel_from_days(daily, users):
    return funnel.funnel_from_pairs(_segmented_from_days(daily, users))


# ---- sources -------------------------------------------------------------

def load_feature_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed valid events of the raw export, written with the quarantine beside them.

    The export is read once: classified rows are written partitioned by
    status (valid rows keep only their typed time, refused rows their raw
    text); the ``status=valid`` partition is the events table and the
    quarantine is copied out of the small ``status=rejected`` one.
    """
    return _write_events(Inputs(spark, data_dir).classified(), output_folder(spark, "feature_events", output_dir))


def import_csv_events(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """``load_feature_events`` for an export in CSV files with a header line.

    A quoted field may hold line breaks, so each file is read by one task:
    export large tables as many files.
    """
    classified = raw.classify_events(read_table(spark, path, schemas.RAW_EVENTS, "csv"))
    return _write_events(classified, output_folder(spark, "feature_events", output_dir))


def _write_events(classified: DataFrame, out: str) -> DataFrame:
    ok = F.col("reason").isNull()
    classified = classified.select(
        "user_id", "feature", "event_type",
        F.when(~ok, F.col("event_time")).alias("raw_event_time"),
        F.col("parsed_time").alias("event_time"), "reason",
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )
    by_status = os.path.join(out, "feature_events_by_status")
    write_table(classified, by_status, partition_by=["status"])
    written = classified.sparkSession.read.schema(classified.schema).parquet(by_status)
    refused = written.where(F.col("status") == "rejected").select(
        "user_id", "feature", "event_type", F.col("raw_event_time").alias("event_time"), "reason"
    )
    publish(refused, out, "rejected_events")
    return written.where(F.col("status") == "valid").select(*schemas.EVENTS.fieldNames())


def rejected_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refused rows of the raw event export with the reason, written as their own table."""
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, "rejected_events", output_dir)
    return publish(raw.rejected_events(inputs.classified()), out, "rejected_events")


def load_app_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One typed row per user of the raw account export, written as a table."""
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, "app_users", output_dir)
    return publish(inputs.users(), out, "users")


def normalize_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse engagement events in the canonical event shape."""
    return Inputs(spark, data_dir).warehouse_events()


def normalize_product_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse accounts in the canonical user shape; never-activated accounts are trial users."""
    return Inputs(spark, data_dir).warehouse_users()


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the raw exports, counted at once in tasks of bounded size."""
    inputs = Inputs(spark, data_dir)
    return checkpoint_in_small_tasks(
        quality.event_quality_report(inputs.classified(), inputs.raw_users(), inputs.catalog()))


def unlisted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values of valid events missing from the catalog."""
    inputs = Inputs(spark, data_dir)
    return quality.unlisted_features(inputs.events(), inputs.catalog())


def repaired_feature_log(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_distance: int = 2) -> DataFrame:
    """The valid events with misspelled features put right, written with the repairs and the quarantine beside them.

    Most events share a few features, so tasks hold the repairs in memory and do not sort events by feature.
    """
    out = output_folder(spark, "repaired_feature_log", output_dir)
    events = load_feature_events(spark, data_dir, out)
    repairs = publish(spelling.feature_repairs(events, Inputs(spark, data_dir).catalog(), max_distance), out, "feature_repairs")
    with settings(spark, HASHED_SIDES):
        return publish(spelling.repaired_events(events, repairs), out, "repaired_events")


# ---- series ----------------------------------------------------------------

def first_use_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_events_report(spark, data_dir, "first_use_summary", series.first_use_summary_from_days,
                                    output_dir)


def weekly_usage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_events_report(spark, data_dir, "weekly_usage",
                                    lambda d: series.weekly_usage_from_weeks(weekly_counts(d)), output_dir)


def weekly_trend(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_events_report(spark, data_dir, "weekly_trend",
                                    lambda d: series.weekly_trend_from_weeks(weekly_counts(d)), output_dir)


def rolling_usage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_events_report(spark, data_dir, "rolling_usage", series.rolling_usage_from_days, output_dir)


def numbered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.numbered_events(Inputs(spark, data_dir).events())


def first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.first_use(Inputs(spark, data_dir).events())


def calendar_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.calendar_week_over_week(Inputs(spark, data_dir).events())


def peak_usage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.peak_usage_days(Inputs(spark, data_dir).events())


def pair_gap_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pair_gap_weeks(Inputs(spark, data_dir).events())


def dense_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.dense_weekly_trend_from_weeks(weekly_counts(day_grain(spark, data_dir)))


def calendar_rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.calendar_rolling_usage(Inputs(spark, data_dir).events())


def usage_momentum_shifts(spark: SparkSession, data_dir: str, fast: int = 7, slow: int = 28) -> DataFrame:
    return series.usage_momentum_shifts(Inputs(spark, data_dir).events(), fast, slow)


# ---- tiers -----------------------------------------------------------------

def adoption_tiers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_events_report(spark, data_dir, "adoption_tiers", _tiers_from_days, output_dir)


def pair_tiers_with_segment(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_events_report(spark, data_dir, "pair_tiers_with_segment", _segmented_from_days,
                                    output_dir, with_users=True)


def top_users_per_feature(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return tiers.top_users_per_feature(Inputs(spark, data_dir).events(), k)


def user_adoption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return tiers.user_adoption_profile(inputs.events(), inputs.users())


def pair_flags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    daily = day_grain(spark, data_dir)
    return tiers.pair_flags_from_days(daily, latest_date(daily, as_of))


def tier_rule_impact(spark: SparkSession, data_dir: str, proposed: TierRules = PROPOSED_RULES) -> DataFrame:
    return tiers.tier_rule_impact(Inputs(spark, data_dir).events(), proposed)


# ---- history ---------------------------------------------------------------

def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.tier_history(Inputs(spark, data_dir).events())


def time_to_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.time_to_tier(Inputs(spark, data_dir).events())


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.tier_transitions(Inputs(spark, data_dir).events())


def tier_demotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.tier_demotions(Inputs(spark, data_dir).events())


def reactivated_pairs(spark: SparkSession, data_dir: str, idle_days: int = 14) -> DataFrame:
    return history.reactivated_pairs(Inputs(spark, data_dir).events(), idle_days)


def adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    # The curve reads the tier history twice (levels and spans); both read the checkpointed day grain.
    return history.adoption_curve_from_days(day_grain(spark, data_dir))


def tier_mix_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.tier_mix_by_week_from_days(day_grain(spark, data_dir))


def time_to_power_user_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.time_to_power_user_curve_from_days(day_grain(spark, data_dir))


def events_with_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience.events_with_tier(Inputs(spark, data_dir).events())


# ---- funnels ---------------------------------------------------------------

def adoption_funnel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_events_report(spark, data_dir, "adoption_funnel", _funnel_from_days, output_dir,
                                    with_users=True)


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funnel.funnel_by_segment(inputs.events(), inputs.users())


def first_use_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.first_use_dropoff(Inputs(spark, data_dir).events())


def conversion_within_days(spark: SparkSession, data_dir: str, days: int = 30, anchor: str = "first_use") -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funnel.conversion_within_days(inputs.events(), inputs.users(), days, anchor)


def conversion_by_segment_within_days(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funnel.conversion_by_segment_within_days(inputs.events(), inputs.users(), days)


def median_days_to_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.median_days_to_tier(Inputs(spark, data_dir).events())


def median_days_to_tier_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funnel.median_days_to_tier_by_segment(inputs.events(), inputs.users())


def co_adoption(spark: SparkSession, data_dir: str, tier: str = "power_user") -> DataFrame:
    return funnel.co_adoption(Inputs(spark, data_dir).events(), tier)


def signup_to_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funnel.signup_to_first_use(inputs.events(), inputs.users())


def early_use_lift(spark: SparkSession, data_dir: str, window_days: int = 14) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funnel.early_use_lift(inputs.events(), inputs.users(), window_days)


def early_use_lift_adjusted(spark: SparkSession, data_dir: str, window_days: int = 14) -> DataFrame:
    return funnel.early_use_lift_adjusted_from_days(day_grain(spark, data_dir), Inputs(spark, data_dir).users(), window_days)


def trial_paid_speed_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.speed_test_from_days(day_grain(spark, data_dir), Inputs(spark, data_dir).users())


def tier_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.tier_outlook_from_days(day_grain(spark, data_dir))


def common_adoption_paths(spark: SparkSession, data_dir: str, min_share_pct: float = 1.0) -> DataFrame:
    return onboarding.common_adoption_paths(Inputs(spark, data_dir).events(), min_share_pct)


# ---- activity --------------------------------------------------------------

def feature_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.feature_daily_usage(Inputs(spark, data_dir).events())


def feature_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.feature_weekly_active_users(Inputs(spark, data_dir).events())


def first_use_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = day_grain(spark, data_dir)
    return activity.first_use_cohort_retention_from_days(daily, latest_date(daily))


def churn_signal(spark: SparkSession, data_dir: str, as_of=None, idle_days: int = 14) -> DataFrame:
    daily = day_grain(spark, data_dir)
    return activity.churn_signal_from_days(daily, latest_date(daily, as_of), idle_days)


def decline_churn(spark: SparkSession, data_dir: str, days: int = 30, as_of=None) -> DataFrame:
    daily = day_grain(spark, data_dir)
    return activity.decline_churn_from_days(daily, days, latest_date(daily, as_of))


def at_risk_weeks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    daily = day_grain(spark, data_dir)
    return activity.at_risk_weeks_from_days(daily, latest_date(daily, as_of))


def calendar_recent_trend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    daily = day_grain(spark, data_dir)
    return activity.calendar_recent_trend_from_days(daily, latest_date(daily, as_of))


def feature_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.feature_stickiness(Inputs(spark, data_dir).events())


def catalog_adoption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funnel.catalog_adoption_summary(inputs.events(), inputs.catalog())


def entry_feature_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return onboarding.entry_feature_share(Inputs(spark, data_dir).events())


def signup_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return onboarding.signup_step_funnel(Inputs(spark, data_dir).product_events())


def next_feature_adopted(spark: SparkSession, data_dir: str) -> DataFrame:
    return onboarding.next_feature_adopted(Inputs(spark, data_dir).events())


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return sessions.user_sessions(Inputs(spark, data_dir).events(), gap_minutes)


def usage_cube(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_events_report(spark, data_dir, "usage_cube", activity.usage_cube_from_days, output_dir, with_users=True)


# ---- estimates -------------------------------------------------------------

def approx_feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_feature_reach(Inputs(spark, data_dir).events())


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_usage_quantiles(Inputs(spark, data_dir).events())


def approx_median_days_to_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_days_to_tier(Inputs(spark, data_dir).events())


def approx_feature_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_feature_overlap(Inputs(spark, data_dir).events())


def catalog_feature_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return approx.catalog_feature_overlap(inputs.events(), inputs.catalog())


# ---- warehouse source ------------------------------------------------------

def _published_warehouse_report(spark, data_dir, name, build, output_dir=None, with_users=False) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, name, output_dir)
    events = inputs.warehouse_events()
    result = build(events, inputs.warehouse_users()) if with_users else build(events)
    return publish(result, out, name)


def hosted_first_use_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_warehouse_report(spark, data_dir, "hosted_first_use_summary", series.first_use_summary, output_dir)


def hosted_weekly_usage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_warehouse_report(spark, data_dir, "hosted_weekly_usage", series.weekly_usage, output_dir)


def hosted_weekly_trend(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_warehouse_report(spark, data_dir, "hosted_weekly_trend", series.weekly_trend, output_dir)


def hosted_rolling_usage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_warehouse_report(spark, data_dir, "hosted_rolling_usage", series.rolling_usage, output_dir)


def hosted_adoption_tiers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_warehouse_report(spark, data_dir, "hosted_adoption_tiers", tiers.adoption_tiers, output_dir)


def hosted_adoption_funnel(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return _published_warehouse_report(spark, data_dir, "hosted_adoption_funnel", funnel.adoption_funnel, output_dir,
                                       with_users=True)


def mapped_event_log(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     product: warehouse.EventMapping = warehouse.PRODUCT_EVENTS_MAPPING,
                     launch: warehouse.EventMapping = warehouse.LAUNCH_EVENTS_MAPPING) -> DataFrame:
    """One adoption log from warehouse event tables with different column names, written as a table."""
    inputs = Inputs(spark, data_dir)
    tables = {"product_events": product, "launch_events": launch}
    first, second = (
        warehouse.mapped_events(spark.read.parquet(inputs.path(name)), mapping).select(F.lit(name).alias("source"), "*")
        for name, mapping in tables.items())
    return publish(first.unionByName(second), output_folder(spark, "mapped_event_log", output_dir), "event_log")


def feature_launch_adoption(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    events = warehouse.mapped_events(read_table(spark, inputs.path("launch_events"), schemas.LAUNCH_EVENTS),
                                     warehouse.LAUNCH_EVENTS_MAPPING)
    catalog = read_table(spark, inputs.path("launch_catalog"), schemas.FEATURE_CATALOG)
    return history.feature_launch_adoption(events, catalog, as_of)


def launch_usage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    events = read_table(spark, inputs.path("launch_events"), schemas.LAUNCH_EVENTS).dropna()
    catalog = read_table(spark, inputs.path("launch_catalog"), schemas.FEATURE_CATALOG)
    return levels.usage_levels(warehouse.mapped_events(events, warehouse.LAUNCH_EVENTS_MAPPING), catalog)
