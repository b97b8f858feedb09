"""Activity over time per feature, retention and lapse signals.

Reports that take an ``as_of`` date ignore later events; by default
``as_of`` is the latest event date in the input (never the wall clock), as a
scalar subquery of the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_RULES, UNKNOWN_SEGMENT, TierRules
from uptake.functions.columns import PAIR, pct, week_start
from uptake.operators.grains import daily_counts, days_up_to, latest_day, pair_window, weekly_counts
from uptake.operators.series import weekly_usage_from_weeks
from uptake.operators.tiers import pair_tier_stats_from_days




def feature_daily_usage(events: DataFrame) -> DataFrame:
    """Per feature and day: uses, distinct users and users trying the feature for the first time.

    Day rows are unique per (user, feature, day), so users are counted
    without a distinct aggregate; a pair's first day comes from a window in
    the existing user partitioning.
    """
    daily = daily_counts(events)
    first = F.min("event_date").over(Window.partitionBy(*PAIR))
    flagged = daily.withColumn("is_first", F.col("event_date") == first)
    return flagged.groupBy("feature", "event_date").agg(
        F.sum("daily_uses").alias("uses"),
        F.count(F.lit(1)).alias("users"),
        F.count_if("is_first").alias("new_users"),
    )


def feature_weekly_active_users(events: DataFrame) -> DataFrame:
    """Per feature and week: active, new and returning users and their uses."""
    weekly = weekly_usage_from_weeks(weekly_counts(daily_counts(events)))
    counts = weekly.groupBy("feature", "week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("uses_this_week").alias("uses"),
        F.count_if(F.col("week_number") == 1).alias("new_users"),
    )
    return counts.withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def first_use_cohort_retention(events: DataFrame) -> DataFrame:
    """Per feature and first-use week (cohort): share of the cohort active each week after.

    Active pair-weeks are counted per (feature, cohort, weeks since) with a
    map-side combine; the spine of weeks per cohort is small and is joined to
    those counts.
    """
    return first_use_cohort_retention_from_days(daily_counts(events))


def first_use_cohort_retention_from_days(daily: DataFrame, last_day=None) -> DataFrame:
    weekly = weekly_counts(daily)
    cohort = F.min("week_start").over(Window.partitionBy(*PAIR))
    tagged = weekly.select("feature", "week_start", cohort.alias("cohort_week"))
    since = (F.datediff("week_start", "cohort_week") / 7).cast("long")
    active = tagged.groupBy("feature", "cohort_week", since.alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active_pairs")
    )
    sizes = active.where(F.col("weeks_since") == 0).select(
        "feature", "cohort_week", F.col("active_pairs").alias("cohort_pairs")
    )
    last_week = week_start(latest_day(daily) if last_day is None else F.lit(last_day).cast("date"))
    horizon = (F.datediff(last_week, "cohort_week") / 7).cast("long")
    spine = sizes.select(
        "feature", "cohort_week", "cohort_pairs",
        F.explode(F.sequence(F.lit(0).cast("long"), horizon)).alias("weeks_since"),
    )
    joined = spine.join(active, ["feature", "cohort_week", "weeks_since"], "left")
    return joined.select(
        "feature", "cohort_week", "weeks_since", "cohort_pairs",
        F.coalesce("active_pairs", F.lit(0)).cast("long").alias("active_pairs"),
    ).withColumn("retention_pct", pct("active_pairs", "cohort_pairs"))


def churn_signal(events: DataFrame, as_of=None, idle_days: int = 14, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Regular and power-user pairs with no use in the last ``idle_days`` days before ``as_of``."""
    return churn_signal_from_days(daily_counts(events), as_of, idle_days, rules)


def churn_signal_from_days(daily: DataFrame, as_of=None, idle_days: int = 14,
                           rules: TierRules = DEFAULT_RULES) -> DataFrame:
    days, bound = days_up_to(daily, as_of)
    pairs = pair_tier_stats_from_days(days, rules)
    idle = F.datediff(bound, "last_use_date")
    return pairs.where((F.col("tier_rank") >= 3) & (idle >= idle_days)).select(
        "user_id", "feature", "adoption_tier", "last_use_date", idle.cast("long").alias("days_idle")
    )


def decline_churn(events: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Per feature: lapse rates after weeks that follow two decreasing weeks, versus other weeks.

    A week churned when the pair has no event in the ``days`` days after the
    week ends, that is when its next active day (the first day of the next
    active week) is later than that or absent.  Weeks whose follow-up period
    is not over by ``as_of`` are left out.
    """
    return decline_churn_from_days(daily_counts(events), days, as_of)


def decline_churn_from_days(daily: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    days_rows, bound = days_up_to(daily, as_of)
    weekly = weekly_counts(days_rows)
    return _decline_counts(weekly, days, bound)


def _decline_counts(weekly: DataFrame, days: int, bound) -> DataFrame:
    w = pair_window("week_start")
    uses, prev = F.col("uses_this_week"), F.col("prev_uses")
    trend = (
        F.when(prev.isNull(), F.lit("new"))
        .when(uses > prev, F.lit("increasing"))
        .when(uses < prev, F.lit("decreasing"))
        .otherwise(F.lit("flat"))
    )
    base = weekly.select(
        *PAIR, "week_start", "uses_this_week",
        F.lag("uses_this_week").over(w).alias("prev_uses"),
        F.lead("first_date").over(w).alias("next_day"),
    ).withColumn("usage_trend", trend)
    rows = base.select(*PAIR, "week_start", "usage_trend", "next_day",
                       F.lag("usage_trend").over(w).alias("prev_trend"))
    horizon = F.date_add("week_start", 6 + days)
    kept = rows.where(horizon <= bound)
    flagged = (F.col("usage_trend") == "decreasing") & F.coalesce(F.col("prev_trend") == "decreasing", F.lit(False))
    churned = F.col("next_day").isNull() | (F.col("next_day") > horizon)
    counts = kept.groupBy("feature").agg(
        F.count_if(flagged).alias("flagged_weeks"),
        F.count_if(flagged & churned).alias("flagged_churned"),
        F.count_if(~flagged).alias("other_weeks"),
        F.count_if(~flagged & churned).alias("other_churned"),
    )
    return counts.select(
        "feature", "flagged_weeks", "flagged_churned", pct("flagged_churned", "flagged_weeks").alias("flagged_churn_pct"),
        "other_weeks", "other_churned", pct("other_churned", "other_weeks").alias("other_churn_pct"),
    )


def at_risk_weeks(events: DataFrame, as_of=None) -> DataFrame:
    """Active weeks followed by an inactive calendar week that has ended by ``as_of``."""
    return at_risk_weeks_from_days(daily_counts(events), as_of)


def at_risk_weeks_from_days(daily: DataFrame, as_of=None) -> DataFrame:
    days, bound = days_up_to(daily, as_of)
    weekly = weekly_counts(days)
    w = pair_window("week_start")
    rows = weekly.select(*PAIR, "week_start", "uses_this_week", F.lead("week_start").over(w).alias("next_active_week"))
    skipped = F.col("next_active_week").isNull() | (F.col("next_active_week") != F.date_add("week_start", 7))
    return rows.where(skipped & (F.date_add("week_start", 13) <= bound)).select(
        "user_id", "feature", "week_start", "uses_this_week", "next_active_week"
    )


def calendar_recent_trend(events: DataFrame, as_of=None) -> DataFrame:
    """This calendar week (Monday to ``as_of``) against the seven days before, per pair."""
    return calendar_recent_trend_from_days(daily_counts(events), as_of)


def calendar_recent_trend_from_days(all_days: DataFrame, as_of=None) -> DataFrame:
    daily, bound = days_up_to(all_days, as_of)
    monday = week_start(bound)
    this_week = F.col("event_date") >= monday
    last_week = (F.col("event_date") >= F.date_sub(monday, 7)) & (F.col("event_date") < monday)
    per_pair = daily.groupBy(*PAIR).agg(
        F.sum(F.when(this_week, F.col("daily_uses")).otherwise(F.lit(0))).alias("this_week_uses"),
        F.sum(F.when(last_week, F.col("daily_uses")).otherwise(F.lit(0))).alias("last_week_uses"),
        F.min("event_date").alias("first_date"),
    )
    this, last = F.col("this_week_uses"), F.col("last_week_uses")
    trend = (
        F.when(F.col("first_date") >= monday, F.lit("new"))
        .when(this > last, F.lit("increasing"))
        .when(this < last, F.lit("decreasing"))
        .otherwise(F.lit("flat"))
    )
    return per_pair.where((this + last) > 0).select(
        "user_id", "feature", this.cast("long").alias("this_week_uses"), last.cast("long").alias("last_week_uses"),
        (this - last).cast("long").alias("wow_delta"), trend.alias("usage_trend"),
    )




def feature_stickiness(events: DataFrame) -> DataFrame:
    """Per feature and week: how many of the week's users come back day after day.

    ``avg_daily_users`` is the mean over the week's seven days of the
    distinct users that day (days without use count as zero);
    ``stickiness_pct`` is that mean as a share of the week's distinct users
    (the DAU/WAU ratio).  Day rows are unique per user and day, so both
    counts come from the day grain without a distinct aggregate.
    """
    weekly = weekly_counts(daily_counts(events))
    per_week = weekly.groupBy("feature", "week_start").agg(
        F.count(F.lit(1)).alias("weekly_users"),
        F.sum("active_days").alias("user_days"),
    )
    avg_daily = F.round(F.col("user_days") / 7.0, 2)
    return per_week.select(
        "feature", "week_start", "weekly_users",
        avg_daily.alias("avg_daily_users"),
        F.round(F.lit(100.0) * F.col("user_days") / (F.col("weekly_users") * 7), 1).alias("stickiness_pct"),
    )


def usage_cube_from_days(daily: DataFrame, users: DataFrame) -> DataFrame:
    """Uses and distinct users per month, feature and user segment, with all subtotals.

    Null in a column means all its values together.  Totals over months and
    features are first taken within each user, who then is one row in every
    total and can be counted without a distinct count.
    """
    months = daily.select("user_id", F.trunc("event_date", "month").alias("month"), "feature", "daily_uses")
    rows = months.groupingSets([["user_id", "month", "feature"], ["user_id", "month"], ["user_id", "feature"], ["user_id"]],
                               "user_id", "month", "feature").agg(F.sum("daily_uses").alias("uses"))
    segments = users.select("user_id", "user_type")
    typed = rows.join(segments, "user_id", "left").withColumn("user_type", F.coalesce("user_type", F.lit(UNKNOWN_SEGMENT)))
    return typed.groupingSets([["month", "feature", "user_type"], ["month", "feature"]], "month", "feature", "user_type").agg(
        F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("users"))
