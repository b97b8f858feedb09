"""Adoption tiers per pair, their standing within the feature and per-user roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_RULES, UNKNOWN_SEGMENT, TierRules
from uptake.functions.columns import PAIR, event_date, ratio_pct, tier_name, tier_rank
from uptake.operators.grains import daily_counts, days_up_to, pair_stats, pair_window, weekly_counts

# Output columns of the tier classification, in order.
TIER_COLUMNS = (
    "user_id", "feature", "total_uses", "active_days", "active_weeks", "first_use_date",
    "last_use_date", "engagement_span_days", "adoption_tier", "this_week_uses", "prev_week_uses",
    "wow_delta", "usage_trend", "usage_rank_in_feature", "usage_percentile",
)


def up_to(events: DataFrame, as_of) -> DataFrame:
    """Events dated on or before ``as_of`` (a date, a date string or a Column)."""
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return events.where(event_date("event_time") <= bound)


def latest_event_date(events: DataFrame) -> Column:
    """Latest event date, as a scalar subquery usable in any expression of another plan."""
    return events.select(F.max(event_date("event_time"))).scalar()


def pair_tier_stats(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Lifetime statistics, tier and recent trend per pair, before the per-feature standing.

    Week rows carry the previous active week's uses through a ``lag``; the
    pair aggregate then keeps the values of the latest week with ``max_by``.
    The week rows are already partitioned by user, so the window and the
    aggregate share one distribution and add no exchange.
    """
    return pair_tier_stats_from_days(daily_counts(events), rules)


def pair_tier_stats_from_days(daily: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    weekly = weekly_counts(daily)
    w = pair_window("week_start")
    weekly = weekly.withColumn("prev_uses", F.lag("uses_this_week").over(w))
    pairs = weekly.groupBy(*PAIR).agg(
        F.sum("uses_this_week").alias("total_uses"),
        F.sum("active_days").alias("active_days"),
        F.count(F.lit(1)).alias("active_weeks"),
        F.min("first_date").alias("first_use_date"),
        F.max("last_date").alias("last_use_date"),
        F.max_by(F.struct(F.col("uses_this_week").alias("this"), F.col("prev_uses").alias("prev")),
                 "week_start").alias("latest"),
    )
    this = F.col("latest.this")
    prev = F.col("latest.prev")
    prev0 = F.coalesce(prev, F.lit(0)).cast("long")
    trend = (
        F.when(prev.isNull(), F.lit("new_this_week"))
        .when(this > prev, F.lit("increasing"))
        .when(this < prev, F.lit("decreasing"))
        .otherwise(F.lit("flat"))
    )
    rank = tier_rank("total_uses", "active_weeks", rules)
    return pairs.select(
        "user_id", "feature", "total_uses", "active_days", "active_weeks", "first_use_date",
        "last_use_date", F.datediff("last_use_date", "first_use_date").cast("long").alias("engagement_span_days"),
        rank.alias("tier_rank"), tier_name(rank).alias("adoption_tier"),
        this.cast("long").alias("this_week_uses"), prev0.alias("prev_week_uses"),
        (this - prev0).cast("long").alias("wow_delta"), trend.alias("usage_trend"),
    )


def usage_standing(pairs: DataFrame, value: str = "total_uses") -> DataFrame:
    """Dense rank (largest first) and percent rank of ``value`` among the pairs of each feature.

    Ranking pairs with a window partitioned by feature would put all users
    of a feature in one task.  Instead the pairs are counted per
    (feature, value): that histogram has at most sqrt(2 * events) rows per
    feature, since its distinct values must add up to at most the events.
    Ranks are computed on the histogram and joined back; at run time
    adaptive execution broadcasts the histogram when it is small and falls
    back to a skew-aware sort-merge join otherwise.
    """
    hist = pairs.groupBy("feature", value).agg(F.count(F.lit(1)).alias("at_value"))
    by_feature = Window.partitionBy("feature")
    ascending = by_feature.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        "feature", value,
        F.row_number().over(by_feature.orderBy(F.desc(value))).cast("long").alias("usage_rank_in_feature"),
        F.coalesce(F.sum("at_value").over(ascending), F.lit(0)).alias("smaller"),
        F.sum("at_value").over(by_feature).alias("n"),
    )
    hist = hist.select(
        "feature", value, "usage_rank_in_feature",
        F.when(F.col("n") == 1, F.lit(0.0))
        .otherwise(ratio_pct("smaller", F.col("n") - 1, 1)).alias("usage_percentile"),
    )
    return pairs.join(hist, ["feature", value], "inner")


def adoption_tiers(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """One row per pair: lifetime statistics, adoption tier, recent trend and standing in the feature."""
    return usage_standing(pair_tier_stats(events, rules)).select(*TIER_COLUMNS)


def adoption_tiers_as_of(events: DataFrame, as_of=None, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """``adoption_tiers`` on the events dated up to ``as_of`` (default: the latest event date)."""
    return adoption_tiers_as_of_from_days(daily_counts(events), as_of, rules)


def adoption_tiers_as_of_from_days(daily: DataFrame, as_of=None, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    days, _ = days_up_to(daily, as_of)
    return usage_standing(pair_tier_stats_from_days(days, rules)).select(*TIER_COLUMNS)


def pair_tiers_with_segment(events: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per pair: uses, active weeks, first use, tier and the user's segment ('unknown' if none).

    The pair rows and the de-duplicated users are both distributed by
    ``user_id``, so the left join needs no further exchange of the pairs.
    """
    return segment_pairs(pair_tier_stats(events, rules), users)


def segment_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the user's segment to pair tier rows."""
    segments = users.select("user_id", F.col("user_type").alias("segment"))
    return pairs.join(segments, "user_id", "left").select(
        "user_id", "feature", "total_uses", "active_weeks", "first_use_date", "adoption_tier",
        "tier_rank", F.coalesce("segment", F.lit(UNKNOWN_SEGMENT)).alias("user_type"),
    )


def top_users_per_feature(events: DataFrame, k: int = 10, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Pairs whose dense usage rank in the feature is at most ``k``; ties are all kept."""
    tiers = adoption_tiers(events, rules)
    return tiers.where(F.col("usage_rank_in_feature") <= k).select(
        "feature", "user_id", "total_uses", "adoption_tier", "usage_rank_in_feature"
    )


def user_adoption_profile(events: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per user: features used, how many at each current tier, total uses and segment."""
    pairs = pair_tiers_with_segment(events, users, rules)

    def at(rank: int) -> Column:
        return F.count_if(F.col("tier_rank") == rank).alias(
            ("first_use", "occasional", "regular", "power_user")[rank - 1] + "_features"
        )

    return pairs.groupBy("user_id").agg(
        F.first("user_type").alias("user_type"),
        F.count(F.lit(1)).alias("features_used"),
        at(1), at(2), at(3), at(4),
        F.sum("total_uses").alias("total_uses"),
    )


def pair_flags(events: DataFrame, as_of=None, rules: TierRules = DEFAULT_RULES,
               top_percentile: float = 95.0) -> DataFrame:
    """Per pair as of a date: days since first use, binge flag and top power-user flag.

    A binge is power-level use packed into too few weeks (``power_uses``
    uses in fewer than ``power_weeks`` weeks).
    """
    return pair_flags_from_days(daily_counts(events), as_of, rules, top_percentile)


def pair_flags_from_days(daily: DataFrame, as_of=None, rules: TierRules = DEFAULT_RULES,
                         top_percentile: float = 95.0) -> DataFrame:
    days, bound = days_up_to(daily, as_of)
    tiers = usage_standing(pair_tier_stats_from_days(days, rules)).select(*TIER_COLUMNS)
    binge = (F.col("total_uses") >= rules.power_uses) & (F.col("active_weeks") < rules.power_weeks)
    top = (F.col("adoption_tier") == "power_user") & (F.col("usage_percentile") >= top_percentile)
    return tiers.select(
        "user_id", "feature",
        F.datediff(bound, "first_use_date").cast("long").alias("days_since_first_use"),
        "adoption_tier",
        F.when(binge, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("is_binge"),
        F.when(top, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("is_top_power_user"),
    )


def tier_rule_impact(events: DataFrame, proposed: TierRules, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature: how many pairs the ``proposed`` rules would put from which tier into which, unchanged ones included."""
    return pair_stats(events).groupBy(
        "feature", tier_name(tier_rank("total_uses", "active_weeks", rules)).alias("current_tier"),
        tier_name(tier_rank("total_uses", "active_weeks", proposed)).alias("proposed_tier"),
    ).agg(F.count(F.lit(1)).alias("users"))
