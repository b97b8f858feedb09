"""Per-feature adoption funnels and the reports built on pairs with their segment.

Every report here aggregates pair rows (one per user and feature) into a
handful of rows per feature, with partial aggregation before the shuffle.
Pairs are unique per (user, feature), so distinct-user counts become plain
conditional counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_RULES, TIER_NAMES, TRIAL_SEGMENT, UNKNOWN_SEGMENT, TierRules
from uptake.functions.columns import PAIR, days_between, pct
from uptake.operators.history import level_dates, time_to_tier
from uptake.operators.tiers import pair_tier_stats, pair_tier_stats_from_days, pair_tiers_with_segment

FUNNEL_COLUMNS = (
    "feature", "total_ever_used", "reached_occasional", "reached_regular", "reached_power_user",
    "pct_to_occasional", "pct_to_regular", "pct_to_power_user", "occasional_to_regular_pct",
    "regular_to_power_pct", "trial_users_total", "trial_power_users", "trial_to_power_pct",
    "avg_uses_power_user", "avg_uses_regular", "max_uses_any_user", "power_user_rank",
)


def funnel_from_pairs(pairs: DataFrame, trial_segment: str = TRIAL_SEGMENT) -> DataFrame:
    """The funnel of segmented pair rows (``pair_tiers_with_segment``)."""
    rank = F.col("tier_rank")
    trial = F.col("user_type") == trial_segment
    counts = pairs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("total_ever_used"),
        F.count_if(rank >= 2).alias("reached_occasional"),
        F.count_if(rank >= 3).alias("reached_regular"),
        F.count_if(rank >= 4).alias("reached_power_user"),
        F.count_if(trial).alias("trial_users_total"),
        F.count_if(trial & (rank == 4)).alias("trial_power_users"),
        F.round(F.avg(F.when(rank == 4, F.col("total_uses"))), 1).alias("avg_uses_power_user"),
        F.round(F.avg(F.when(rank == 3, F.col("total_uses"))), 1).alias("avg_uses_regular"),
        F.max("total_uses").alias("max_uses_any_user"),
    )
    rates = counts.select(
        "*",
        pct("reached_occasional", "total_ever_used").alias("pct_to_occasional"),
        pct("reached_regular", "total_ever_used").alias("pct_to_regular"),
        pct("reached_power_user", "total_ever_used").alias("pct_to_power_user"),
        pct("reached_regular", "reached_occasional").alias("occasional_to_regular_pct"),
        pct("reached_power_user", "reached_regular").alias("regular_to_power_pct"),
        pct("trial_power_users", "trial_users_total").alias("trial_to_power_pct"),
    )
    # Rates have one decimal, so there are at most 1001 of them to rank however many features there are.
    by_rate = Window.orderBy(F.desc("pct_to_power_user"))
    ranks = rates.select("pct_to_power_user").distinct().withColumn(
        "power_user_rank", F.dense_rank().over(by_rate).cast("long"))
    return rates.join(ranks, "pct_to_power_user").select(*FUNNEL_COLUMNS)


def adoption_funnel(events: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_RULES,
                    trial_segment: str = TRIAL_SEGMENT) -> DataFrame:
    """Per feature: users reaching each tier, stage conversions, trial conversion, depth and rank."""
    return funnel_from_pairs(pair_tiers_with_segment(events, users, rules), trial_segment)


def funnel_by_segment(events: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """The funnel per feature and user segment, raw segment spellings kept apart."""
    pairs = pair_tiers_with_segment(events, users, rules)
    rank = F.col("tier_rank")
    counts = pairs.groupBy("feature", "user_type").agg(
        F.count(F.lit(1)).alias("total_ever_used"),
        F.count_if(rank >= 2).alias("reached_occasional"),
        F.count_if(rank >= 3).alias("reached_regular"),
        F.count_if(rank >= 4).alias("reached_power_user"),
    )
    return counts.withColumn("pct_to_power_user", pct("reached_power_user", "total_ever_used"))


def first_use_dropoff(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature: share of pairs active on a single day and share still at first use."""
    counts = pair_tier_stats(events, rules).groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("engagement_span_days") == 0).alias("single_day_pairs"),
        F.count_if(F.col("adoption_tier") == "first_use").alias("first_use_pairs"),
    )
    return counts.select(
        "*", pct("single_day_pairs", "pairs").alias("pct_single_day"),
        pct("first_use_pairs", "pairs").alias("pct_first_use"),
    )


def conversion_within_days(events: DataFrame, users: DataFrame, days: int = 30, anchor: str = "first_use",
                           rules: TierRules = DEFAULT_RULES, trial_segment: str = TRIAL_SEGMENT) -> DataFrame:
    """Per feature: share of trial pairs reaching power user on day 0 to ``days - 1`` after the anchor.

    ``anchor`` is ``first_use`` (the pair's first use) or ``signup`` (the
    user's signup date).
    """
    if anchor not in ("first_use", "signup"):
        raise ValueError("anchor must be 'first_use' or 'signup'")
    ttt = time_to_tier(events, rules).select(*PAIR, "first_use_date", "power_user_date")
    segs = users.select("user_id", "user_type", "signup_date")
    joined = ttt.join(segs, "user_id", "left")
    trial = joined.where(F.coalesce(F.col("user_type"), F.lit(UNKNOWN_SEGMENT)) == trial_segment)
    anchor_date = F.col("signup_date") if anchor == "signup" else F.col("first_use_date")
    trial = trial.withColumn("anchor_date", anchor_date)
    lag = F.datediff("power_user_date", "anchor_date")
    converted = lag.isNotNull() & (lag >= 0) & (lag < days)
    counts = trial.groupBy("feature").agg(
        F.count(F.lit(1)).alias("trial_users"), F.count_if(converted).alias("converted")
    )
    return counts.withColumn("conversion_pct", pct("converted", "trial_users"))


def median_days_to_tier(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature and level: pairs that reached it and the exact median of their days to it.

    Spark's exact percentile keeps one counter per distinct value, so the
    memory per group is bounded by the distinct day counts, not by pairs.
    """
    reached = level_dates(time_to_tier(events, rules))
    return reached.groupBy("feature", "tier").agg(
        F.count(F.lit(1)).alias("pairs_reached"), F.median("days").cast("double").alias("median_days")
    )


def median_days_to_tier_by_segment(events: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """``median_days_to_tier`` split by the user's segment ('unknown' when unmatched)."""
    reached = level_dates(time_to_tier(events, rules))
    segment = F.coalesce(F.col("user_type"), F.lit(UNKNOWN_SEGMENT)).alias("user_type")
    with_segment = reached.join(users.select("user_id", "user_type"), "user_id", "left").select(
        *PAIR, segment, "tier", "days"
    )
    return with_segment.groupBy("feature", "user_type", "tier").agg(
        F.count(F.lit(1)).alias("pairs_reached"), F.median("days").cast("double").alias("median_days")
    )


def feature_sets(qualified_pairs: DataFrame) -> DataFrame:
    """Users grouped by the exact set of features they hold: ``features`` (sorted array), ``users``.

    Each user's features are collected into one array (bounded by the number
    of features a user uses), and users with the same set are counted.  The
    number of distinct sets is small, so everything after this is tiny.
    """
    per_user = qualified_pairs.groupBy("user_id").agg(F.array_sort(F.collect_set("feature")).alias("features"))
    return per_user.groupBy("features").agg(F.count(F.lit(1)).alias("users"))


def ordered_feature_pairs(sets: DataFrame) -> DataFrame:
    """From weighted feature sets, users per feature and per ordered pair of different features."""
    singles = sets.select(F.explode("features").alias("feature_a"), "users")
    users_a = singles.groupBy("feature_a").agg(F.sum("users").alias("users_a"))
    pairs = sets.select(F.explode("features").alias("feature_a"), "features", "users").select(
        "feature_a", F.explode("features").alias("feature_b"), "users"
    ).where(F.col("feature_a") != F.col("feature_b"))
    both = pairs.groupBy("feature_a", "feature_b").agg(F.sum("users").alias("both_users"))
    return both.join(users_a, "feature_a")


def co_adoption(events: DataFrame, tier: str = "power_user", rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """For ordered feature pairs (a, b): users at ``tier`` or above in a, and how many also in b.

    Instead of joining each user's pairs with themselves, users are reduced
    to their distinct feature sets first; feature pairs are then expanded
    once per set, weighted by its user count.
    """
    if tier not in TIER_NAMES:
        raise ValueError(f"unknown tier {tier!r}")
    r = TIER_NAMES.index(tier) + 1
    pairs = pair_tier_stats(events, rules).where(F.col("tier_rank") >= r).select(*PAIR)
    result = ordered_feature_pairs(feature_sets(pairs))
    return result.select(
        "feature_a", "feature_b", "users_a", "both_users",
        pct("both_users", "users_a").alias("share_pct"),
    )


def _with_user(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Pair rows with the user's segment ('unknown' when unmatched) and signup date, in one join."""
    joined = pairs.join(users.select("user_id", "user_type", "signup_date"), "user_id", "left")
    return joined.withColumn("user_type", F.coalesce(F.col("user_type"), F.lit(UNKNOWN_SEGMENT)))


def signup_to_first_use(events: DataFrame, users: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature and segment: how many days after signup users first try the feature."""
    pairs = _with_user(pair_tier_stats(events, rules).select(*PAIR, "first_use_date"), users)
    signed = pairs.where(F.col("signup_date").isNotNull())
    lag = days_between("first_use_date", "signup_date")
    return signed.select("feature", "user_type", lag.alias("lag_days")).groupBy("feature", "user_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.median("lag_days").cast("double").alias("median_lag_days"),
        F.count_if(F.col("lag_days") < 0).alias("used_before_signup"),
        F.count_if(F.col("lag_days").between(0, 13)).alias("within_14_days"),
    )


def early_use_lift(events: DataFrame, users: DataFrame, window_days: int = 14, rules: TierRules = DEFAULT_RULES,
                   trial_segment: str = TRIAL_SEGMENT) -> DataFrame:
    """Power-user rates of trial users who first tried the feature early in the trial versus later."""
    pairs = _with_user(pair_tier_stats(events, rules).select(*PAIR, "first_use_date", "tier_rank"), users)
    signed = pairs.where((F.col("user_type") == trial_segment) & F.col("signup_date").isNotNull())
    lag = F.datediff("first_use_date", "signup_date")
    early = lag.between(0, window_days - 1)
    late = lag >= window_days
    power = F.col("tier_rank") == 4
    counts = signed.where(early | late).groupBy("feature").agg(
        F.count_if(early).alias("early_users"), F.count_if(early & power).alias("early_power"),
        F.count_if(late).alias("late_users"), F.count_if(late & power).alias("late_power"),
    )
    return counts.select(
        "feature", "early_users", "early_power", pct("early_power", "early_users").alias("early_power_pct"),
        "late_users", "late_power", pct("late_power", "late_users").alias("late_power_pct"),
    )


def early_use_lift_adjusted_from_days(daily: DataFrame, users: DataFrame, window_days: int = 14,
                                      rules: TierRules = DEFAULT_RULES, trial_segment: str = TRIAL_SEGMENT) -> DataFrame:
    """Power-user rates of early and later trial users of a feature, compared among similar users only.

    Users are similar when they signed up in the same month and used equally
    many other features during the trial.  The rates of each such group are
    averaged with the group's size as weight, the same for both columns, so
    that eager users do not count for more on one side.  Groups with early or
    late users only are left out.
    """
    signed = users.where((F.col("user_type") == trial_segment) & F.col("signup_date").isNotNull()).select(
        "user_id", "signup_date")
    since_signup = F.datediff("event_date", "signup_date")
    tried = daily.join(signed, "user_id").groupBy(*PAIR).agg(
        F.max(since_signup.between(0, window_days - 1).cast("int")).alias("in_trial"),
        F.first("signup_date").alias("signup_date"))
    others = F.sum("in_trial").over(Window.partitionBy("user_id")) - F.col("in_trial")
    traits = tried.select(*PAIR, "signup_date", F.trunc("signup_date", "month").alias("month"), others.alias("others"))
    pairs = pair_tier_stats_from_days(daily, rules).select(*PAIR, "first_use_date", "tier_rank").join(traits, list(PAIR))
    lag = F.datediff("first_use_date", "signup_date")
    early, power = lag < window_days, F.col("tier_rank") == 4
    groups = pairs.where(lag >= 0).groupBy("feature", "month", "others").agg(
        F.count_if(early).alias("early"), F.count_if(early & power).alias("early_power"),
        F.count_if(~early).alias("late"), F.count_if(~early & power).alias("late_power"))
    compared = groups.where((F.col("early") > 0) & (F.col("late") > 0)).withColumn("n", F.col("early") + F.col("late"))
    rate = lambda side: (F.sum(F.col("n") * (F.lit(100.0) * F.col(f"{side}_power") / F.col(side))) / F.sum("n")).alias(
        f"{side}_power_pct")
    return compared.groupBy("feature").agg(F.sum("n").alias("compared_pairs"), rate("early"), rate("late"))


def catalog_adoption_summary(events: DataFrame, catalog: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per catalog feature, including planned ones without events: reach and depth of adoption.

    ``users`` counts the feature's users, ``power_users`` those at power-user
    level now, ``pct_power_user`` their share; ``share_of_active_users`` is
    the feature's users as a share of all users with a valid event;
    ``first_use_date`` is the earliest use and ``days_from_launch`` how long
    after the catalog launch date it came.  Feature values outside the
    catalog are not reported here (see ``unlisted_features``).
    """
    pairs = pair_tier_stats(events, rules)
    # A rollup gives the per-feature rows and, in its total row, the distinct
    # users over all features, in one aggregate.
    rolled = pairs.rollup("feature").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("tier_rank") == 4).alias("power_users"),
        F.min("first_use_date").alias("first_use_date"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.grouping("feature").alias("is_total"),
    )
    # The catalog and one row for the total: only these rows meet in the window below.
    listed = catalog.select("feature", "launched_on", F.lit(0).cast("tinyint").alias("is_total"))
    total = listed.sparkSession.createDataFrame([(None, None, 1)], listed.schema)
    wanted = listed.unionByName(total).withColumnsRenamed({"feature": "listed", "is_total": "total"})
    found = wanted.join(rolled, F.col("listed").eqNullSafe(F.col("feature")) & (F.col("total") == F.col("is_total")), "left")
    active_users = F.col("active_users")
    joined = found.withColumn("active_users", F.max(F.when(F.col("total") == 1, F.col("distinct_users"))).over(
        Window.partitionBy())).where(F.col("total") == 0).drop("feature").withColumnRenamed("listed", "feature")
    users = F.coalesce(F.col("users"), F.lit(0)).cast("long")
    power = F.coalesce(F.col("power_users"), F.lit(0)).cast("long")
    return joined.select(
        "feature", "launched_on", users.alias("users"), power.alias("power_users"),
        pct(power, users).alias("pct_power_user"),
        pct(users, active_users).alias("share_of_active_users"),
        "first_use_date",
        days_between("first_use_date", "launched_on").alias("days_from_launch"),
    )


def conversion_by_segment_within_days(events: DataFrame, users: DataFrame, days: int = 30,
                                      rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature and user segment: share of pairs reaching power user on day 0 to ``days - 1``
    after first use, to compare trial, paid, enterprise and unmatched users side by side."""
    ttt = time_to_tier(events, rules).select(*PAIR, "first_use_date", "power_user_date")
    segmented = ttt.join(users.select("user_id", "user_type"), "user_id", "left").withColumn(
        "user_type", F.coalesce(F.col("user_type"), F.lit(UNKNOWN_SEGMENT))
    )
    lag = F.datediff("power_user_date", "first_use_date")
    converted = lag.isNotNull() & (lag >= 0) & (lag < days)
    counts = segmented.groupBy("feature", "user_type").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(converted).alias("converted")
    )
    return counts.withColumn("conversion_pct", pct("converted", "pairs"))
