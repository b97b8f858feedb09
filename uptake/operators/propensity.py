"""Feature tables for the propensity models: early behaviour of accounts and of pairs, recent use before a lapse.

All are plain aggregates over the events inside fixed windows, so they scale like the other reports; the models themselves are Spark ML
pipelines (see ``uptake.plans.models``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_RULES, TRIAL_SEGMENT, TierRules
from uptake.functions.columns import PAIR, tier_rank, week_start
from uptake.operators.grains import daily_counts, latest_day

# Early window, in days, used by both models.
WINDOW_DAYS = 14

ACCOUNT_FEATURES = (
    "engagement_events", "active_days", "distinct_actions", "signup_steps", "first_day_events",
    "second_week_events", "hours_to_first_use", "log_engagement_events",
)

PAIR_FEATURES = (
    "early_uses", "early_active_days", "early_weeks", "first_day_uses", "second_week_uses",
    "other_features_early", "is_trial", "is_paid_or_enterprise", "is_unknown_segment", "log_early_uses",
)


# Days without use after which a pair has churned, and the dates the churn model learns from.
CHURN_DAYS = 30
CHURN_SNAPSHOTS = 4

# A pair is active if it was used less than this many days ago.
ACTIVE_DAYS = 14

CHURN_FEATURES = (
    "idle_days", "log_uses", "active_weeks", "log_days_known", "days_used_7", "days_used_14", "days_used_28",
    "days_used_56", "log_uses_28", "days_used_share",
)


def account_features(product_users: DataFrame, product_events: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """One row per eligible account: behaviour in its first ``window_days`` days, and its label.

    An account is eligible when its whole window lies within the span of the
    recorded events.  Only ``created_at`` and the events inside the window are
    used; ``activated_at`` gives the label only.
    """
    timed = product_events.where(F.col("occurred_at").isNotNull())
    span = timed.agg(F.min("occurred_at").alias("lo"), F.max("occurred_at").alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    window_end = F.col("created_at") + F.expr(f"INTERVAL {window_days} DAYS")
    accounts = product_users.where((F.col("created_at") >= lo) & (window_end <= hi)).select(
        "user_id", "created_at", window_end.alias("window_end"),
        F.when(F.col("activated_at").isNotNull(), 1.0).otherwise(0.0).alias("label"),
    )
    events = timed.where(F.col("user_id").isNotNull()).select("user_id", "occurred_at", "event_type", "event_name")
    inside = events.join(accounts.select("user_id", "created_at", "window_end"), "user_id").where(
        (F.col("occurred_at") >= F.col("created_at")) & (F.col("occurred_at") <= F.col("window_end"))
    )
    engaged = F.col("event_type") == "engagement"
    hours = (F.unix_timestamp("occurred_at") - F.unix_timestamp("created_at")) / 3600.0
    per_account = inside.groupBy("user_id").agg(
        F.count_if(engaged).alias("engagement_events"),
        F.count_distinct(F.when(engaged, F.to_date("occurred_at"))).alias("active_days"),
        F.count_distinct(F.when(engaged, F.col("event_name"))).alias("distinct_actions"),
        F.count_distinct(F.when(~engaged, F.col("event_name"))).alias("signup_steps"),
        F.count_if(engaged & (hours < 24)).alias("first_day_events"),
        F.count_if(engaged & (hours >= 24 * 7)).alias("second_week_events"),
        F.min(F.when(engaged, hours)).alias("hours_to_first_use"),
    )
    joined = accounts.join(per_account, "user_id", "left")
    filled = joined.select(
        "user_id", "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ACCOUNT_FEATURES[:-2]],
        F.coalesce(F.col("hours_to_first_use"), F.lit(float(window_days * 24))).cast("double").alias("hours_to_first_use"),
    )
    return filled.withColumn("log_engagement_events", F.log1p("engagement_events"))


def _segment(col: Column, names) -> Column:
    return F.when(col.isin(*names), 1.0).otherwise(0.0)


def pair_features(events: DataFrame, users: DataFrame, window_days: int = WINDOW_DAYS,
                  rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """One row per pair whose first ``window_days`` days of use are complete: early behaviour and label.

    The label is whether the pair is a power user now; features use only the
    pair's first ``window_days`` days from its first use (and how many other
    features the user tried in that time).
    """
    return pair_features_from_days(daily_counts(events), users, window_days, rules)


def pair_features_from_days(daily: DataFrame, users: DataFrame, window_days: int = WINDOW_DAYS,
                            rules: TierRules = DEFAULT_RULES, last_day=None) -> DataFrame:
    """``pair_features`` from day rows; ``last_day`` defaults to their latest day.

    ``label`` is null for pairs that began too recently to tell.
    """
    last_day = latest_day(daily) if last_day is None else F.lit(last_day).cast("date")
    first = F.min("event_date").over(Window.partitionBy(*PAIR))
    dated = daily.withColumn("first_date", first)
    offset = F.datediff("event_date", "first_date")
    early = offset < window_days
    per_pair = dated.groupBy(*PAIR).agg(
        F.min("first_date").alias("first_use_date"),
        F.sum(F.when(early, F.col("daily_uses")).otherwise(0)).alias("early_uses"),
        F.count_if(early).alias("early_active_days"),
        F.count_distinct(F.when(early, week_start("event_date"))).alias("early_weeks"),
        F.sum(F.when(offset == 0, F.col("daily_uses")).otherwise(0)).alias("first_day_uses"),
        F.sum(F.when((offset >= 7) & early, F.col("daily_uses")).otherwise(0)).alias("second_week_uses"),
        F.sum("daily_uses").alias("total_uses"),
        # Distinct active weeks of the pair: at most one entry per week.
        F.size(F.collect_set(week_start("event_date"))).alias("active_weeks"),
    )
    # Other features the user started within this pair's early window: a
    # range count over the user's first-use days (one row per feature of the
    # user), minus the pair itself; no pairing of a user's features.
    by_user = Window.partitionBy("user_id").orderBy(F.unix_date("first_use_date")).rangeBetween(0, window_days - 1)
    per_pair = per_pair.withColumn("other_features_early", F.count(F.lit(1)).over(by_user) - 1)
    complete = per_pair.where(F.date_add("first_use_date", window_days - 1) <= last_day).withColumn(
        "tier_rank", tier_rank("total_uses", "active_weeks", rules)
    )
    seg = users.select("user_id", "user_type")
    out = complete.join(seg, "user_id", "left")
    segment = F.col("user_type")
    # A pair cannot be a power user before its weeks allow it; twice that time decides the label.
    followed = F.date_add("first_use_date", 2 * 7 * rules.power_weeks - 1) <= last_day
    return out.select(
        *PAIR, "first_use_date",
        F.when(followed, F.when(F.col("tier_rank") == 4, 1.0).otherwise(0.0)).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in PAIR_FEATURES[:5]],
        F.coalesce("other_features_early", F.lit(0)).cast("double").alias("other_features_early"),
        _segment(segment, [TRIAL_SEGMENT]).alias("is_trial"),
        _segment(segment, ["paid", "enterprise"]).alias("is_paid_or_enterprise"),
        F.when(segment.isNull(), 1.0).otherwise(0.0).alias("is_unknown_segment"),
        F.log1p(F.col("early_uses").cast("double")).alias("log_early_uses"),
    )


def churn_features(daily: DataFrame, as_of) -> DataFrame:
    """One row per active regular or power user of a feature and date: recent use, and whether they churned.

    The dates (``as_of_date``) are ``as_of`` and earlier ones ``CHURN_DAYS``
    apart.  A row's features use days up to its date.  ``label`` is 1 if no
    use followed within ``CHURN_DAYS`` days; it is null at ``as_of`` itself,
    and no day after ``as_of`` is read.
    """
    as_of = F.lit(as_of).cast("date")
    dates = F.array(*[F.date_sub(as_of, CHURN_DAYS * i) for i in range(CHURN_SNAPSHOTS)])
    dated = daily.where(F.col("event_date") <= as_of).select("*", F.explode(dates).alias("as_of_date"))
    age = F.datediff("as_of_date", "event_date")
    known = age >= 0
    recent = {f"days_used_{n}": F.count_if(known & (age < n)).cast("double") for n in (7, 14, 28, 56)}
    pairs = dated.where(age >= -CHURN_DAYS).groupBy(*PAIR, "as_of_date").agg(
        F.sum(F.when(known, F.col("daily_uses"))).alias("total_uses"),
        F.size(F.collect_set(F.when(known, week_start("event_date")))).alias("active_weeks"),
        F.min(F.when(known, age)).cast("double").alias("idle_days"),
        F.max(age).cast("double").alias("days_known"),
        F.count_if(known).alias("active_days"),
        F.coalesce(F.sum(F.when(known & (age < 28), F.col("daily_uses"))), F.lit(0)).alias("uses_28"),
        F.count_if(~known).alias("later_days"),
        *[column.alias(name) for name, column in recent.items()],
    )
    active = pairs.where((F.col("idle_days") < ACTIVE_DAYS) & (tier_rank("total_uses", "active_weeks") >= 3))
    return active.select(
        *PAIR, "as_of_date",
        F.when(F.col("as_of_date") < as_of, (F.col("later_days") == 0).cast("double")).alias("label"),
        "idle_days", F.log1p("total_uses").alias("log_uses"), F.col("active_weeks").cast("double").alias("active_weeks"),
        F.log1p("days_known").alias("log_days_known"), *recent, F.log1p("uses_28").alias("log_uses_28"),
        (F.col("active_days") / (F.col("days_known") + 1)).alias("days_used_share"),
    )
