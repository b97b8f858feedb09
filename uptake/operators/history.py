"""How each pair's tier evolves: day-by-day history and what is derived from it.

The history is evaluated on the day grain: running uses and running
distinct weeks (a running sum of a "first active day of its week" flag,
since Spark has no distinct count over a window) feed the tier rule on
every active day.  Tiers are not monotone: 25 uses in 3-4 weeks drops a
``regular`` pair back to ``occasional``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_RULES, LEVELS, TIER_NAMES, TierRules
from uptake.functions.columns import PAIR, days_between, tier_name, tier_rank, week_start
from uptake.operators.grains import daily_counts, days_up_to, latest_day, pair_window, upto_current

HISTORY_COLUMNS = (
    "user_id", "feature", "event_date", "running_uses", "running_weeks", "tier", "tier_rank", "previous_tier",
)


def tier_history_from_days(daily: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    w = pair_window("event_date")
    wk = week_start("event_date")
    new_week = F.when(F.lag(wk).over(w).isNull() | (F.lag(wk).over(w) != wk), F.lit(1)).otherwise(F.lit(0))
    running = daily.select(
        *PAIR, "event_date",
        F.sum("daily_uses").over(upto_current(w)).alias("running_uses"),
        new_week.alias("new_week"),
    ).select(
        *PAIR, "event_date", "running_uses",
        F.sum("new_week").over(upto_current(w)).cast("long").alias("running_weeks"),
    )
    rank = tier_rank("running_uses", "running_weeks", rules)
    ranked = running.select(*PAIR, "event_date", "running_uses", "running_weeks", rank.alias("tier_rank"))
    return ranked.select(
        *PAIR, "event_date", "running_uses", "running_weeks",
        tier_name("tier_rank").alias("tier"), "tier_rank",
        tier_name(F.lag("tier_rank").over(w)).alias("previous_tier"),
    )


def tier_history(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """One row per pair and active day: running uses and weeks, the tier then, and the previous day's tier."""
    return tier_history_from_days(daily_counts(events), rules).select(*HISTORY_COLUMNS)


def time_to_tier_from_history(history: DataFrame) -> DataFrame:
    first = {2: "occasional_date", 3: "regular_date", 4: "power_user_date"}
    dates = [F.min(F.when(F.col("tier_rank") >= r, F.col("event_date"))).alias(name) for r, name in first.items()]
    per_pair = history.groupBy(*PAIR).agg(F.min("event_date").alias("first_use_date"), *dates)
    return per_pair.select(
        "user_id", "feature", "first_use_date", "occasional_date", "regular_date", "power_user_date",
        days_between("occasional_date", "first_use_date").alias("days_to_occasional"),
        days_between("regular_date", "first_use_date").alias("days_to_regular"),
        days_between("power_user_date", "first_use_date").alias("days_to_power_user"),
    )


def time_to_tier(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per pair: the first date at or above each level and the days it took from first use.

    A later fall does not undo a date.
    """
    return time_to_tier_from_history(tier_history(events, rules))


def tier_transitions(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature and (from, to) tier: number of changes and of distinct users making them.

    Changes are first counted per user (the history is partitioned by user,
    so this adds no exchange); the per-feature totals then shuffle only one
    row per user and transition.
    """
    hist = tier_history(events, rules)
    changes = hist.where(F.col("previous_tier").isNotNull() & (F.col("previous_tier") != F.col("tier")))
    per_user = changes.groupBy("feature", "previous_tier", "tier", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("feature", F.col("previous_tier").alias("from_tier"), F.col("tier").alias("to_tier")).agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("pairs")
    )


def tier_demotions(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Pairs whose current tier is below the highest tier they once held."""
    hist = tier_history(events, rules)
    per_pair = hist.groupBy(*PAIR).agg(
        F.min(F.struct((-F.col("tier_rank")).alias("neg_rank"), F.col("event_date").alias("day"))).alias("peak"),
        F.max_by("tier_rank", "event_date").alias("current_rank"),
    )
    highest = -F.col("peak.neg_rank")
    return per_pair.where(F.col("current_rank") < highest).select(
        "user_id", "feature",
        tier_name(highest).alias("highest_tier"),
        F.col("peak.day").alias("highest_tier_date"),
        tier_name("current_rank").alias("current_tier"),
    )


def tier_change_log(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Slowly changing history of each pair's tier: one row per run of days at one tier.

    ``valid_to`` is the first day of the next run, NULL on the current run.
    """
    hist = tier_history(events, rules)
    starts = hist.where(F.col("previous_tier").isNull() | (F.col("previous_tier") != F.col("tier")))
    w = pair_window("event_date")
    return starts.select(
        "user_id", "feature", "tier", F.col("event_date").alias("valid_from"),
        F.lead("event_date").over(w).alias("valid_to"),
    )


def reactivated_pairs(events: DataFrame, idle_days: int = 14, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Returns to a feature after more than ``idle_days`` without use, with the tier before and after."""
    hist = tier_history(events, rules)
    w = pair_window("event_date")
    prev_day = F.lag("event_date").over(w)
    prev_tier = F.lag("tier").over(w)
    steps = hist.select(*PAIR, "event_date", "tier", prev_day.alias("prev_day"), prev_tier.alias("tier_before"))
    return steps.where(F.datediff("event_date", "prev_day") > idle_days).select(
        "user_id", "feature", F.col("event_date").alias("returned_on"),
        days_between("event_date", "prev_day").alias("gap_days"),
        "tier_before", F.col("tier").alias("tier_after"),
    )


def _feature_weeks(first_week, last_week):
    return F.explode(F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS")))


def adoption_curve(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature, level and week: cumulative pairs that have ever reached the level by the week's end.

    Pairs are counted per (feature, level, week reached); a zero row for
    every week of the feature's span is added by ``union`` rather than
    joined, and a running sum over the weeks gives the cumulative counts.
    """
    return adoption_curve_from_days(daily_counts(events), rules)


def adoption_curve_from_days(daily: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    hist = tier_history_from_days(daily, rules)
    first = {2: "occasional", 3: "regular", 4: "power_user"}
    per_pair = hist.groupBy(*PAIR).agg(
        F.min("event_date").alias("first_use"),
        F.max("event_date").alias("last_date"),
        *[F.min(F.when(F.col("tier_rank") >= r, F.col("event_date"))).alias(name) for r, name in first.items()],
    )
    levels = F.array(*[F.struct(F.lit(t).alias("level"), F.col(t).alias("reached")) for t in TIER_NAMES])
    reached = per_pair.select("feature", F.inline(levels)).where(F.col("reached").isNotNull())
    counts = reached.groupBy("feature", "level", week_start("reached").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spans = per_pair.groupBy("feature").agg(F.min("first_use").alias("lo"), F.max("last_date").alias("hi"))
    spine = spans.select(
        "feature", F.explode(F.array(*[F.lit(t) for t in TIER_NAMES])).alias("level"),
        _feature_weeks(week_start("lo"), week_start("hi")).alias("week_start"), F.lit(0).cast("long").alias("n"),
    )
    weekly = spine.unionByName(counts).groupBy("feature", "level", "week_start").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("feature", "level").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select("feature", "level", "week_start", F.sum("n").over(w).cast("long").alias("cumulative_users"))


def tier_mix_by_week(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature, week and tier: pairs standing at that tier at the end of the week.

    Each pair contributes +1 to its tier in the week it enters it and -1 in
    the week it leaves it; a running sum of those changes over a per-feature
    weekly spine gives the standing counts without expanding every pair over
    every week.  The spine is added by ``union`` rather than joined.
    """
    return tier_mix_by_week_from_days(daily_counts(events), rules)


def tier_mix_by_week_from_days(daily: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    hist = tier_history_from_days(daily, rules)
    weekly_tier = hist.groupBy(*PAIR, week_start("event_date").alias("week_start")).agg(
        F.max_by("tier", "event_date").alias("tier")
    )
    w = pair_window("week_start")
    changes = weekly_tier.select(*PAIR, "week_start", "tier", F.lag("tier").over(w).alias("prev"))
    changes = changes.where(F.col("prev").isNull() | (F.col("prev") != F.col("tier")))
    moves = changes.select(
        "feature", "week_start",
        F.inline(F.array(
            F.struct(F.col("tier").alias("tier"), F.lit(1).alias("delta")),
            F.struct(F.col("prev").alias("tier"), F.lit(-1).alias("delta")),
        )),
    ).where(F.col("tier").isNotNull())
    deltas = moves.groupBy("feature", "week_start", "tier").agg(F.sum("delta").alias("delta"))
    # The latest week of any feature closes every spine.
    spans = weekly_tier.groupBy("feature").agg(F.min("week_start").alias("lo")).withColumn(
        "hi", week_start(latest_day(daily)))
    spine = spans.select(
        "feature", F.explode(F.array(*[F.lit(t) for t in TIER_NAMES])).alias("tier"),
        _feature_weeks("lo", "hi").alias("week_start"), F.lit(0).cast("long").alias("delta"),
    )
    all_weeks = spine.unionByName(deltas.select("feature", "tier", "week_start", F.col("delta").cast("long")))
    summed = all_weeks.groupBy("feature", "week_start", "tier").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("feature", "tier").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    standing = summed.select(
        "feature", "week_start", "tier", F.sum("delta").over(running).cast("long").alias("pairs"),
    )
    return standing.where(F.col("pairs") > 0)


def level_dates(ttt: DataFrame) -> DataFrame:
    """Long form of time-to-tier: one row per pair and level reached, with its date and days."""
    arr = F.array(
        *[F.struct(F.lit(level).alias("tier"), F.col(f"{level}_date").alias("reached_date"),
                   F.col(f"days_to_{level}").alias("days"))
          for level in LEVELS]
    )
    return ttt.select(*PAIR, F.inline(arr)).where(F.col("days").isNotNull())


def time_to_power_user_curve_from_days(daily: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature and day since first use: the Kaplan-Meier share of pairs that are power users by then.

    Pairs that are no power users yet count as at risk for as long as they have
    been followed, up to the latest day of ``daily``.  Pairs are counted per
    duration first, so the running products cover one row per feature and day.
    """
    days, last = days_up_to(daily)
    pairs = time_to_tier_from_history(tier_history_from_days(days, rules))
    reached = F.col("days_to_power_user")
    durations = pairs.select("feature", reached.isNotNull().alias("power"),
                             F.coalesce(reached, days_between(last, "first_use_date")).alias("day"))
    counts = durations.groupBy("feature", "day").agg(
        F.count_if("power").alias("reached"), F.count(F.lit(1)).alias("pairs"))
    by_day = Window.partitionBy("feature").orderBy("day")
    at_risk = F.sum("pairs").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    curve = counts.withColumn("at_risk", at_risk).where(F.col("reached") > 0)
    left = F.sum(F.log1p(-F.col("reached") / F.col("at_risk"))).over(upto_current(by_day))
    return curve.select("feature", "day", "at_risk", "reached",
                        F.when(F.col("reached") == F.col("at_risk"), 100.0).otherwise(-100 * F.expm1(left))
                        .alias("reached_pct"))


def feature_launch_adoption(events: DataFrame, catalog: DataFrame, as_of=None,
                            rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per launched feature and level: pairs that reached the level by the end of each whole week since launch.

    Use before the launch counts from week 0.  Launched features without
    events show 0; weeks that end after ``as_of`` (default: the latest event
    date) are left out.
    """
    days, bound = days_up_to(daily_counts(events), as_of)
    dates = time_to_tier_from_history(tier_history_from_days(days, rules))
    levels = F.array(*[F.struct(F.lit(t).alias("level"), F.col(f"{t}_date").alias("reached")) for t in TIER_NAMES])
    reached = dates.select("feature", F.inline(levels)).where(F.col("reached").isNotNull()).groupBy(
        "feature", "level", "reached").agg(F.count(F.lit(1)).alias("n"))
    launched = catalog.where(F.col("launched_on").isNotNull()).select("feature", "launched_on")
    week = F.greatest(F.lit(0), F.floor(F.datediff("reached", "launched_on") / 7)).cast("long")
    counts = reached.join(launched, "feature").groupBy("feature", "level", week.alias("week")).agg(F.sum("n").alias("n"))
    whole_weeks = F.floor((F.datediff(bound, "launched_on") + 1) / 7).cast("long")
    spine = launched.withColumn("weeks", whole_weeks).where(F.col("weeks") > 0).select(
        "feature", F.explode(F.array(*map(F.lit, TIER_NAMES))).alias("level"), "weeks").select(
        "feature", "level", F.explode(F.sequence(F.lit(0).cast("long"), F.col("weeks") - 1)).alias("week"))
    running = Window.partitionBy("feature", "level").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return spine.join(counts, ["feature", "level", "week"], "left").select(
        "feature", "level", F.col("week").alias("weeks_since_launch"),
        F.coalesce(F.sum("n").over(running), F.lit(0)).alias("cumulative_users"))
