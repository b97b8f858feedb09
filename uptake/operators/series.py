"""Per-pair usage series: first use, weekly and daily series and their trends.

All series windows are partitioned by the pair and run over the day or week
grain, never over raw events, so a window partition holds at most one row
per active day of one pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import ROLLING_WIDTHS
from uptake.functions.columns import PAIR, days_between, event_date
from uptake.operators.grains import daily_counts, pair_window, upto_current, weekly_counts


def first_use_summary(events: DataFrame) -> DataFrame:
    """One row per pair: first and last use date, lifetime uses, active days and span in days."""
    return first_use_summary_from_days(daily_counts(events))


def first_use_summary_from_days(daily: DataFrame) -> DataFrame:
    return daily.groupBy(*PAIR).agg(
        F.min("event_date").alias("first_use_date"),
        F.sum("daily_uses").alias("total_lifetime_uses"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("event_date").alias("last_use_date"),
    ).select(
        "user_id", "feature", "first_use_date", "total_lifetime_uses", "active_days", "last_use_date",
        days_between("last_use_date", "first_use_date").alias("engagement_span_days"),
    )


def first_use(events: DataFrame) -> DataFrame:
    """One row per pair with the exact earliest event time and its date."""
    return events.groupBy(*PAIR).agg(F.min("event_time").alias("first_use_time")).select(
        "user_id", "feature", event_date("first_use_time").alias("first_use_date"), "first_use_time"
    )


def active_weeks(events: DataFrame) -> DataFrame:
    """Active weeks of each pair with ``uses_this_week`` (and day statistics), partitioned by user."""
    return weekly_counts(daily_counts(events))


def weekly_usage_from_weeks(weekly: DataFrame) -> DataFrame:
    w = pair_window("week_start")
    return weekly.select(
        "user_id", "feature", "week_start", "uses_this_week",
        F.sum("uses_this_week").over(upto_current(w)).alias("cumulative_uses_to_date"),
        F.row_number().over(w).cast("long").alias("week_number"),
    )


def weekly_usage(events: DataFrame) -> DataFrame:
    """One row per pair and active week: uses, running total and week ordinal."""
    return weekly_usage_from_weeks(active_weeks(events))


def weekly_trend_from_weeks(weekly: DataFrame) -> DataFrame:
    w = pair_window("week_start")
    uses = F.col("uses_this_week")
    prev = F.lag(uses, 1).over(w)
    prev0 = F.coalesce(prev, F.lit(0)).cast("long")
    prev2 = F.coalesce(F.lag(uses, 2).over(w), F.lit(0)).cast("long")
    trend = (
        F.when(prev.isNull(), F.lit("new"))
        .when(uses > prev, F.lit("increasing"))
        .when(uses < prev, F.lit("decreasing"))
        .otherwise(F.lit("flat"))
    )
    return weekly.select(
        "user_id", "feature", "week_start", "uses_this_week",
        F.sum(uses).over(upto_current(w)).alias("cumulative_uses"),
        prev0.alias("prev_week_uses"),
        F.coalesce(F.lead(uses, 1).over(w), F.lit(0)).cast("long").alias("next_week_uses"),
        (uses - prev0).alias("wow_delta"),
        trend.alias("usage_trend"),
        F.when((uses > prev0) & (prev0 > prev2), F.lit(1)).otherwise(F.lit(0)).cast("long")
        .alias("two_week_growth_streak"),
    )


def weekly_trend(events: DataFrame) -> DataFrame:
    """Week-over-week change between a pair's neighbouring active weeks (empty weeks are skipped)."""
    return weekly_trend_from_weeks(active_weeks(events))


def rolling_usage_from_days(daily: DataFrame, widths=ROLLING_WIDTHS) -> DataFrame:
    """Moving means of the given widths; ``above_rolling_avg`` compares with the 7-day one, else with the first."""
    w = pair_window("event_date")
    uses = F.col("daily_uses")
    means = {n: F.avg(uses).over(w.rowsBetween(-(n - 1), Window.currentRow)) for n in widths}
    shown = [n for n in (7, 3, 14) if n in widths] + [n for n in widths if n not in (7, 3, 14)]
    by_uses = Window.partitionBy(*PAIR).orderBy(F.desc("daily_uses"))
    return daily.select(
        "user_id", "feature", "event_date", "daily_uses",
        *[F.round(means[n], 2).alias(f"rolling_{n}day_avg") for n in shown],
        F.sum(uses).over(upto_current(w)).alias("cumulative_uses"),
        F.when(uses >= means[shown[0]], F.lit(1)).otherwise(F.lit(0)).cast("long").alias("above_rolling_avg"),
        F.rank().over(by_uses).cast("long").alias("daily_use_rank"),
    )


def rolling_usage(events: DataFrame, widths=ROLLING_WIDTHS) -> DataFrame:
    """One row per pair and active day: 3-, 7- and 14-row moving means over active days,
    running total, above-7-day-mean flag and busiest-day rank."""
    return rolling_usage_from_days(daily_counts(events), widths)


def numbered_events(events: DataFrame) -> DataFrame:
    """Every event numbered 1..n within its pair in time order.

    Events of one pair at the same time are interchangeable in the output,
    so they are first counted per (pair, time) with a map-side combine.  Days
    are numbered first: a running sum over a pair's days gives each day's
    first number, and a second one runs over the times of one day.  No window
    holds more than the days of a pair or the times of one of its days.  The
    rows are regenerated with ``explode(sequence(...))``.
    """
    per_time = events.groupBy(*PAIR, "event_time").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "event_date", F.to_date("event_time"))

    def earlier(window):
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days = per_time.groupBy(*PAIR, "event_date").agg(F.sum("n").alias("n")).select(
        *PAIR, "event_date", earlier(pair_window("event_date")).alias("days_before"))
    within_day = Window.partitionBy(*PAIR, "event_date").orderBy("event_time")
    per_time = per_time.withColumn("day_before", earlier(within_day)).join(days, [*PAIR, "event_date"])
    before = F.col("days_before") + F.col("day_before")
    numbered = per_time.select(*PAIR, "event_time", "n", before.alias("before")).select(
        "user_id", "feature",
        F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("n"))).alias("use_number"),
        "event_time",
    )
    return numbered.select("user_id", "feature", F.col("use_number").cast("long"), "event_time")


def calendar_week_over_week(events: DataFrame) -> DataFrame:
    """Active weeks whose calendar predecessor (7 days earlier) was also active, with both counts.

    The previous active week is the calendar predecessor exactly when it
    starts 7 days earlier, so a ``lag`` replaces the self-join on
    ``week_start - 7``.
    """
    weekly = active_weeks(events)
    w = pair_window("week_start")
    return (
        weekly.select(
            "user_id", "feature", "week_start", "uses_this_week",
            F.lag("week_start").over(w).alias("prev_start"),
            F.lag("uses_this_week").over(w).alias("prev_week_uses"),
        )
        .where(F.col("prev_start") == F.date_sub("week_start", 7))
        .select(
            "user_id", "feature", "week_start", "uses_this_week", "prev_week_uses",
            (F.col("uses_this_week") - F.col("prev_week_uses")).alias("wow_delta"),
        )
    )


def peak_usage_days(events: DataFrame) -> DataFrame:
    """Each pair's busiest day or days (ties kept) with the number of tied days."""
    daily = daily_counts(events)
    pair = Window.partitionBy(*PAIR)
    top = daily.withColumn("top", F.max("daily_uses").over(pair)).where(F.col("daily_uses") == F.col("top"))
    return top.select(
        "user_id", "feature", "event_date", "daily_uses",
        F.count(F.lit(1)).over(pair).alias("peak_days"),
    )


def pair_gap_weeks(events: DataFrame) -> DataFrame:
    """Continuity of weekly use per pair: active, spanned and inactive weeks and the longest lapse."""
    weekly = active_weeks(events)
    w = pair_window("week_start")
    gap = (F.datediff("week_start", F.lag("week_start").over(w)) / 7 - 1).cast("long")
    return (
        weekly.select(*PAIR, "week_start", gap.alias("gap"))
        .groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("active_weeks"),
            F.min("week_start").alias("lo"),
            F.max("week_start").alias("hi"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap_weeks"),
        )
        .select(
            "user_id", "feature", "active_weeks",
            (F.datediff("hi", "lo") / 7 + 1).cast("long").alias("spanned_weeks"),
            ((F.datediff("hi", "lo") / 7 + 1).cast("long") - F.col("active_weeks")).alias("gap_weeks"),
            "longest_gap_weeks",
        )
    )


def dense_weekly_trend(events: DataFrame) -> DataFrame:
    """``dense_weekly_trend_from_weeks`` over events."""
    return dense_weekly_trend_from_weeks(active_weeks(events))


def dense_weekly_trend_from_weeks(weekly: DataFrame) -> DataFrame:
    """Calendar-true weekly series: every Monday from a pair's first to last active week.

    Each active week emits itself plus a zero row for each empty week before
    the next active one (``lead`` + ``explode(sequence)``), so the spine is
    built without a join and its size equals the output.
    """
    w = pair_window("week_start")
    nxt = F.lead("week_start").over(w)
    filled = weekly.select(*PAIR, "week_start", "uses_this_week", nxt.alias("next_start")).select(
        *PAIR,
        F.col("week_start").alias("active_start"),
        "uses_this_week",
        F.explode(
            F.sequence(
                F.col("week_start"),
                F.coalesce(F.date_sub("next_start", 7), F.col("week_start")),
                F.expr("INTERVAL 7 DAYS"),
            )
        ).alias("week_start"),
    )
    filled = filled.select(
        *PAIR, "week_start",
        F.when(F.col("week_start") == F.col("active_start"), F.col("uses_this_week"))
        .otherwise(F.lit(0)).cast("long").alias("uses_this_week"),
    )
    uses = F.col("uses_this_week")
    prev = F.lag(uses, 1).over(w)
    prev0 = F.coalesce(prev, F.lit(0)).cast("long")
    trend = (
        F.when(prev.isNull(), F.lit("new"))
        .when(uses > prev, F.lit("increasing"))
        .when(uses < prev, F.lit("decreasing"))
        .otherwise(F.lit("flat"))
    )
    return filled.select(
        "user_id", "feature", "week_start", "uses_this_week",
        F.sum(uses).over(upto_current(w)).alias("cumulative_uses"),
        prev0.alias("prev_week_uses"),
        (uses - prev0).alias("wow_delta"),
        trend.alias("usage_trend"),
    )


def calendar_rolling_usage(events: DataFrame, widths=ROLLING_WIDTHS) -> DataFrame:
    """Moving means over true calendar windows, days without use counting as zero.

    A range frame over ``unix_date`` sums the last n calendar days without
    materialising a daily spine; the divisor is n, or the days since first
    use when fewer.
    """
    daily = daily_counts(events)
    day = F.unix_date("event_date")
    base = Window.partitionBy(*PAIR).orderBy(day)
    first = F.min("event_date").over(Window.partitionBy(*PAIR))
    with_first = daily.withColumn("first_date", first)
    since = F.datediff("event_date", "first_date") + 1
    cols = {}
    for n in widths:
        total = F.sum("daily_uses").over(base.rangeBetween(-(n - 1), 0))
        cols[n] = F.round(total / F.least(F.lit(n), since), 2)
    return with_first.select(
        "user_id", "feature", "event_date", "daily_uses",
        *[cols[n].alias(f"calendar_{n}day_avg") for n in sorted(widths)],
    )


def usage_momentum_shifts(events: DataFrame, fast: int = 7, slow: int = 28) -> DataFrame:
    """Active days on which a pair's mean use over ``fast`` active days crosses that over ``slow`` active days.

    Days with equal means have no direction and are passed over; the pair's
    first direction is no shift.
    """
    if not 1 <= fast < slow:
        raise ValueError("fast must be at least 1 and less than slow")
    w = pair_window("event_date")

    def mean(width: int) -> Column:
        return F.avg("daily_uses").over(w.rowsBetween(1 - width, Window.currentRow))

    means = daily_counts(events).select(*PAIR, "event_date", mean(fast).alias("fast"), mean(slow).alias("slow"))
    directed = means.where(F.col("fast") != F.col("slow")).withColumn(
        "direction", F.when(F.col("fast") > F.col("slow"), "up").otherwise("down"))
    shifts = directed.withColumn("before", F.lag("direction").over(w)).where(F.col("before") != F.col("direction"))
    return shifts.select(*PAIR, "event_date", "direction", F.round("fast", 2).alias("fast_avg"),
                         F.round("slow", 2).alias("slow_avg"))
