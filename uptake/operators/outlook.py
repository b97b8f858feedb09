"""How pairs move on: the chances of reaching power user, and whether two segments differ in speed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from uptake.config import DEFAULT_RULES, TIER_NAMES, TRIAL_SEGMENT, TierRules
from uptake.functions.columns import PAIR, days_between, week_start
from uptake.operators.grains import days_up_to, latest_day, pair_window
from uptake.operators.history import tier_history_from_days, time_to_tier_from_history


@F.pandas_udf(DoubleType())
def _chance_of_chi_square(values: pd.Series) -> pd.Series:
    """The chance that a chi-square variable with one degree of freedom is at least as large as each value."""
    return values.map(lambda x: None if pd.isna(x) else math.erfc(math.sqrt(x / 2)))


def speed_test_from_days(daily: DataFrame, users: DataFrame, paid_segment: str = "paid",
                         rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature: the log-rank test of whether trial and paid users become power users equally fast.

    Pairs that are no power users yet count as at risk for as long as they have
    been followed, up to the latest day of ``daily``.  ``trial_expected`` is the
    number of trial pairs that would have become power users if both segments
    were equally fast.  Pairs are counted per duration first, so the running
    sums cover one row per feature and day.
    """
    days, last = days_up_to(daily)
    pairs = time_to_tier_from_history(tier_history_from_days(days, rules))
    segments = users.where(F.col("user_type").isin(TRIAL_SEGMENT, paid_segment)).select(
        "user_id", (F.col("user_type") == TRIAL_SEGMENT).alias("trial"))
    reached = F.col("days_to_power_user")
    durations = pairs.join(segments, "user_id").select(
        "feature", "trial", reached.isNotNull().alias("power"),
        F.coalesce(reached, days_between(last, "first_use_date")).alias("day"))
    counts = durations.groupBy("feature", "day").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("trial").alias("trial_pairs"), F.count_if("power").alias("d"),
        F.count_if(F.col("power") & F.col("trial")).alias("trial_reached"))
    from_day = Window.partitionBy("feature").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumns({"n": F.sum("pairs").over(from_day), "m": F.sum("trial_pairs").over(from_day)})
    share = F.col("m") / F.col("n")
    spread = F.when(F.col("n") > 1, F.col("d") * share * (1 - share) * (F.col("n") - F.col("d")) / (F.col("n") - 1)).otherwise(0.0)
    totals = at_risk.groupBy("feature").agg(
        F.sum("trial_pairs").alias("trial_pairs"), F.sum("trial_reached").alias("trial_reached"),
        F.sum(F.col("d") * share).alias("trial_expected"), F.sum("pairs").alias("pairs"), F.sum("d").alias("reached"),
        F.sum(spread).alias("v"))
    both = (F.col("trial_pairs") > 0) & (F.col("trial_pairs") < F.col("pairs")) & (F.col("reached") > 0)
    difference = F.col("trial_reached") - F.col("trial_expected")
    tested = totals.where(both).withColumn("chi_square", F.when(F.col("v") > 0, difference * difference / F.col("v")))
    return tested.select(
        "feature", "trial_pairs", "trial_reached", "trial_expected", (F.col("pairs") - F.col("trial_pairs")).alias("paid_pairs"),
        (F.col("reached") - F.col("trial_reached")).alias("paid_reached"), "chi_square",
        _chance_of_chi_square("chi_square").alias("p_value"))


def weekly_steps(daily: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """``feature, from_rank, to_rank, steps``: how often pairs went from one week's closing tier to the next week's.

    A pair keeps its tier in weeks without use, up to the latest week of
    ``daily``.  Those weeks are counted from the dates, not written out.
    """
    closing = tier_history_from_days(daily, rules).groupBy(*PAIR, week_start("event_date").alias("week")).agg(
        F.max_by("tier_rank", "event_date").alias("rank"))
    w = pair_window("week")
    until = F.coalesce(F.lead("week").over(w), week_start(latest_day(daily)))
    stays = closing.select("feature", "rank", F.lead("rank").over(w).alias("next_rank"),
                           F.floor(F.datediff(until, "week") / 7).alias("weeks"))
    moves = F.col("next_rank").isNotNull()
    counted = stays.select("feature", F.inline(F.array(
        F.struct(F.col("rank").alias("from_rank"), F.col("rank").alias("to_rank"),
                 (F.col("weeks") - moves.cast("long")).alias("steps")),
        F.struct(F.col("rank").alias("from_rank"), F.col("next_rank").alias("to_rank"), moves.cast("long").alias("steps")))))
    return counted.where(F.col("steps") > 0).groupBy("feature", "from_rank", "to_rank").agg(F.sum("steps").alias("steps"))


def chances(steps: np.ndarray, weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """From counted steps between states, the last of which is the goal: for each state the chance of
    being at the goal after ``weeks`` steps, and the mean steps until first there (NaN if not certain)."""
    n, totals = len(steps), steps.sum(axis=1)
    moves = np.where(totals[:, None] > 0, steps / np.maximum(totals, 1)[:, None], np.eye(n))
    later = np.linalg.matrix_power(moves, weeks)[:, -1]
    # Which states can be reached without passing the goal, and from which of those the goal can be.
    reach = (moves > 0) | np.eye(n, dtype=bool)
    reach[-1] = np.arange(n) == n - 1
    reach = np.linalg.matrix_power(reach.astype(np.int64), n) > 0
    certain = np.array([reach[reach[state], -1].all() for state in range(n - 1)])
    mean = np.full(n, np.nan)
    inside = np.flatnonzero(certain)
    mean[inside] = np.linalg.solve(np.eye(len(inside)) - moves[np.ix_(inside, inside)], np.ones(len(inside)))
    return later, mean


def tier_outlook_from_days(daily: DataFrame, weeks: int = 12, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Per feature and tier below power user: how likely and how soon its users become power users.

    The shares of weekly steps between tiers are taken to hold in all future
    weeks (a Markov chain).  A tier that no step leaves is kept for ever.
    ``expected_weeks`` is null where becoming a power user is not certain.
    """
    def look_ahead(group: pd.DataFrame) -> pd.DataFrame:
        steps = np.zeros((len(TIER_NAMES), len(TIER_NAMES)))
        steps[group["from_rank"] - 1, group["to_rank"] - 1] = group["steps"]
        later, mean = chances(steps, weeks)
        held = [i for i in range(len(TIER_NAMES) - 1) if steps[i].any()]
        return pd.DataFrame({"feature": group["feature"].iloc[0], "tier": [TIER_NAMES[i] for i in held],
                             "steps": steps[held].sum(axis=1).astype(np.int64), f"power_user_{weeks}w_pct": 100 * later[held],
                             "expected_weeks": [None if np.isnan(m) else m for m in mean[held]]})

    # At most sixteen rows per feature.
    return weekly_steps(daily, rules).groupBy("feature").applyInPandas(
        look_ahead, f"feature string, tier string, steps long, power_user_{weeks}w_pct double, expected_weeks double")
