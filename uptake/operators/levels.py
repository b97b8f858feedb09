"""Days on which the use of a feature changed level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import event_date

SHORTEST_STRETCH = 7


def best_cuts(uses: np.ndarray, shortest: int = SHORTEST_STRETCH) -> list[int]:
    """Where the stretches of level use begin, by dynamic programming over all possible cuts.

    With ``y`` the square roots of the daily uses, which steadies their spread,
    a stretch costs the squared distance of ``y`` from its mean, and each
    stretch after the first costs ``4 * v * ln(n)``, with ``v`` half the mean
    squared step from day to day.
    """
    n = len(uses)
    if n < 2 * shortest:
        return [0]
    y = np.sqrt(uses.astype(np.float64))
    penalty = 4 * np.mean(np.diff(y) ** 2) / 2 * math.log(n)
    sums, squares = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y * y)])
    # For each number of days: the lowest cost, its number of stretches, and where the last stretch begins.
    cost, count, begin = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        starts = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = cost[starts] + np.maximum(spread, 0) + penalty
        # Rounding must not make equal costs differ.
        close = np.flatnonzero(totals <= totals.min() + 1e-9 * (1 + squares[end]))
        best = close[np.argmin(count[close])]
        cost[end], count[end], begin[end] = totals[best], count[best] + 1, best
    cuts, at = [], n
    while at:
        at = int(begin[at])
        cuts.append(at)
    return cuts[::-1]


def usage_levels(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per launched feature: the stretches of days with level use, from its launch to the latest event date.

    Returns ``feature, from_date, to_date, mean_daily_uses``.  Days without use
    count as 0.  Features without a launch date, or launched later, have no row.
    """
    counts = events.groupBy("feature", event_date("event_time").alias("event_date")).agg(F.count(F.lit(1)).alias("uses"))
    last = counts.select(F.max("event_date")).scalar()
    launched = catalog.select("feature", "launched_on", last.alias("last")).where(F.col("launched_on") <= F.col("last"))
    days = launched.join(counts.where(F.col("event_date").isNotNull()), "feature", "left").select(
        "feature", "launched_on", "last", F.datediff("event_date", "launched_on").alias("day"), "uses")

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        first, last = group["launched_on"].iloc[0], group["last"].iloc[0]
        uses = np.zeros((last - first).days + 1)
        inside = group[group["day"] >= 0]
        uses[inside["day"].astype(int)] = inside["uses"]
        begins = best_cuts(uses)
        ends = [*begins[1:], len(uses)]
        return pd.DataFrame({
            "feature": group["feature"].iloc[0], "from_date": [first + dt.timedelta(days=b) for b in begins],
            "to_date": [first + dt.timedelta(days=e - 1) for e in ends],
            "mean_daily_uses": [uses[b:e].mean() for b, e in zip(begins, ends)]})

    # One row per feature and day.
    return days.groupBy("feature").applyInPandas(cut, "feature string, from_date date, to_date date, mean_daily_uses double")
