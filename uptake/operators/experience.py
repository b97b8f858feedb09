"""The tier that users hold when they use the product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.config import DEFAULT_RULES, TierRules
from uptake.functions.columns import PAIR, event_date, rank_of_tier, tier_name
from uptake.operators.history import tier_history


def standing_by_day(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """``user_id, feature, event_date, tier, highest_tier`` for every active day of every pair.

    A pair keeps its tier on days without use, so a user's highest tier can come
    from any feature used before.  Each change of a pair's tier moves it from one
    count of the user's features per tier to another; the running counts give
    the highest tier of a day without looking through the other features.
    """
    history = tier_history(events, rules)
    so_far = Window.partitionBy("user_id").orderBy("event_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(rank_of_tier("previous_tier"), F.lit(0))
    held = [F.sum((F.col("tier_rank") == rank).cast("int") - (before == rank).cast("int")).over(so_far) > 0
            for rank in (4, 3, 2)]
    highest = F.when(held[0], 4).when(held[1], 3).when(held[2], 2).otherwise(1)
    return history.select(*PAIR, "event_date", "tier", tier_name(highest).alias("highest_tier"))


def events_with_tier(events: DataFrame, rules: TierRules = DEFAULT_RULES) -> DataFrame:
    """Every event with its pair's tier on that day, and the highest tier its user held then in any feature.

    Tiers take in all events of the day, and none of later days.  As every
    event falls on an active day of its pair, the lookup of the tier valid at
    that time is an equal-key join with the days.
    """
    days = standing_by_day(events, rules)
    dated = events.select(*PAIR, "event_time", event_date("event_time").alias("event_date"))
    return dated.join(days, [*PAIR, "event_date"]).select(*PAIR, "event_time", "tier", "highest_tier")
