"""Column expressions shared by the operators: dates, tiers and rates."""

from uptake.functions.columns import (
    PAIR,
    event_date,
    pct,
    ratio_pct,
    tier_name,
    tier_rank,
    week_start,
)

__all__ = ["PAIR", "event_date", "pct", "ratio_pct", "tier_name", "tier_rank", "week_start"]
