"""Display order of the main reports.

Reports are written and returned unordered: a global sort is a range
shuffle of the whole result, which tables do not need.  When rows are shown
to people, ``in_report_order`` applies each report's customary order, with
ties broken by user and feature so that the order is total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.columns import rank_of_tier


def _orders() -> dict[str, list[Column]]:
    return {
        "first_use_summary": [F.col("feature"), F.desc("total_lifetime_uses"), F.col("user_id")],
        "weekly_usage": [F.col("user_id"), F.col("feature"), F.col("week_start")],
        "weekly_trend": [F.col("user_id"), F.col("feature"), F.col("week_start")],
        "rolling_usage": [F.col("user_id"), F.col("feature"), F.col("event_date")],
        # Highest tier first within a feature; the tier rank itself is not a column of the report.
        "adoption_tiers": [F.col("feature"), rank_of_tier("adoption_tier").desc(), F.desc("total_uses"),
                           F.col("user_id")],
        "adoption_funnel": [F.desc_nulls_last("pct_to_power_user"), F.col("feature")],
    }


def in_report_order(df: DataFrame, report: str) -> DataFrame:
    """``df`` sorted in the customary order of ``report``."""
    orders = _orders()
    if report not in orders:
        raise ValueError(f"no display order for {report!r}; known: {sorted(orders)}")
    return df.orderBy(*orders[report])
