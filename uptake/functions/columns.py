"""Column expressions.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.config import DEFAULT_RULES, TIER_NAMES, TierRules

# A pair is one (user_id, feature); most operators group or window on it.
PAIR = ("user_id", "feature")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts) -> Column:
    """Calendar date of a timestamp without zone; independent of the session zone."""
    return F.to_date(_col(ts))


def week_start(day) -> Column:
    """Monday on or before the given date (weeks start on Monday)."""
    return F.trunc(_col(day), "week")


def tier_rank(uses, weeks, rules: TierRules = DEFAULT_RULES) -> Column:
    """Numeric tier 1-4 from total uses and distinct active weeks.

    Conditions are tested in order, so 25+ uses in 3-4 weeks falls through
    to ``occasional`` (rank 2).
    """
    u, w = _col(uses), _col(weeks)
    return (
        F.when(u < rules.occasional_uses, F.lit(1))
        .when((u < rules.regular_uses) | (w < rules.regular_weeks), F.lit(2))
        .when(u < rules.power_uses, F.lit(3))
        .when(w >= rules.power_weeks, F.lit(4))
        .otherwise(F.lit(2))
        .cast("long")
    )


def tier_name(rank) -> Column:
    """Tier label for a rank 1-4; NULL for a NULL rank."""
    r = _col(rank)
    expr = None
    for i, t in enumerate(TIER_NAMES, start=1):
        expr = F.when(r == i, F.lit(t)) if expr is None else expr.when(r == i, F.lit(t))
    return expr


def rank_of_tier(name) -> Column:
    """Rank 1-4 of a tier label; NULL for other strings."""
    c = _col(name)
    expr = None
    for i, t in enumerate(TIER_NAMES, start=1):
        expr = F.when(c == t, F.lit(i)) if expr is None else expr.when(c == t, F.lit(i))
    return expr.cast("long")


def pct(num, den, decimals: int = 1) -> Column:
    """``round(100 * num / den, decimals)`` in double precision, NULL when ``den`` is 0.

    Evaluated left to right (100 * num first), halves rounded away from zero.
    """
    return F.round(F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den)), decimals)


def ratio_pct(num, den, decimals: int = 1) -> Column:
    """``round(100 * (num / den), decimals)``: the ratio first, then scaled."""
    return F.round(F.lit(100.0) * F.try_divide(_col(num).cast("double"), _col(den)), decimals)


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` as a long."""
    return F.datediff(_col(later), _col(earlier)).cast("long")
