"""Tunable thresholds of the adoption model, with the standard values as defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Tier labels in rank order: rank 1 is first_use, rank 4 is power_user.
TIER_NAMES = ("first_use", "occasional", "regular", "power_user")

# The three levels a pair can reach after its first use.
LEVELS = ("occasional", "regular", "power_user")

# Widths, in rows or days, of the moving means.
ROLLING_WIDTHS = (3, 7, 14)

# Label for events whose user has no account row.
UNKNOWN_SEGMENT = "unknown"

# Segment whose conversion to power user is reported.
TRIAL_SEGMENT = "trial"


@dataclass(frozen=True)
class TierRules:
    """Thresholds of the tier rule.

    A pair is ``first_use`` below ``occasional_uses`` uses; ``occasional``
    below ``regular_uses`` uses or below ``regular_weeks`` active weeks;
    ``regular`` below ``power_uses`` uses; ``power_user`` with at least
    ``power_weeks`` active weeks; otherwise (many uses packed into few
    weeks) it falls back to ``occasional``.
    """

    occasional_uses: int = 3
    regular_uses: int = 10
    power_uses: int = 25
    regular_weeks: int = 3
    power_weeks: int = 5


DEFAULT_RULES = TierRules()
