"""Small canonical inputs built inside the tests."""

from __future__ import annotations

import datetime as dt

from uptake.sources import schemas


def events(spark, rows):
    """Canonical events from ``(user_id, feature, 'YYYY-MM-DD HH:MM:SS')`` tuples."""
    data = [(u, f, "engagement", dt.datetime.fromisoformat(t)) for u, f, t in rows]
    return spark.createDataFrame(data, schemas.EVENTS)


def users(spark, rows):
    """Canonical users from ``(user_id, user_type, 'YYYY-MM-DD' or None)`` tuples."""
    data = [(u, t, dt.date.fromisoformat(d) if d else None) for u, t, d in rows]
    return spark.createDataFrame(data, schemas.USERS)


def weekly_uses(user, feature, first_monday, counts):
    """Rows for ``counts[i]`` uses on the Monday ``i`` weeks after ``first_monday`` (0 = inactive week)."""
    start = dt.date.fromisoformat(first_monday)
    rows = []
    for i, n in enumerate(counts):
        day = start + dt.timedelta(days=7 * i)
        rows += [(user, feature, f"{day} 10:00:00")] * n
    return rows


def uses_over_weeks(user, feature, uses, weeks, first_monday="2021-01-04"):
    """``uses`` events spread over ``weeks`` consecutive weeks (at least one per week)."""
    counts = [uses // weeks] * weeks
    for i in range(uses % weeks):
        counts[i] += 1
    return weekly_uses(user, feature, first_monday, counts)
