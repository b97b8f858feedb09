"""Hand-worked answers for reports on pairs, each with one argument that is not the default."""

import datetime as dt

from tests.builders import events, uses_over_weeks, weekly_uses
from uptake.operators import activity, funnel, tiers

D = dt.date.fromisoformat


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def heavy_users(spark):
    """30 and 25 uses over five weeks, twice 26 uses within two weeks, and one late use."""
    return events(spark, uses_over_weeks("top", "f", 30, 5) + uses_over_weeks("steady", "f", 25, 5)
                  + uses_over_weeks("burst", "f", 26, 2) + uses_over_weeks("burst2", "f", 26, 2) + [("late", "f", "2021-02-10 10:00:00")])


def test_pair_flags(spark):
    assert rows_of(tiers.pair_flags(heavy_users(spark), as_of="2021-02-05")) == {
        ("top", "f", 32, "power_user", 0, 1), ("steady", "f", 32, "power_user", 0, 0),
        ("burst", "f", 32, "occasional", 1, 0), ("burst2", "f", 32, "occasional", 1, 0)}
    latest = {r.user_id: r.days_since_first_use for r in tiers.pair_flags(heavy_users(spark)).collect()}
    assert latest["top"] == 37 and latest["late"] == 0


def test_top_users_keep_ties(spark):
    assert rows_of(tiers.top_users_per_feature(heavy_users(spark), k=2)) == {
        ("f", "top", 30, "power_user", 1), ("f", "burst", 26, "occasional", 2), ("f", "burst2", 26, "occasional", 2)}


def test_co_adoption_at_a_lower_tier(spark):
    ev = events(spark, uses_over_weeks("a", "f", 25, 5) + uses_over_weeks("a", "g", 10, 3) + uses_over_weeks("b", "f", 12, 3)
                + uses_over_weeks("b", "g", 9, 3))
    assert rows_of(funnel.co_adoption(ev, "regular")) == {("f", "g", 2, 1, 50.0), ("g", "f", 1, 1, 100.0)}
    assert rows_of(funnel.co_adoption(ev)) == set()


def test_dropoff_after_the_first_day(spark):
    ev = events(spark, weekly_uses("a", "f", "2021-01-04", [1]) + weekly_uses("b", "f", "2021-01-04", [3])
                + weekly_uses("c", "f", "2021-01-04", [1, 1]))
    assert rows_of(funnel.first_use_dropoff(ev)) == {("f", 3, 2, 2, 66.7, 66.7)}


def test_weeks_at_risk_must_have_ended(spark):
    ev = events(spark, weekly_uses("u", "f", "2021-01-04", [1, 2, 0, 3, 0, 4]))
    skipped = ("u", "f", D("2021-01-11"), 2, D("2021-01-25"))
    assert rows_of(activity.at_risk_weeks(ev, "2021-02-07")) == {skipped, ("u", "f", D("2021-01-25"), 3, None)}
    assert rows_of(activity.at_risk_weeks(ev, "2021-02-06")) == {skipped}


def test_churn_starts_with_the_last_idle_day(spark):
    ev = events(spark, uses_over_weeks("u", "f", 10, 3) + uses_over_weeks("v", "f", 9, 3))
    assert rows_of(activity.churn_signal(ev, "2021-02-01")) == {("u", "f", "regular", D("2021-01-18"), 14)}
    assert rows_of(activity.churn_signal(ev, "2021-02-01", idle_days=15)) == set()
