"""Hand-computed answers for sessions, feature order, tier changes, launches and mapped tables."""

import datetime as dt

import pytest

from tests.builders import events, uses_over_weeks, weekly_uses
from uptake.config import DEFAULT_RULES, TierRules
from uptake.operators import history, onboarding, series, sessions, tiers
from uptake.operators.grains import daily_counts
from uptake.plans import reports
from uptake.sources import schemas, warehouse

D = dt.date.fromisoformat


def test_sessions_end_after_a_long_pause(spark):
    rows = [("u", "a", "2021-01-04 23:50:00"), ("u", "b", "2021-01-05 00:20:00"), ("u", "b", "2021-01-05 00:20:00"),
            ("u", "a", "2021-01-05 00:50:01"), ("v", "a", "2021-01-05 00:30:00")]
    got = {(r.user_id, str(r.session_start), str(r.session_end), r.uses, r.features_used)
           for r in sessions.user_sessions(events(spark, rows)).collect()}
    assert got == {("u", "2021-01-04 23:50:00", "2021-01-05 00:20:00", 3, 2),
                   ("u", "2021-01-05 00:50:01", "2021-01-05 00:50:01", 1, 1),
                   ("v", "2021-01-05 00:30:00", "2021-01-05 00:30:00", 1, 1)}
    days_apart = sessions.user_sessions(events(spark, [("u", "a", "2021-01-04 10:00:00"), ("u", "a", "2021-01-07 10:00:00")]),
                                        gap_minutes=3 * 24 * 60)
    assert [r.uses for r in days_apart.collect()] == [2]


def test_next_feature(spark):
    rows = [("u", "a", "2021-01-04 10:00:00"), ("u", "b", "2021-01-06 10:00:00"), ("u", "a", "2021-01-09 10:00:00"),
            ("v", "b", "2021-01-09 10:00:00"), ("v", "a", "2021-01-09 10:00:00"), ("w", "a", "2021-01-01 10:00:00")]
    got = {tuple(r) for r in onboarding.next_feature_adopted(events(spark, rows)).collect()}
    assert got == {("a", "b", 2, 66.7, 1.0), ("a", None, 1, 33.3, None), ("b", None, 2, 100.0, None)}


def test_changed_tier_rules(spark):
    ev = events(spark, uses_over_weeks("p", "f", 25, 5) + uses_over_weeks("q", "f", 3, 1) + uses_over_weeks("r", "f", 1, 1))
    proposed = TierRules(occasional_uses=4, power_uses=40)
    assert {tuple(r) for r in tiers.tier_rule_impact(ev, proposed).collect()} == {
        ("f", "power_user", "regular", 1), ("f", "occasional", "first_use", 1), ("f", "first_use", "first_use", 1)}
    assert all(r.current_tier == r.proposed_tier for r in tiers.tier_rule_impact(ev, DEFAULT_RULES).collect())


def test_momentum_turns(spark):
    rows = [("u", "f", f"2021-01-{day:02} 10:00:00") for day, n in enumerate([2, 2, 4, 1, 1, 5], 1) for _ in range(n)]
    got = [tuple(r)[2:] for r in series.usage_momentum_shifts(events(spark, rows), 1, 3).orderBy("event_date").collect()]
    assert got == [(D("2021-01-04"), "down", 1.0, 2.33), (D("2021-01-06"), "up", 5.0, 2.33)]
    with pytest.raises(ValueError):
        series.usage_momentum_shifts(events(spark, rows), 3, 3)


def test_power_user_curve_counts_open_pairs(spark):
    # Two pairs become power users on days 28 and 35; one is followed for 30 days, one for 42.
    rows = (weekly_uses("a", "f", "2021-01-04", [5, 5, 5, 5, 5]) + weekly_uses("b", "f", "2021-01-04", [5, 5, 5, 5, 1, 4])
            + [("c", "f", "2021-01-16 10:00:00"), ("d", "f", "2021-01-04 10:00:00"), ("d", "f", "2021-02-15 10:00:00")])
    got = history.time_to_power_user_curve_from_days(daily_counts(events(spark, rows))).orderBy("day").collect()
    assert [tuple(r)[:4] for r in got] == [("f", 28, 4, 1), ("f", 35, 2, 1)]
    assert [r.reached_pct for r in got] == pytest.approx([25.0, 62.5])


def test_launch_weeks(spark):
    rows = [("u", "new", "2021-01-01 10:00:00"), ("v", "new", "2021-01-11 10:00:00"), ("w", "old", "2021-01-24 10:00:00")]
    catalog = spark.createDataFrame([("new", "", D("2021-01-04")), ("silent", "", D("2021-01-18")), ("planned", "", None),
                                     ("late", "", D("2021-01-19"))], schemas.FEATURE_CATALOG)
    found = history.feature_launch_adoption(events(spark, rows), catalog).collect()
    first = sorted((r.feature, r.weeks_since_launch, r.cumulative_users) for r in found if r.level == "first_use")
    assert first == [("new", 0, 1), ("new", 1, 2), ("new", 2, 2), ("silent", 0, 0)]
    assert all(r.cumulative_users == 0 for r in found if r.level != "first_use")


def test_tables_with_other_column_names(spark):
    time = dt.datetime(2021, 1, 4, 10)
    table = spark.createDataFrame([(7, " A", time, "x"), (7, " A", time, "y"), (None, "b", time, "x"), (8, None, time, "x")],
                                  "who long, what string, at timestamp_ntz, kind string")
    mapping = warehouse.EventMapping("who", "what", "at", ("kind", "x"))
    assert [tuple(r) for r in warehouse.mapped_events(table, mapping).collect()] == [("7", " A", "engagement", time)]


def test_csv_import_keeps_every_character(spark, scratch):
    # Made-up export with awkward but legal fields.
    with open(f"{scratch}/events.csv", "w", newline="") as out:
        out.write('user_id,feature,event_type,event_time\n'
                  'u,"a, ""v2""\nend ",use,2021-01-04 10:00:00\n u ,\\é\\,,2021-01-04 11:00:00\n,x,use,2021-01-04 10:00:00\n')
    got = {(r.user_id, r.feature, r.event_type) for r in reports.import_csv_events(spark, f"{scratch}/events.csv").collect()}
    assert got == {("u", 'a, "v2"\nend ', "use"), (" u ", "\\é\\", None)}
