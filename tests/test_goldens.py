"""Small hand-made inputs with known answers: boundaries, gaps, ties and quirks."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import events, users, uses_over_weeks, weekly_uses
from uptake.functions.columns import tier_name, tier_rank, week_start
from uptake.operators import activity, funnel, history, series, tiers

D = dt.date.fromisoformat


def test_weekly_trend_of_one_pair(spark):
    ev = events(spark, weekly_uses("u1", "search", "2021-01-04", [3, 5, 4, 6, 5, 7]))
    rows = series.weekly_trend(ev).orderBy("week_start").collect()
    got = [(r.uses_this_week, r.cumulative_uses, r.prev_week_uses, r.next_week_uses, r.wow_delta,
            r.usage_trend, r.two_week_growth_streak) for r in rows]
    assert got == [
        (3, 3, 0, 5, 3, "new", 0),
        (5, 8, 3, 4, 2, "increasing", 1),
        (4, 12, 5, 6, -1, "decreasing", 0),
        (6, 18, 4, 5, 2, "increasing", 0),
        (5, 23, 6, 7, -1, "decreasing", 0),
        (7, 30, 5, 0, 2, "increasing", 0),
    ]
    ttt = history.time_to_tier(ev).first()
    assert (ttt.days_to_occasional, ttt.days_to_regular, ttt.days_to_power_user) == (0, 14, 35)


def test_tier_boundaries(spark):
    cases = [((1, 1), "first_use"), ((2, 2), "first_use"), ((3, 1), "occasional"), ((9, 9), "occasional"),
             ((10, 2), "occasional"), ((30, 1), "occasional"), ((25, 3), "occasional"), ((25, 4), "occasional"),
             ((10, 3), "regular"), ((24, 3), "regular"), ((24, 5), "regular"), ((25, 5), "power_user")]
    df = spark.createDataFrame([c[0] for c in cases], "uses long, weeks long")
    got = [r[0] for r in df.select(tier_name(tier_rank("uses", "weeks"))).collect()]
    assert got == [c[1] for c in cases]


def test_week_starts_on_monday(spark):
    times = ["2021-01-03 23:59:59", "2021-01-04 00:00:00", "2021-01-10 23:59:59", "2024-02-29 12:00:00"]
    df = events(spark, [("u", "f", t) for t in times])
    got = [r[0] for r in df.select(week_start(F.to_date("event_time"))).collect()]
    assert got == [D("2020-12-28"), D("2021-01-04"), D("2021-01-04"), D("2024-02-26")]


def gap_events(spark):
    rows = ([("u", "f", "2021-01-04 09:00:00")] * 10 + [("u", "f", "2021-01-05 09:00:00")] * 2
            + [("u", "f", "2021-01-20 09:00:00")] * 2 + [("u", "f", "2021-01-21 09:00:00")] * 4)
    return events(spark, rows)


def test_moving_means_use_active_days(spark):
    rows = series.rolling_usage(gap_events(spark)).orderBy("event_date").collect()
    assert [r.rolling_3day_avg for r in rows] == [10.0, 6.0, 4.67, 2.67]
    assert [r.rolling_7day_avg for r in rows] == [10.0, 6.0, 4.67, 4.5]
    assert [r.cumulative_uses for r in rows] == [10, 12, 14, 18]
    assert [r.above_rolling_avg for r in rows] == [1, 0, 0, 0]
    assert [r.daily_use_rank for r in rows] == [1, 3, 3, 2]


def test_calendar_means_count_empty_days(spark):
    rows = series.calendar_rolling_usage(gap_events(spark)).orderBy("event_date").collect()
    assert [r.calendar_7day_avg for r in rows] == [10.0, 6.0, 0.29, 0.86]


def test_gaps_in_weekly_views(spark):
    ev = gap_events(spark)
    summary = series.first_use_summary(ev).first()
    assert (summary.total_lifetime_uses, summary.active_days, summary.engagement_span_days) == (18, 4, 17)
    weekly = series.weekly_usage(ev).orderBy("week_start").collect()
    assert [(r.uses_this_week, r.week_number) for r in weekly] == [(12, 1), (6, 2)]
    dense = series.dense_weekly_trend(ev).orderBy("week_start").collect()
    assert [(r.uses_this_week, r.usage_trend) for r in dense] == [(12, "new"), (0, "decreasing"), (6, "increasing")]
    tier = tiers.adoption_tiers(ev).first()
    assert (tier.adoption_tier, tier.this_week_uses, tier.prev_week_uses, tier.wow_delta) == ("occasional", 6, 12, -6)
    assert series.calendar_week_over_week(ev).count() == 0


def test_rank_ties_and_percentiles(spark):
    rows = []
    for user, total in [("a", 1), ("b", 3), ("c", 3), ("d", 10), ("e", 25)]:
        rows += [(user, "f", "2021-01-04 10:00:00")] * total
    rows += [("lone", "g", "2021-01-04 10:00:00")]
    got = {r.user_id: (r.usage_rank_in_feature, r.usage_percentile)
           for r in tiers.adoption_tiers(events(spark, rows)).collect()}
    assert got == {"a": (4, 0.0), "b": (3, 25.0), "c": (3, 25.0), "d": (2, 75.0), "e": (1, 100.0), "lone": (1, 0.0)}
    lone = [r for r in tiers.adoption_tiers(events(spark, rows)).collect() if r.user_id == "lone"][0]
    assert (lone.prev_week_uses, lone.usage_trend) == (0, "new_this_week")


def funnel_input(spark):
    rows = (uses_over_weeks("u1", "search", 25, 5) + uses_over_weeks("u2", "search", 2, 1)
            + uses_over_weeks("u3", "search", 12, 3) + uses_over_weeks("u4", "search", 30, 1)
            + uses_over_weeks("u5", "search", 40, 6) + uses_over_weeks("u3", "export", 1, 1))
    people = [("u1", "trial", "2021-01-01"), ("u2", "trial", "2021-01-01"), ("u3", "paid", "2021-01-01"),
              ("u5", "enterprise", "2021-01-01")]
    return events(spark, rows), users(spark, people)


def test_funnel(spark):
    ev, us = funnel_input(spark)
    got = {r.feature: r for r in funnel.adoption_funnel(ev, us).collect()}
    s, e = got["search"], got["export"]
    assert (s.total_ever_used, s.reached_occasional, s.reached_regular, s.reached_power_user) == (5, 4, 3, 2)
    assert (s.pct_to_occasional, s.pct_to_regular, s.pct_to_power_user) == (80.0, 60.0, 40.0)
    assert (s.occasional_to_regular_pct, s.regular_to_power_pct) == (75.0, 66.7)
    assert (s.trial_users_total, s.trial_power_users, s.trial_to_power_pct) == (2, 1, 50.0)
    assert (s.avg_uses_power_user, s.avg_uses_regular, s.max_uses_any_user, s.power_user_rank) == (32.5, 12.0, 40, 1)
    assert (e.total_ever_used, e.reached_occasional, e.pct_to_power_user) == (1, 0, 0.0)
    assert (e.occasional_to_regular_pct, e.regular_to_power_pct, e.trial_to_power_pct) == (None, None, None)
    assert (e.avg_uses_power_user, e.avg_uses_regular, e.max_uses_any_user, e.power_user_rank) == (None, None, 1, 2)


def test_funnel_ignores_a_duplicated_user_row(spark):
    ev, us = funnel_input(spark)
    doubled = us.unionByName(us)
    from uptake.sources.raw import dedupe_users

    raw_doubled = doubled.select("user_id", "user_type", F.col("signup_date").cast("string").alias("signup_date"))
    a = sorted(map(tuple, funnel.adoption_funnel(ev, us).collect()))
    b = sorted(map(tuple, funnel.adoption_funnel(ev, dedupe_users(raw_doubled)).collect()))
    assert a == b


def test_demotion_is_kept_in_history_but_not_in_funnel(spark):
    ev = events(spark, weekly_uses("u", "f", "2021-01-04", [8, 8, 8, 1]))
    hist = history.tier_history(ev).orderBy("event_date").collect()
    assert [h.tier for h in hist] == ["occasional", "occasional", "regular", "occasional"]
    assert hist[-1].previous_tier == "regular"
    ttt = history.time_to_tier(ev).first()
    assert ttt.regular_date == D("2021-01-18") and ttt.power_user_date is None
    demoted = history.tier_demotions(ev).first()
    assert (demoted.highest_tier, demoted.highest_tier_date, demoted.current_tier) == ("regular", D("2021-01-18"), "occasional")
    fun = funnel.adoption_funnel(ev, users(spark, [("u", "trial", None)])).first()
    assert (fun.reached_occasional, fun.reached_regular) == (1, 0)
    log = history.tier_change_log(ev).orderBy("valid_from").collect()
    assert [(r.tier, r.valid_from, r.valid_to) for r in log] == [
        ("occasional", D("2021-01-04"), D("2021-01-18")),
        ("regular", D("2021-01-18"), D("2021-01-25")),
        ("occasional", D("2021-01-25"), None),
    ]


def test_numbering_handles_equal_times(spark):
    rows = [("u", "f", "2021-01-04 10:00:00")] * 3 + [("u", "f", "2021-01-04 09:00:00")]
    got = sorted((r.use_number, str(r.event_time)) for r in series.numbered_events(events(spark, rows)).collect())
    assert got == [(1, "2021-01-04 09:00:00"), (2, "2021-01-04 10:00:00"), (3, "2021-01-04 10:00:00"),
                   (4, "2021-01-04 10:00:00")]


def test_recent_trend_as_of(spark):
    rows = ([("u", "f", "2021-01-05 10:00:00")] * 2 + [("u", "f", "2021-01-12 10:00:00")] * 3
            + [("v", "f", "2021-01-13 10:00:00")])
    got = {r.user_id: (r.this_week_uses, r.last_week_uses, r.usage_trend)
           for r in activity.calendar_recent_trend(events(spark, rows), "2021-01-13").collect()}
    assert got == {"u": (3, 2, "increasing"), "v": (1, 0, "new")}


def test_empty_input_keeps_the_schema(spark):
    ev = events(spark, [])
    for df in (series.weekly_trend(ev), tiers.adoption_tiers(ev), series.rolling_usage(ev)):
        assert df.count() == 0 and len(df.columns) > 5


def test_display_orders(spark):
    from uptake.operators.ordering import in_report_order

    rows = (uses_over_weeks("p", "search", 25, 5) + uses_over_weeks("r", "search", 12, 3)
            + uses_over_weeks("o", "search", 30, 2) + uses_over_weeks("f", "search", 1, 1)
            + uses_over_weeks("x", "export", 3, 1))
    ev = events(spark, rows)
    ordered = [(r.feature, r.user_id) for r in in_report_order(tiers.adoption_tiers(ev), "adoption_tiers").collect()]
    # Power user, then regular, then the 30-use occasional pair ahead of first use.
    assert ordered == [("export", "x"), ("search", "p"), ("search", "r"), ("search", "o"), ("search", "f")]
    people = users(spark, [("p", "trial", None)])
    by_rate = [r.feature for r in in_report_order(funnel.adoption_funnel(ev, people), "adoption_funnel").collect()]
    assert by_rate == ["search", "export"]
