"""Random small event sets against a plain-Python computation of the same definitions."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import events
from uptake.operators import history, series, tiers

START = dt.date(2021, 1, 1)


def monday(d):
    return d - dt.timedelta(days=d.weekday())


def tier_of(uses, weeks):
    if uses < 3:
        return "first_use"
    if uses <= 9 or weeks < 3:
        return "occasional"
    if uses <= 24:
        return "regular"
    if weeks >= 5:
        return "power_user"
    return "occasional"


RANK = {"first_use": 1, "occasional": 2, "regular": 3, "power_user": 4}

event_rows = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["search", "export"]),
              st.integers(min_value=0, max_value=70), st.integers(min_value=1, max_value=6)),
    min_size=1, max_size=25,
)


def expand(rows):
    out = []
    for user, feature, day, n in rows:
        t = f"{START + dt.timedelta(days=day)} 12:00:00"
        out += [(user, feature, t)] * n
    return out


def brute(rows):
    per_pair = defaultdict(Counter)
    for user, feature, day, n in rows:
        per_pair[(user, feature)][START + dt.timedelta(days=day)] += n
    stats, ttt, dense = {}, {}, {}
    for key, days in per_pair.items():
        ordered = sorted(days)
        weeks = {monday(d) for d in ordered}
        total = sum(days.values())
        stats[key] = (total, len(ordered), len(weeks), tier_of(total, len(weeks)))
        running, seen, firsts = 0, set(), {}
        for d in ordered:
            running += days[d]
            seen.add(monday(d))
            r = RANK[tier_of(running, len(seen))]
            for level in (2, 3, 4):
                if r >= level and level not in firsts:
                    firsts[level] = (d - ordered[0]).days
        ttt[key] = (firsts.get(2), firsts.get(3), firsts.get(4))
        by_week = Counter()
        for d in ordered:
            by_week[monday(d)] += days[d]
        w, last, series_ = monday(ordered[0]), monday(ordered[-1]), []
        while w <= last:
            series_.append(by_week.get(w, 0))
            w += dt.timedelta(days=7)
        dense[key] = series_
    return stats, ttt, dense


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=event_rows)
def test_pairs_tiers_and_series_match_brute_force(spark, rows):
    ev = events(spark, expand(rows))
    stats, ttt, dense = brute(rows)
    got_stats = {(r.user_id, r.feature): (r.total_uses, r.active_days, r.active_weeks, r.adoption_tier)
                 for r in tiers.adoption_tiers(ev).collect()}
    assert got_stats == stats
    got_ttt = {(r.user_id, r.feature): (r.days_to_occasional, r.days_to_regular, r.days_to_power_user)
               for r in history.time_to_tier(ev).collect()}
    assert got_ttt == ttt
    got_dense = defaultdict(list)
    for r in series.dense_weekly_trend(ev).orderBy("user_id", "feature", "week_start").collect():
        got_dense[(r.user_id, r.feature)].append(r.uses_this_week)
    assert dict(got_dense) == dense
