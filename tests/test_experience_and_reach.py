"""Tiers at the time of events, repaired feature names, live sessions and reach, against plain loops over small inputs."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from tests.builders import events, weekly_uses
from tests.compare import assert_same_rows, rows_of
from uptake.config import TIER_NAMES
from uptake.operators import experience, history, sessions, spelling
from uptake.plans import reach, reports, runs
from uptake.sources import schemas
from uptake.streaming import jobs

D = dt.date.fromisoformat


def made_up_events(seed, n=1500):
    """Uses by a few users over months, in bursts, so that tiers rise and fall."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.datetime(2021, 1, 4) + dt.timedelta(days=int(rnd.triangular(0, 120, 20)), seconds=rnd.randrange(86400))
        rows.append((f"u{rnd.randrange(6)}", rnd.choice("abcd"), str(day)))
    return rows + rows[:40]


def test_every_event_has_the_tiers_of_its_day(spark):
    ev = events(spark, made_up_events(1))
    log = history.tier_change_log(ev).collect()

    def held(user, day, feature=None):
        return [TIER_NAMES.index(r.tier) for r in log if r.user_id == user and feature in (None, r.feature)
                and r.valid_from <= day and (r.valid_to is None or day < r.valid_to)]

    expected = Counter()
    for e in ev.collect():
        day = e.event_time.date()
        (own,) = held(e.user_id, day, e.feature)
        expected[e.user_id, e.feature, e.event_time, TIER_NAMES[own], TIER_NAMES[max(held(e.user_id, day))]] += 1
    found = experience.events_with_tier(ev)
    assert Counter(map(tuple, found.collect())) == expected
    assert len({key[3:] for key in expected}) > 5
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_highest_tier_can_fall(spark):
    # 24 uses over 3 weeks are regular; the 25th makes the pair occasional again.
    rows = weekly_uses("u", "f", "2021-01-04", [8, 8, 8]) + [("u", "f", "2021-01-19 09:00:00"), ("u", "g", "2021-01-20 09:00:00")]
    found = {(r.feature, str(r.event_time.date())): (r.tier, r.highest_tier)
             for r in experience.events_with_tier(events(spark, rows)).collect()}
    assert found["f", "2021-01-18"] == ("regular", "regular")
    assert found["f", "2021-01-19"] == ("occasional", "occasional")
    assert found["g", "2021-01-20"] == ("first_use", "occasional")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_repairs_equal_comparing_all_names(spark, max_distance):
    catalog = ["search", "bulk_edit", "export", "report", "reports", "ab", "é🙂x", "Mixed"]
    rnd = random.Random(7)
    values = {"", "a", "ABC", "EXPORT", "bulk-edit", "search ", "search\xa0", "mixed", "É🙂x", "e🙂x", "x" * 5000, "reporting", "repor"}
    for name in catalog * 40:
        letters = list(name)
        for _ in range(rnd.randint(0, 4)):
            at, how = rnd.randrange(len(letters) + 1), rnd.randrange(3)
            letters[at:at + (how > 0)] = [rnd.choice("abeEst 🙂")] if how < 2 else []
        values.add("".join(letters))
    lower = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())
    expected = {}
    for value in values - set(catalog):
        distances = sorted((edits(value.translate(lower), name.translate(lower)), name) for name in catalog)
        if distances[0][0] <= max_distance and distances[1][0] > distances[0][0]:
            expected[value] = distances[0][1]
    listed = spark.createDataFrame([(name, None, None) for name in catalog], schemas.FEATURE_CATALOG)
    ev = spark.createDataFrame([("u", value, "engagement", None) for value in [*values, *catalog] * 2], schemas.EVENTS)
    repairs = spelling.feature_repairs(ev, listed, max_distance)
    assert {r.raw_feature: r.feature for r in repairs.collect()} == expected
    repaired = spelling.repaired_events(ev, repairs)
    assert all(r.feature == expected.get(r.raw_feature, r.raw_feature) for r in repaired.collect())
    assert repaired.count() == ev.count() and spelling.feature_repairs(repaired, listed, max_distance).where(
        "feature != raw_feature").join(repaired.select("feature"), "feature", "left_anti").count() == 0


def test_repaired_log_of_an_export(spark, odd_dir, scratch):
    log = reports.repaired_feature_log(spark, odd_dir, scratch)
    assert log.count() == reports.load_feature_events(spark, odd_dir).count()
    found = {r.raw_feature: r.feature for r in log.select("raw_feature", "feature").distinct().collect()}
    assert found["search"] == "search" and found.get("EXPORT", "export") == "export"
    assert spark.read.parquet(os.path.join(scratch, "rejected_events")).count() > 0


def test_sessions_do_not_depend_on_the_order_of_arrival(spark, scratch):
    rows = made_up_events(3, 900) + [("u1", "a", "1970-01-01 00:10:00"), ("u1", "a", "2021-01-20 23:50:00"),
                                     ("u1", "b", "2021-01-21 00:10:00")]
    random.Random(4).shuffle(rows)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for part in range(4):
        texts = [(u, f, "engagement", t) for u, f, t in rows[part::4]]
        spark.createDataFrame(texts, schemas.RAW_EVENTS).coalesce(1).write.mode("append").parquet(source)
        jobs.run_user_sessions(spark, source, out, gap_minutes=600)
        so_far = [r for p in range(part + 1) for r in rows[p::4]]
        assert_same_rows(rows_of(jobs.user_sessions_table(spark, out)),
                         rows_of(sessions.user_sessions(events(spark, so_far), gap_minutes=600)))


def test_live_sessions_of_an_export(spark, odd_dir):
    assert_same_rows(rows_of(runs.streaming_user_sessions(spark, odd_dir)), rows_of(reports.user_sessions(spark, odd_dir)))


def _exact(rows, first, last):
    uses, users = Counter(), defaultdict(set)
    for user, feature, time in rows:
        if first <= time[:10] <= last:
            uses[feature] += 1
            users[feature].add(user)
    return {feature: (n, len(users[feature])) for feature, n in uses.items()}


def test_reach_of_any_range_as_files_come_and_change(spark, scratch):
    rnd = random.Random(5)
    rows = [(f"u{int(rnd.triangular(0, 30_000, 0))}", rnd.choice("aab"), str(dt.datetime(2021, 1, 1) + dt.timedelta(days=rnd.randrange(60))))
            for _ in range(60_000)] + [("u1", "rare", "2021-01-09 10:00:00")] * 3
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    os.makedirs(source)

    def write(part, name):
        """Put rows into one file of the export, in place of what it held."""
        folder = os.path.join(scratch, f"{name}-{len(part)}")
        texts = [(u, f, "engagement", t) for u, f, t in part]
        spark.createDataFrame(texts, schemas.RAW_EVENTS).coalesce(1).write.parquet(folder)
        (file,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.replace(os.path.join(folder, file), os.path.join(source, f"{name}.parquet"))

    ranges = [("2021-01-01", "2021-03-01"), ("2021-01-09", "2021-01-09"), (D("2021-01-20"), D("2021-02-10")),
              ("2021-01-09", "2021-01-09"), ("2021-02-01", "2021-01-01"), ("1999-01-01", "2000-01-01")]

    def check(current):
        reach.update_summary(spark, source, out)
        found = defaultdict(dict)
        for r in reach.reach(reach.read_summary(spark, out), ranges).collect():
            found[str(r.from_date), str(r.to_date)][r.feature] = (r.uses, r.users_estimate)
        for first, last in {(str(a), str(b)) for a, b in ranges}:
            exact = _exact(current, first, last)
            assert {f: n for f, (n, _) in found[first, last].items()} == {f: n for f, (n, _) in exact.items()}
            for feature, (_, users) in exact.items():
                assert abs(found[first, last][feature][1] - users) <= (2 if users < 100 else 0.02 * users)

    write(rows[:40_000], "first")
    check(rows[:40_000])
    write(rows[40_000:], "second")
    check(rows)
    check(rows)
    write(rows[:10_000], "first")
    check(rows[:10_000] + rows[40_000:])


def test_reach_of_recent_days(spark, small_dir):
    found = {(str(r.from_date), str(r.to_date)) for r in runs.reach_for_date_range(spark, small_dir).collect()}
    assert len(found) == 3 and len({last for _, last in found}) == 1
