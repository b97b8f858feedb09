"""Levels of use against all possible cuts, and the usage cube against counting each scope."""

import datetime as dt
import math
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from tests.builders import events, users
from uptake.operators import activity, levels
from uptake.operators.grains import daily_counts
from uptake.plans import reports
from uptake.sources import schemas

D = dt.date.fromisoformat


def cost_of(uses, begins):
    y = [math.sqrt(u) for u in uses]
    v = sum((b - a) ** 2 for a, b in zip(y, y[1:])) / (len(y) - 1) / 2
    ends = [*begins[1:], len(y)]
    spread = sum(sum((x - sum(y[b:e]) / (e - b)) ** 2 for x in y[b:e]) for b, e in zip(begins, ends))
    return spread + 4 * v * math.log(len(y)) * (len(begins) - 1)


def all_cuts(n, shortest):
    @cache
    def ways(start):
        return [[start]] + [[start, *rest] for cut in range(start + shortest, n - shortest + 1) for rest in ways(cut)]
    return ways(0)


@pytest.mark.parametrize("seed", range(12))
def test_no_cut_costs_less(seed):
    rnd = np.random.default_rng(seed)
    uses = np.concatenate([rnd.poisson(level, rnd.integers(1, 12)) for level in rnd.choice([0, 3, 20, 60], 4)])
    found = levels.best_cuts(uses, 3)
    every = [begins for begins in all_cuts(len(uses), 3)] if len(uses) >= 6 else [[0]]
    assert found in every
    assert cost_of(uses, found) == pytest.approx(min(cost_of(uses, begins) for begins in every))


def test_level_use_is_one_stretch():
    assert levels.best_cuts(np.full(90, 25)) == [0] and levels.best_cuts(np.array([1, 90, 1])) == [0]
    assert levels.best_cuts(np.array([100] * 30 + [400] * 30)) == [0, 30]


def test_levels_of_launched_features(spark):
    rows = [("u", "new", f"{D('2021-01-04') + dt.timedelta(days=day)} 10:00:00") for day in range(28) for _ in range(1 if day < 14 else 30)]
    catalog = spark.createDataFrame([("new", "", D("2021-01-04")), ("silent", "", D("2021-01-30")), ("planned", "", None),
                                     ("late", "", D("2021-02-01"))], schemas.FEATURE_CATALOG)
    found = {tuple(r) for r in levels.usage_levels(events(spark, rows), catalog).collect()}
    assert found == {("new", D("2021-01-04"), D("2021-01-17"), 1.0), ("new", D("2021-01-18"), D("2021-01-31"), 30.0),
                     ("silent", D("2021-01-30"), D("2021-01-31"), 0.0)}
    assert levels.usage_levels(events(spark, []), catalog).count() == 0


def test_levels_of_given_launches(spark, odd_dir):
    found = reports.launch_usage_levels(spark, odd_dir).collect()
    assert found and all(r.from_date <= r.to_date for r in found)


def test_cube_counts_every_scope(spark):
    rnd = random.Random(2)
    rows = [(f"u{rnd.randrange(20)}", rnd.choice("ab"), f"2021-0{rnd.randint(1, 3)}-1{rnd.randrange(9)} 10:00:00") for _ in range(300)]
    types = {f"u{i}": rnd.choice(["trial", "paid", None]) for i in range(15)}
    uses, people = defaultdict(int), defaultdict(set)
    for user, feature, time in rows:
        for month in (D(time[:8] + "01"), None):
            for name in (feature, None):
                for kind in (types.get(user) or "unknown", None):
                    uses[month, name, kind] += 1
                    people[month, name, kind].add(user)
    cube = activity.usage_cube_from_days(daily_counts(events(spark, rows)), users(spark, [(u, t, None) for u, t in types.items()]))
    assert sorted(map(str, map(tuple, cube.collect()))) == sorted(str((*key, n, len(people[key]))) for key, n in uses.items())
    assert activity.usage_cube_from_days(daily_counts(events(spark, [])), users(spark, [])).count() == 0
