"""Hand-worked and brute-force answers for speed tests, tier outlooks, compared early use and adoption paths."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.builders import events, users, uses_over_weeks, weekly_uses
from uptake.operators import funnel, onboarding, outlook
from uptake.operators.grains import daily_counts


def test_speed_test_by_hand(spark):
    # Power users after 28 days: t1, t2, p1; after 35 days: p2. t3 is open for 30 days, p3 for 42.
    fast, slow = [5, 5, 5, 5, 5], [5, 5, 5, 5, 1, 4]
    rows = [row for user, counts in (("t1", fast), ("t2", fast), ("p1", fast), ("p2", slow), ("e", fast))
            for row in weekly_uses(user, "f", "2021-01-04", counts)]
    rows += [("t3", "f", "2021-01-16 10:00:00"), ("p3", "f", "2021-01-04 10:00:00"), ("x", "g", "2021-02-15 10:00:00")]
    rows += uses_over_weeks("t1", "only_trial", 25, 5)
    people = users(spark, [("t1", "trial", None), ("t2", "trial", None), ("t3", "trial", None), ("p1", "paid", None),
                           ("p2", "paid", None), ("p3", "paid", None), ("e", "enterprise", None), ("x", "Trial", None)])
    (got,) = outlook.speed_test_from_days(daily_counts(events(spark, rows)), people).collect()
    expected = 3 * 3 / 6 + 0
    v = 3 * 0.5 * 0.5 * (6 - 3) / 5 + 0
    assert tuple(got)[:3] == ("f", 3, 2) and (got.paid_pairs, got.paid_reached) == (3, 2)
    assert got.trial_expected == pytest.approx(expected) and got.chi_square == pytest.approx((2 - expected) ** 2 / v)
    # Half a unit squared over 0.45 is 0.5556; tables give a chance of 0.456 for it.
    assert got.p_value == pytest.approx(0.456, abs=5e-4)
    assert outlook.speed_test_from_days(daily_counts(events(spark, [])), people).count() == 0


def test_speed_test_without_spread(spark):
    rows = uses_over_weeks("t", "f", 25, 5) + [("p", "f", "2021-02-01 10:00:00")]
    people = users(spark, [("t", "trial", None), ("p", "paid", None)])
    (got,) = outlook.speed_test_from_days(daily_counts(events(spark, rows)), people).collect()
    assert (got.trial_expected, got.chi_square, got.p_value) == (1.0, None, None)


def test_chances_of_a_chain():
    # A tenth of the steps from the third state lead to the goal and the rest stay; the first is never left.
    later, mean = outlook.chances(np.array([[5, 0, 0, 0], [0, 1, 1, 0], [0, 0, 9, 1], [0, 0, 0, 0]]), 12)
    assert np.isnan(mean[0]) and mean[1:3] == pytest.approx([12, 10])
    assert later == pytest.approx([0, sum(0.5 ** k * (1 - 0.9 ** (12 - k)) for k in range(1, 13)), 1 - 0.9 ** 12, 1])
    # The goal may be left again, and a state that may end elsewhere is not certain to reach it.
    later, mean = outlook.chances(np.array([[0, 0, 1, 1], [0, 0, 0, 1], [0, 0, 1, 0], [0, 1, 0, 1]]), 2)
    assert np.isnan(mean[0]) and np.isnan(mean[2]) and mean[1] == 1
    assert later == pytest.approx([0.25, 0.5, 0, 0.75])


def test_weekly_steps_count_idle_weeks(spark):
    # Two uses, two weeks' pause, then two more: occasional from the fourth week on; the latest week is the sixth.
    rows = weekly_uses("u", "f", "2021-01-04", [2, 0, 0, 2]) + weekly_uses("v", "f", "2021-02-08", [1])
    got = {tuple(r) for r in outlook.weekly_steps(daily_counts(events(spark, rows))).collect()}
    assert got == {("f", 1, 1, 2), ("f", 1, 2, 1), ("f", 2, 2, 2)}
    found = {r.tier: (r.steps, r.power_user_12w_pct, r.expected_weeks)
             for r in outlook.tier_outlook_from_days(daily_counts(events(spark, rows))).collect()}
    assert found == {"first_use": (3, 0, None), "occasional": (2, 0, None)}


def test_similar_users_only_are_compared(spark):
    """Users of many features adopt early and become power users; within each kind early use changes nothing."""
    rows, people = [], []
    for kind, others, early, late in (("eager", 2, 8, 2), ("calm", 0, 2, 8)):
        for i in range(early + late):
            user = f"{kind}{i}"
            people.append((user, "trial", "2021-01-04"))
            rows += [(user, f"other{k}", "2021-01-05 10:00:00") for k in range(others)]
            start = "2021-01-04" if i < early else "2021-02-01"
            rows += uses_over_weeks(user, "f", 25 if kind == "eager" or i == 0 else 1, 5 if kind == "eager" or i == 0 else 1, start)
    people += [("alone", "trial", "2021-03-01"), ("paid", "paid", "2021-01-04"), ("undated", "trial", None)]
    rows += [(user, "f", "2021-03-02 10:00:00") for user in ("alone", "paid", "undated")]
    ev, accounts = events(spark, rows), users(spark, people)
    plain = {r.feature: r for r in funnel.early_use_lift(ev, accounts).collect()}["f"]
    (got,) = funnel.early_use_lift_adjusted_from_days(daily_counts(ev), accounts).collect()
    # Eager users all become power users; of the calm ones, one of two early and none of eight late.
    assert tuple(got) == ("f", 20, (10 * 100 + 10 * 50) / 20, (10 * 100 + 10 * 0) / 20)
    assert plain.early_power_pct > got.early_power_pct and plain.late_power_pct < got.late_power_pct


@pytest.mark.parametrize("share", [0.0, 5.0, 20.0])
def test_paths_equal_counting_every_order(spark, share):
    rnd = random.Random(3)
    rows = []
    for user in range(120):
        chosen = [f for f in "abcdefgh" if rnd.random() < 0.45] or ["a"]
        rnd.shuffle(chosen)
        start = dt.datetime(2021, 1, 4)
        for at, feature in enumerate(chosen):
            rows.append((f"u{user}", feature, str(start + dt.timedelta(hours=at // 2 if user % 5 == 0 else at))))
    rows += [(user, feature, "2022-01-01 00:00:00") for user, feature, _ in rows[:50]]
    first = {}
    for user, feature, time in rows:
        first[user, feature] = min(time, first.get((user, feature), time))
    followers = Counter()
    for user in {u for u, _ in first}:
        order = [f for _, f in sorted((t, f) for (u, f), t in first.items() if u == user)]
        followers.update(path for n in range(2, len(order) + 1) for path in combinations(order, n))
    expected = {path: n for path, n in followers.items() if n >= 2 and 100 * n >= share * 120}
    found = onboarding.common_adoption_paths(events(spark, rows), share).collect()
    assert {tuple(r.path): r.users for r in found} == expected and len(found) == len(expected)
    assert all(r.share_pct == 100 * r.users / 120 for r in found)
    assert onboarding.common_adoption_paths(events(spark, [])).count() == 0
