"""Physical plans stay on the JVM, avoid cartesian products and prune the scan."""

import pytest

CORE = ["adoption_tiers", "adoption_funnel", "first_use_summary", "weekly_trend", "rolling_usage", "tier_history",
        "numbered_events", "co_adoption", "tier_mix_by_week", "event_quality_report", "feature_daily_usage"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    from uptake.plans.tables import Inputs
    from uptake.operators import activity, funnel, history, quality, series, tiers

    inputs = Inputs(spark, small_dir)
    ev = inputs.events()
    build = {
        "adoption_tiers": lambda: tiers.adoption_tiers(ev),
        "adoption_funnel": lambda: funnel.adoption_funnel(ev, inputs.users()),
        "first_use_summary": lambda: series.first_use_summary(ev),
        "weekly_trend": lambda: series.weekly_trend(ev),
        "rolling_usage": lambda: series.rolling_usage(ev),
        "tier_history": lambda: history.tier_history(ev),
        "numbered_events": lambda: series.numbered_events(ev),
        "co_adoption": lambda: funnel.co_adoption(ev),
        "tier_mix_by_week": lambda: history.tier_mix_by_week(ev),
        "event_quality_report": lambda: quality.event_quality_report(inputs.classified(), inputs.raw_users(), inputs.catalog()),
        "feature_daily_usage": lambda: activity.feature_daily_usage(ev),
    }[name]
    plan = _plan(build())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    from uptake.operators import series
    from uptake.plans.tables import Inputs

    plan = _plan(series.first_use_summary(Inputs(spark, small_dir).events()))
    assert "event_type" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_pair_grain_shuffles_twice_before_windows(spark, small_dir):
    from uptake.operators import tiers
    from uptake.plans.tables import Inputs

    df = tiers.pair_tier_stats(Inputs(spark, small_dir).events())
    executed = _plan(df)
    # Day aggregate exchange plus the repartition by user; the week/pair steps reuse it.
    assert executed.count("Exchange hashpartitioning") <= 2, executed
