"""Invariants over the real tables: totals agree across grains and results do not depend on settings."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from uptake.operators import funnel, history, series, tiers
from uptake.plans.tables import Inputs


def test_counts_agree_across_grains(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    ev = inputs.events()
    n = ev.count()
    assert series.rolling_usage(ev).agg(F.sum("daily_uses")).first()[0] == n
    assert series.weekly_usage(ev).agg(F.sum("uses_this_week")).first()[0] == n
    assert tiers.adoption_tiers(ev).agg(F.sum("total_uses")).first()[0] == n
    assert series.numbered_events(ev).count() == n
    last = series.weekly_usage(ev).groupBy("user_id", "feature").agg(
        F.max("cumulative_uses_to_date").alias("last"))
    joined = last.join(tiers.adoption_tiers(ev), ["user_id", "feature"])
    assert joined.where(F.col("last") != F.col("total_uses")).count() == 0
    hist_last = history.tier_history(ev).groupBy("user_id", "feature").agg(
        F.max_by("tier", "event_date").alias("tier"))
    check = hist_last.join(tiers.adoption_tiers(ev), ["user_id", "feature"])
    assert check.where(F.col("tier") != F.col("adoption_tier")).count() == 0


def test_funnel_never_rises_with_the_tier(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    rows = funnel.adoption_funnel(inputs.events(), inputs.users()).collect()
    for r in rows:
        assert r.total_ever_used >= r.reached_occasional >= r.reached_regular >= r.reached_power_user
    by_segment = funnel.funnel_by_segment(inputs.events(), inputs.users()).groupBy("feature").agg(
        F.sum("total_ever_used").alias("n"))
    totals = {r.feature: r.total_ever_used for r in rows}
    assert {r.feature: r.n for r in by_segment.collect()} == totals


def test_results_do_not_depend_on_partitions_or_time_zone(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    base = rows_of(tiers.adoption_tiers(inputs.events()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = rows_of(tiers.adoption_tiers(Inputs(spark, small_dir).events()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert_same_rows(other, base)


def test_results_do_not_depend_on_row_order(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    raw = inputs.raw_events()
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    from uptake.sources.raw import classify_events, valid_events

    a = rows_of(history.tier_history(inputs.events()))
    b = rows_of(history.tier_history(valid_events(classify_events(shuffled))))
    assert_same_rows(b, a)
