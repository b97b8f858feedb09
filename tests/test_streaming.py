"""The streams, fed file by file with late rows and restarted midway, end equal to the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from uptake.operators import activity, history, series, tiers
from uptake.plans.tables import Inputs
from uptake.sources.io import table_path
from uptake.sources.raw import read_feature_events
from uptake.streaming import jobs


def _feed(spark, data_dir, folder, parts=4):
    """Write the export as ``parts`` files; rows go to files by a hash, so times arrive out of order."""
    raw = read_feature_events(spark, table_path(data_dir, "feature_events"))
    part = F.pmod(F.xxhash64("user_id", "feature", "event_time", F.monotonically_increasing_id()), F.lit(parts))
    tagged = raw.withColumn("part", part)
    for i in range(parts):
        tagged.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
    return [os.path.join(folder, f"p{i}") for i in range(parts)]


def _move_files(parts, source):
    os.makedirs(source, exist_ok=True)
    for p in parts:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


@pytest.fixture(scope="module")
def fed(spark, tmp_path_factory):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = str(tmp_path_factory.mktemp("feed"))
    parts = _feed(spark, data_dir, os.path.join(base, "parts"))
    return data_dir, base, parts


def _run_in_two_goes(run, fed, name):
    data_dir, base, parts = fed
    source = os.path.join(base, f"source-{name}")
    out = os.path.join(base, f"out-{name}")
    _move_files(parts[:2], source)
    run(source, out)
    _move_files(parts[2:], source)
    run(source, out)
    return data_dir, out


def test_validation_stream(spark, fed):
    data_dir, out = _run_in_two_goes(lambda s, o: jobs.run_event_validation(spark, s, o), fed, "valid")
    inputs = Inputs(spark, data_dir)
    assert_same_rows(rows_of(jobs.validated_events(spark, out)), rows_of(inputs.events()))
    from uptake.sources.raw import rejected_events
    assert_same_rows(rows_of(jobs.quarantined_events(spark, out)), rows_of(rejected_events(inputs.classified())))


def test_weekly_stream(spark, fed):
    data_dir, out = _run_in_two_goes(lambda s, o: jobs.run_weekly_usage(spark, s, o), fed, "weekly")
    expected = series.weekly_usage(Inputs(spark, data_dir).events()).select(
        "user_id", "feature", "week_start", "uses_this_week")
    assert_same_rows(rows_of(jobs.weekly_usage_table(spark, out)), rows_of(expected))


def test_pair_tier_stream(spark, fed):
    data_dir, out = _run_in_two_goes(lambda s, o: jobs.run_pair_tiers(spark, s, o), fed, "tiers")
    expected = tiers.adoption_tiers(Inputs(spark, data_dir).events()).select(
        "user_id", "feature", "total_uses", "active_weeks", "adoption_tier")
    assert_same_rows(rows_of(jobs.pair_tiers_table(spark, out)), rows_of(expected))


def test_milestone_stream(spark, fed):
    data_dir, out = _run_in_two_goes(lambda s, o: jobs.run_tier_milestones(spark, s, o), fed, "milestones")
    ttt = history.time_to_tier(Inputs(spark, data_dir).events())
    expected = ttt.select("user_id", "feature", F.inline(F.array(
        *[F.struct(F.lit(lv).alias("level"), F.col(f"{lv}_date").alias("reached_date"))
          for lv in ("occasional", "regular", "power_user")]))).where(F.col("reached_date").isNotNull())
    assert_same_rows(rows_of(jobs.tier_milestones_table(spark, out)), rows_of(expected))


def test_daily_users_stream(spark, fed):
    data_dir, out = _run_in_two_goes(lambda s, o: jobs.run_feature_daily_users(spark, s, o), fed, "daily")
    expected = activity.feature_daily_usage(Inputs(spark, data_dir).events()).select(
        "feature", "event_date", "uses", "users")
    assert_same_rows(rows_of(jobs.feature_daily_users_table(spark, out)), rows_of(expected))
