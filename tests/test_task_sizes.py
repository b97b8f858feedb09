"""Large tables take more tasks, not larger ones."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from uptake.plans import incremental, lifecycle, reports
from uptake.session import SMALL_TASKS
from uptake.sources import raw, schemas

FILES = 24


@pytest.fixture()
def data_dir(spark, scratch):
    """An export in many files, each of which counts as 4 MB at least when files are dealt to tasks."""
    rows = spark.range(0, FILES * 10, numPartitions=FILES).select(
        F.format_string("user_%03d", F.col("id") % 50).alias("user_id"), F.lit("serach").alias("feature"),
        F.lit("engagement").alias("event_type"), F.lit("2025-01-06 10:00:00").alias("event_time"))
    rows.write.parquet(f"{scratch}/feature_events.parquet")
    spark.createDataFrame([("user_001", "trial", "2025-01-01")], schemas.RAW_USERS).write.parquet(f"{scratch}/app_users.parquet")
    (spark.createDataFrame([("search",)], "feature string")
     .select("feature", F.lit("d").alias("description"), F.lit("2024-01-01").cast("date").alias("launched_on"))
     .write.parquet(f"{scratch}/feature_catalog.parquet"))
    return scratch


def data_files(folder):
    return [name for name in os.listdir(folder) if name.startswith("part-")]


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_loaded_events_are_written_in_small_tasks(spark, data_dir, scratch):
    assert reports.load_feature_events(spark, data_dir, f"{scratch}/out").count() == FILES * 10
    assert len(data_files(f"{scratch}/out/feature_events_by_status/status=valid")) >= FILES / 4
    assert not any(spark.conf.get(key, None) == value for key, value in SMALL_TASKS.items())


def test_csv_exports_are_imported_in_small_tasks(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/feature_events.parquet").repartition(FILES).write.option("header", "true").csv(f"{scratch}/csv")
    assert reports.import_csv_events(spark, f"{scratch}/csv", f"{scratch}/out").count() == FILES * 10
    assert len(data_files(f"{scratch}/out/feature_events_by_status/status=valid")) >= FILES / 4


def test_repaired_events_are_loaded_in_small_tasks(spark, data_dir, scratch):
    repaired = reports.repaired_feature_log(spark, data_dir, f"{scratch}/out")
    assert repaired.where("feature = 'search'").count() == FILES * 10
    assert len(data_files(f"{scratch}/out/feature_events_by_status/status=valid")) >= FILES / 4


LOGGED_RUN = """
import sys
from pyspark.sql import SparkSession
from uptake.plans import reports

job, broadcast, *folders = sys.argv[1:]
for folder in folders:
    spark = SparkSession.builder.master("local[1]").config(map={
        "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.buffer.pageSize": "1m",
        "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/log",
        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast}).getOrCreate()
    getattr(reports, job)(spark, folder, f"{folder}/out")
    spark.stop()
"""


def most_memory_of_a_task(log):
    """Bytes that sorts, joins and aggregates held at most in one task of a session."""
    (name,) = (name for name in os.listdir(log) if not name.startswith("."))
    with open(f"{log}/{name}") as lines:
        ended = [event for event in map(json.loads, lines) if event["Event"] == "SparkListenerTaskEnd"]
    return max(event["Task Metrics"]["Peak Execution Memory"] for event in ended)


@pytest.fixture()
def memory_by_rows(spark, data_dir, scratch):
    """Runs a job over two exports of one file each, and returns the most memory of a task for 1,000 and 100,000 rows."""
    folders = [f"{scratch}/{rows}_rows" for rows in (1_000, 100_000)]
    for folder, rows in zip(folders, (1_000, 100_000), strict=True):
        time = F.when(F.col("id") % 10 == 0, "no time").otherwise("2025-01-06 10:00:00")
        (spark.range(0, rows, numPartitions=1)
         .select(F.format_string("user_%06d", "id").alias("user_id"), F.lit("serach").alias("feature"),
                 F.lit("engagement").alias("event_type"), time.alias("event_time"))
         .write.parquet(f"{folder}/feature_events.parquet"))
        spark.read.parquet(f"{data_dir}/feature_catalog.parquet").write.parquet(f"{folder}/feature_catalog.parquet")
        os.mkdir(f"{folder}/log")

    def run(job, broadcast="10m"):
        subprocess.run([sys.executable, "-c", LOGGED_RUN, job, broadcast, *folders], check=True,
                       cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        for folder, rows in zip(folders, (1_000, 100_000), strict=True):
            assert spark.read.parquet(f"{folder}/out/rejected_events").count() == rows / 10
        return [most_memory_of_a_task(f"{folder}/log") for folder in folders]

    return run


def test_loading_events_takes_no_memory_for_each_row(memory_by_rows):
    assert memory_by_rows("load_feature_events") == [0, 0]


def test_repairing_events_takes_no_memory_for_each_row(memory_by_rows):
    few, many = memory_by_rows("repaired_feature_log")
    assert many == few


def test_repairs_too_large_to_broadcast_take_no_memory_for_each_event(memory_by_rows):
    few, many = memory_by_rows("repaired_feature_log", broadcast="-1")
    assert many == few


def test_tier_outlook_deals_users_to_a_fixed_number_of_tasks(spark, data_dir, capsys):
    assert "REPARTITION_BY_NUM" in plan_of(reports.tier_outlook(spark, data_dir), capsys)


def test_dense_weeks_need_one_shuffle_by_user(spark, data_dir, capsys):
    plan = plan_of(reports.dense_weekly_trend(spark, data_dir), capsys)
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_quality_report_is_counted_before_it_is_returned(spark, data_dir, capsys):
    report = reports.event_quality_report(spark, data_dir)
    assert "HashAggregate" not in plan_of(report, capsys)
    assert dict(report.collect())["duplicate_rows"] == FILES * 10 - 50


@pytest.fixture()
def checkpoints(spark, monkeypatch):
    """The tables that are checkpointed during a test."""
    kind, seen = type(spark.range(0)), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args: seen.append(df) or checkpoint(df, *args))
    return seen


def test_merged_batches_are_kept_once_before_the_merge(spark, data_dir, scratch, checkpoints):
    events = raw.read_feature_events(spark, f"{data_dir}/feature_events.parquet")
    for batch in range(2):
        incremental.merge_batch(spark, events, batch, f"{scratch}/state")
    pairs = incremental.current_pairs(spark, f"{scratch}/state")
    assert pairs.count() == 50 and pairs.agg(F.sum("total_uses")).first()[0] == 2 * FILES * 10
    assert len(checkpoints) == 2


def test_batch_run_builds_its_tables_from_the_staged_grain(spark, data_dir, scratch, checkpoints):
    rows = dict(lifecycle.lifecycle_batch_run(spark, data_dir, f"{scratch}/out").collect())
    assert rows["first_use_summary"] == 50 and rows["adoption_funnel"] == 1
    assert not checkpoints
