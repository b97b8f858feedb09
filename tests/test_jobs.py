"""Jobs that keep tables across runs: restarts, reruns and partial rewrites."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import events
from tests.compare import assert_same_rows, rows_of
from uptake.operators import series, tiers
from uptake.plans import change_log, incremental, lifecycle, snapshots, weekly_partitions
from uptake.plans.tables import Inputs
from uptake.sources import schemas
from uptake.sources.io import table_path
from uptake.sources.raw import classify_events, read_feature_events, valid_events


def _mtimes(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = os.path.getmtime(p)
    return out


def test_batch_run_resumes_after_a_stop(spark, small_dir, scratch, monkeypatch):
    clean = os.path.join(scratch, "clean")
    expected = {r.table_name: r.rows for r in lifecycle.lifecycle_batch_run(spark, small_dir, clean).collect()}
    assert set(expected) == set(lifecycle.TABLES)

    stopped = os.path.join(scratch, "stopped")
    # The first run stops after three tables.
    monkeypatch.setattr(lifecycle, "TABLES", lifecycle.TABLES[:3])
    lifecycle.lifecycle_batch_run(spark, small_dir, stopped)
    monkeypatch.undo()
    resumed = {r.table_name: r.rows for r in lifecycle.lifecycle_batch_run(spark, small_dir, stopped).collect()}
    assert resumed == expected
    for name in lifecycle.TABLES:
        a = rows_of(spark.read.parquet(os.path.join(clean, name)))
        b = rows_of(spark.read.parquet(os.path.join(stopped, name)))
        assert_same_rows(b, a)
    # A second run over the same input changes nothing.
    again = {r.table_name: r.rows for r in lifecycle.lifecycle_batch_run(spark, small_dir, stopped).collect()}
    assert again == expected


def test_snapshot_rerun_replaces_only_its_date(spark, small_dir, scratch):
    events = Inputs(spark, small_dir).events()
    first = snapshots.write_snapshot(events, scratch, "2025-06-01").count()
    second = snapshots.write_snapshot(events, scratch, "2025-09-01").count()
    files_before = {p: t for p, t in _mtimes(scratch).items() if "as_of=2025-09-01" in p}
    again = snapshots.write_snapshot(events, scratch, "2025-06-01").count()
    files_after = {p: t for p, t in _mtimes(scratch).items() if "as_of=2025-09-01" in p}
    assert again == first and files_before == files_after
    table = spark.read.parquet(scratch)
    assert table.count() == first + second
    latest = events.select(F.max(F.to_date("event_time"))).first()[0]
    snap = snapshots.write_snapshot(events, scratch, latest).drop("as_of")
    assert_same_rows(rows_of(snap), rows_of(tiers.adoption_tiers(events)))


def test_weekly_partitions_rewrite_only_touched_weeks(spark, small_dir, scratch):
    raw = read_feature_events(spark, table_path(small_dir, "feature_events"))
    incoming = os.path.join(scratch, "incoming")
    table = os.path.join(scratch, "table")
    week = "2025-03-10"
    in_week = F.col("event_time").startswith("2025-03-1") & F.col("event_time").between("2025-03-10", "2025-03-16 99")
    raw.where(~in_week | F.col("event_time").isNull()).write.parquet(os.path.join(incoming, "part-a"))
    files_a = [os.path.join(incoming, "part-a", f) for f in os.listdir(os.path.join(incoming, "part-a"))
               if f.endswith(".parquet")]
    weekly_partitions.ingest_new_files(spark, files_a, table)
    before = _mtimes(os.path.join(table, "counts"))
    # Rerun with no new file: nothing changes.
    weekly_partitions.ingest_new_files(spark, files_a, table)
    assert _mtimes(os.path.join(table, "counts")) == before
    raw.where(in_week).write.parquet(os.path.join(incoming, "part-b"))
    files_b = [os.path.join(incoming, "part-b", f) for f in os.listdir(os.path.join(incoming, "part-b"))
               if f.endswith(".parquet")]
    result = weekly_partitions.ingest_new_files(spark, files_a + files_b, table)
    after = _mtimes(os.path.join(table, "counts"))
    changed = {p for p in after if before.get(p) != after[p]}
    assert changed and all(f"week_start={week}" in p for p in changed)
    expected = series.weekly_usage(Inputs(spark, small_dir).events()).select(
        "week_start", "user_id", "feature", "uses_this_week")
    assert_same_rows(rows_of(result), rows_of(expected))


def test_change_log_rerun_leaves_the_table_alone(spark, small_dir, scratch):
    events = Inputs(spark, small_dir).events()
    path = os.path.join(scratch, "log")
    first = rows_of(change_log.merge_change_log(events, path))
    stamp = _mtimes(path)
    second = rows_of(change_log.merge_change_log(events, path))
    assert _mtimes(path) == stamp
    assert_same_rows(second, first)
    opened = [r for r in first if r[4] is None]
    assert len(opened) == len({(r[0], r[1]) for r in first})


def test_change_log_closes_the_open_row_of_a_changed_pair(spark, scratch):
    path = os.path.join(scratch, "log")
    early = [("u1", "search", "2025-01-06 10:00:00"), ("u2", "export", "2025-01-06 10:00:00")]
    change_log.merge_change_log(events(spark, early), path)
    before = _mtimes(path)
    later = early + [("u1", "search", "2025-01-13 10:00:00")] * 9
    log = rows_of(change_log.merge_change_log(events(spark, later), path))
    first, second = dt.date(2025, 1, 6), dt.date(2025, 1, 13)
    assert sorted(log, key=str) == [
        ("u1", "search", "first_use", first, second), ("u1", "search", "occasional", second, None),
        ("u2", "export", "first_use", first, None)]
    # Only the bucket of the changed pair is written again.
    written = set(_mtimes(path)) - set(before)
    assert len({os.path.dirname(file) for file in written}) == 1


def _raw(spark, rows):
    return spark.createDataFrame([(u, f, "engagement", t) for u, f, t in rows], schemas.RAW_EVENTS)


def test_merge_rewrites_only_buckets_with_new_events(spark, small_dir, scratch):
    export = read_feature_events(spark, table_path(small_dir, "feature_events"))
    incremental.merge_batch(spark, export, 0, scratch)
    before = _mtimes(scratch)
    late = _raw(spark, [("new user", "search", "2020-01-06 10:00:00"), (None, "search", "2020-01-06 10:00:00")])
    incremental.merge_batch(spark, late, 1, scratch)
    after = _mtimes(scratch)
    assert all(after[file] == time for file, time in before.items())
    written = {os.path.relpath(os.path.dirname(file), scratch).split("/")[0] for file in set(after) - set(before)}
    assert written == {"days", "pairs", "rejected"}
    assert len({os.path.dirname(file) for file in set(after) - set(before)}) == 3
    expected = tiers.adoption_tiers(valid_events(classify_events(export.unionByName(late))))
    pairs = incremental.current_pairs(spark, scratch)
    assert_same_rows(rows_of(pairs), rows_of(expected.select(*pairs.columns)))


def test_merge_resumed_after_a_stop_counts_no_batch_twice(spark, scratch, monkeypatch):
    batches = [_raw(spark, [("u1", "search", "2025-01-06 10:00:00")] * n) for n in (2, 3)]
    incremental.merge_batch(spark, batches[0], 0, scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    # The second batch stops when its days are stored and its pairs are not.
    monkeypatch.setattr(incremental, "pair_stats_from_weeks", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.merge_batch(spark, batches[1], 1, scratch)
    monkeypatch.undo()
    assert incremental.merged_batches(spark, scratch) == [0]
    for n in (0, 1, 1):
        incremental.merge_batch(spark, batches[n], n, scratch)
    assert [row.total_uses for row in incremental.current_pairs(spark, scratch).collect()] == [5]


def test_published_quarantine_keeps_every_refused_row(spark, odd_dir, scratch):
    from uptake.plans import reports
    from uptake.sources import raw

    reports.adoption_tiers(spark, odd_dir, scratch)
    published = spark.read.parquet(os.path.join(scratch, "rejected_events"))
    direct = raw.rejected_events(Inputs(spark, odd_dir).classified())
    assert_same_rows(rows_of(published.select(*direct.columns)), rows_of(direct))


def test_loaded_events_and_quarantine_cover_the_export(spark, odd_dir, scratch):
    from uptake.plans import reports
    from uptake.sources import raw

    valid = reports.load_feature_events(spark, odd_dir, scratch)
    inputs = Inputs(spark, odd_dir)
    assert_same_rows(rows_of(valid), rows_of(inputs.events()))
    published = spark.read.parquet(os.path.join(scratch, "rejected_events"))
    direct = raw.rejected_events(inputs.classified())
    assert_same_rows(rows_of(published.select(*direct.columns)), rows_of(direct))
    assert valid.count() + published.count() == inputs.raw_events().count()
