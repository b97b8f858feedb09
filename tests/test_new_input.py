"""Kept tables and streams against replaced, added, late and oddly written input."""

import os
import shutil
import time

import pytest

from tests.builders import events, users
from uptake.operators import series
from uptake.operators.propensity import pair_features
from uptake.plans import lifecycle, runs, weekly_partitions
from uptake.sources import raw, schemas
from uptake.streaming import jobs as streams


def export(spark, rows):
    return spark.createDataFrame([(u, f, "engagement", t) for u, f, t in rows], schemas.RAW_EVENTS).coalesce(1)


FIRST = [("a", "search", "2025-01-06 10:00:00"), ("b", "search", "2025-01-07 10:00:00")]
SECOND = [("a", "search", "2025-01-08 10:00:00"), ("c", "export", "2025-02-03 10:00:00")]
THIRD = [("d", "search", "2025-01-09 10:00:00")]


def counts(table):
    return sorted((str(r.week_start), r.user_id, r.feature, r.uses_this_week) for r in table.collect())


def test_replaced_export_is_processed_again(spark, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    spark.createDataFrame([("a", "trial", "2025-01-01")], schemas.RAW_USERS).write.parquet(f"{data}/app_users.parquet")
    export(spark, FIRST).write.parquet(f"{data}/feature_events.parquet")
    before = {r.table_name: r.rows for r in lifecycle.lifecycle_batch_run(spark, data, out).collect()}
    export(spark, FIRST + SECOND).write.mode("overwrite").parquet(f"{data}/feature_events.parquet")
    after = {r.table_name: r.rows for r in lifecycle.lifecycle_batch_run(spark, data, out).collect()}
    assert (before["adoption_tiers"], after["adoption_tiers"]) == (2, 3)


def test_stopped_batch_and_later_files_count_once(spark, scratch, monkeypatch):
    folder, table = os.path.join(scratch, "in"), os.path.join(scratch, "table")
    export(spark, FIRST).write.parquet(folder)
    weekly_partitions.ingest_new_files(spark, folder, table)
    export(spark, SECOND).write.mode("append").parquet(folder)
    # The run stops after staging, before the batch is marked as done.
    write = weekly_partitions.write_text

    def stop(session, path, text):
        if path.endswith(".done"):
            raise RuntimeError("stopped")
        write(session, path, text)

    monkeypatch.setattr(weekly_partitions, "write_text", stop)
    with pytest.raises(RuntimeError):
        weekly_partitions.ingest_new_files(spark, folder, table)
    monkeypatch.undo()
    export(spark, THIRD).write.mode("append").parquet(folder)
    found = counts(weekly_partitions.ingest_new_files(spark, folder, table))
    assert found == [("2025-01-06", "a", "search", 2), ("2025-01-06", "b", "search", 1), ("2025-01-06", "d", "search", 1),
                     ("2025-02-03", "c", "export", 1)]


def put(spark, rows, scratch, path):
    """Write the rows as the single file ``path``, in place of what it held."""
    part = os.path.join(scratch, f"part-{time.time_ns()}")
    export(spark, rows).write.parquet(part)
    name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copyfile(os.path.join(part, name), path)


def test_replaced_event_file_equals_a_clean_run(spark, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    bad = [("a", "search", "no time")]
    for rows in (FIRST + bad, FIRST + SECOND + bad, SECOND[1:] + bad, FIRST + bad):
        put(spark, rows, scratch, f"{data}/feature_events.parquet")
        found = counts(runs.weekly_counts_by_week(spark, data, out))
        assert found == counts(runs.weekly_counts_by_week(spark, data))
        assert weekly_partitions.read_rejected(spark, out).count() == 1


def test_one_replaced_file_of_a_folder(spark, scratch):
    folder, table = os.path.join(scratch, "in %20 é"), os.path.join(scratch, "table")
    put(spark, FIRST, scratch, f"{folder}/1.parquet")
    put(spark, SECOND, scratch, f"{folder}/2.parquet")
    weekly_partitions.ingest_new_files(spark, folder, table)
    kept = os.path.join(table, "counts", "week_start=2025-02-03")
    files = sorted(os.listdir(kept))
    put(spark, THIRD, scratch, f"{folder}/1.parquet")
    found = counts(weekly_partitions.ingest_new_files(spark, folder, table))
    assert found == [("2025-01-06", "a", "search", 1), ("2025-01-06", "d", "search", 1), ("2025-02-03", "c", "export", 1)]
    assert sorted(os.listdir(kept)) == files


def test_replaced_and_cleared_folders(spark, scratch):
    folder, table = os.path.join(scratch, "in"), os.path.join(scratch, "table")
    export(spark, FIRST + SECOND).write.parquet(folder)
    weekly_partitions.ingest_new_files(spark, folder, table)
    export(spark, THIRD).write.mode("overwrite").parquet(folder)
    expected = [("2025-01-06", "d", "search", 1)]
    assert counts(weekly_partitions.ingest_new_files(spark, folder, table)) == expected
    # Without any file left, the rows received stay.
    assert counts(weekly_partitions.ingest_new_files(spark, os.path.join(scratch, "none"), table)) == expected


def test_file_replaced_after_a_stopped_run(spark, scratch, monkeypatch):
    path, table = os.path.join(scratch, "in", "events.parquet"), os.path.join(scratch, "table")
    put(spark, FIRST, scratch, path)
    weekly_partitions.ingest_new_files(spark, path, table)
    put(spark, SECOND, scratch, path)
    write = weekly_partitions.write_text

    def stop(session, name, text):
        if name.endswith(".done"):
            raise RuntimeError("stopped")
        write(session, name, text)

    monkeypatch.setattr(weekly_partitions, "write_text", stop)
    with pytest.raises(RuntimeError):
        weekly_partitions.ingest_new_files(spark, path, table)
    monkeypatch.undo()
    put(spark, THIRD, scratch, path)
    assert counts(weekly_partitions.ingest_new_files(spark, path, table)) == [("2025-01-06", "d", "search", 1)]


def test_stream_takes_files_with_old_time_stamps(spark, scratch):
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    export(spark, FIRST).write.parquet(folder)
    streams.run_weekly_usage(spark, folder, out)
    known = set(os.listdir(folder))
    export(spark, SECOND).write.mode("append").parquet(folder)
    old = time.time() - 30 * 86400
    for name in set(os.listdir(folder)) - known:
        os.utime(os.path.join(folder, name), (old, old))
    streams.run_weekly_usage(spark, folder, out)
    assert sum(r.uses_this_week for r in streams.weekly_usage_table(spark, out).collect()) == 4


def test_line_break_after_a_time_or_date_is_refused(spark):
    rows = export(spark, [("a", "search", "2025-01-06 10:00:00\n"), ("a", "search", " 2025-01-06 10:00:00\t")])
    assert [r.reason for r in raw.classify_events(rows).collect()] == ["bad_time", None]
    dates = spark.createDataFrame([("2025-01-06\n",), (" 2025-01-06 ",)], "d string")
    assert [r[0] is None for r in dates.select(raw.parse_signup_date("d")).collect()] == [True, False]


def test_csv_fields_with_commas_quotes_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "events.csv")
    with open(path, "w") as f:
        f.write('user_id,feature,event_type,event_time\n"u,1","say ""hi""",engagement,2025-01-06 10:00:00\n'
                'u2,"two\nlines",engagement,2025-01-06 10:00:00\n')
    found = sorted((r.user_id, r.feature) for r in raw.read_feature_events(spark, path, "csv").collect())
    assert found == [("u,1", 'say "hi"'), ("u2", "two\nlines")]


def test_other_moving_average_widths(spark):
    rows = events(spark, [("u", "f", f"2025-01-0{d} 10:00:00") for d in (6, 6, 7, 8)])
    found = series.rolling_usage(rows, widths=(2,)).orderBy("event_date").collect()
    assert [r.rolling_2day_avg for r in found] == [2.0, 1.5, 1.0]
    assert [r.above_rolling_avg for r in found] == [1, 0, 1]
    calendar = series.calendar_rolling_usage(rows, widths=(2,)).orderBy("event_date").collect()
    assert [r.calendar_2day_avg for r in calendar] == [2.0, 1.5, 1.0]


def test_events_are_numbered_across_days_and_equal_times(spark):
    times = ["2025-01-06 10:00:00", "2025-01-06 10:00:00", "2025-01-06 09:00:00", "2025-01-07 08:00:00", "2025-02-01 00:00:00"]
    rows = series.numbered_events(events(spark, [("u", "f", t) for t in times] + [("u", "g", times[0])])).collect()
    assert sorted((r.feature, r.use_number, str(r.event_time)) for r in rows) == [
        *[("f", i + 1, t) for i, t in enumerate(sorted(times))], ("g", 1, times[0])]


def test_recent_pairs_have_no_label(spark):
    rows = events(spark, [("old", "f", "2025-01-06 10:00:00"), ("new", "f", "2025-03-01 10:00:00"), ("x", "f", "2025-04-01 10:00:00")])
    people = users(spark, [("old", "trial", None)])
    assert {r.user_id: r.label for r in pair_features(rows, people).collect()} == {"old": 0.0, "new": None}
