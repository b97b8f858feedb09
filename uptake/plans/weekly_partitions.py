"""Weekly use counts kept in a table partitioned by ``week_start``.

Event files are ingested once each, and again when their size or
modification time has changed.  A run takes the new and changed files, reads
them once into their classified day grain per file (valid rows counted per
user, feature and day; refused rows counted per distinct raw row), writes the
quarantine from it and appends the day counts to a staging area partitioned by
week and batch.  Of each file only the rows of its latest batch count.  The
run then rebuilds only the weeks whose counts differ, from the staging
partitions of those weeks, and overwrites exactly those week partitions of
the table.

A file that is gone keeps its rows, since old files may be cleared away.  But
a folder that has data files and none of those known from it was replaced as
a whole, so the rows of its former files no longer count.

The files of a batch are written down before any of their rows.  Rows of a
run that stopped part way never count: the next run takes its files again, in
a batch of its own, and rebuilds every week that the stopped run may have
changed.  A run with no new files changes nothing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.columns import week_start
from uptake.plans.storage import (data_files, file_states, file_uri, full_path, list_data_files, path_exists,
                                  read_text, write_text)
from uptake.session import shared_dir
from uptake.sources import raw

COLUMNS = ("week_start", "user_id", "feature", "uses_this_week")
COUNTS = "user_id string, feature string, uses_this_week long, week_start date"
FILES_PER_WEEK = 4
STAGED = "user_id string, feature string, file string, daily_uses long, week_start date, batch string"
REFUSED = ("user_id string, feature string, event_type string, event_time string, reason string, file string, "
           "batch string")


@dataclass
class Log:
    """The state in which each batch took its files (None: the file's rows no longer count), and the finished batches."""

    batches: dict[str, dict[str, str | None]]
    done: set[str]

    @classmethod
    def read(cls, spark: SparkSession, table_dir: str) -> Log:
        folder = os.path.join(table_dir, "_files")
        names = [os.path.basename(path) for path in list_data_files(spark, folder)]
        return cls({name.removesuffix(".json"): json.loads(read_text(spark, os.path.join(folder, name)))
                    for name in names if name.endswith(".json")},
                   {name.removesuffix(".done") for name in names if name.endswith(".done")})

    def latest(self) -> dict[str, str]:
        """The batch that last took each file."""
        return {path: batch for batch in sorted(self.done) for path in self.batches[batch]}

    def stopped(self) -> list[str]:
        """Batches that did not finish, since the last one that did."""
        return sorted(batch for batch in self.batches if batch > max(self.done, default=""))

    def counted(self, rows: DataFrame) -> DataFrame:
        """The staged rows that count."""
        latest = self.latest()
        used = sorted(set(latest.values()))
        replaced = [(batch, path) for batch in used for path in self.batches[batch] if latest[path] != batch]
        rows = rows.where(F.col("batch").isin(used))
        return rows.join(_pairs(rows, replaced), ["batch", "file"], "left_anti") if replaced else rows

    def counted_of(self, rows: DataFrame, files: Iterable[str]) -> DataFrame:
        """The staged rows of some files that count."""
        latest = self.latest()
        wanted = [(latest[path], path) for path in files if path in latest]
        rows = rows.where(F.col("batch").isin(sorted({batch for batch, _ in wanted})))
        return rows.join(_pairs(rows, wanted), ["batch", "file"], "left_semi")


def _pairs(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Batches and files as a table to join staged rows with."""
    spark = rows.sparkSession
    named = [(batch, file_uri(spark, path)) for batch, path in pairs]
    return F.broadcast(spark.createDataFrame(named, "batch string, file string"))


def ingest_new_files(spark: SparkSession, events: str | list[str], table_dir: str, fmt: str = "parquet") -> DataFrame:
    """Bring the table in ``table_dir`` up to date with the event files; return the table.

    ``events`` is an event file, a folder of them or an explicit list of files.
    """
    log = Log.read(spark, table_dir)
    changes = file_changes(spark, events, log)
    if changes or log.stopped():
        batch = f"b{len(log.batches):08d}"
        entry = os.path.join(table_dir, "_files", batch)
        write_text(spark, f"{entry}.json", json.dumps(changes))
        _stage(spark, batch, sorted(path for path, state in changes.items() if state), table_dir, fmt)
        _rebuild(spark, batch, changes, log, table_dir)
        write_text(spark, f"{entry}.done", "")
    return read_counts(spark, os.path.join(table_dir, "counts"))


def file_changes(spark: SparkSession, events: str | list[str], log: Log) -> dict[str, str | None]:
    """The state of each new or changed file, and None for the former files of a replaced folder."""
    known = {path: log.batches[batch][path] for path, batch in log.latest().items()}
    listed = data_files(spark, events) if isinstance(events, str) else events
    again = {path for batch in log.stopped() for path, state in log.batches[batch].items() if state}
    found = {state.rsplit(" ", 2)[0]: state for path in [*listed, *(p for p in again if path_exists(spark, p))]
             for state in file_states(spark, path)}
    changes = {path: state for path, state in found.items() if known.get(path) != state}
    if isinstance(events, str) and listed:
        root = full_path(spark, events)
        former = {path for path, state in known.items() if state and (path == root or path.startswith(f"{root}/"))}
        if former.isdisjoint(found):
            changes |= dict.fromkeys(former)
    return changes


def _stage(spark: SparkSession, batch: str, files: list[str], table_dir: str, fmt: str) -> None:
    """Write the day counts and the refused rows of one batch of files."""
    if not files:
        return
    shared_dir(spark)
    events = raw.read_feature_events(spark, files, fmt).withColumn("file", F.col("_metadata.file_path"))
    grain = raw.classified_day_grain(raw.classify_events(events, "file"), "file").checkpoint()
    (raw.rejected_from_grain(grain, "file").withColumn("batch", F.lit(batch))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
     .parquet(os.path.join(table_dir, "_rejected")))
    valid = grain.where(F.col("reason").isNull()).select(
        week_start("event_date").alias("week_start"), "user_id", "feature", "file", F.col("n").alias("daily_uses")
    ).withColumn("batch", F.lit(batch))
    # A few files per week, not one per task and week.
    (valid.repartition("week_start", F.pmod(F.xxhash64("user_id"), F.lit(FILES_PER_WEEK)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_start", "batch").parquet(os.path.join(table_dir, "_staged")))


def _rebuild(spark: SparkSession, batch: str, changes: dict[str, str | None], log: Log, table_dir: str) -> None:
    """Rebuild the weeks in which the batch changes a count or a stopped run may have."""
    staged, counts = os.path.join(table_dir, "_staged"), os.path.join(table_dir, "counts")
    if not path_exists(spark, staged):
        return
    rows = spark.read.schema(STAGED).parquet(staged)
    new, replaced = rows.where(F.col("batch") == batch), changes.keys() & log.latest().keys()
    if replaced:
        before = log.counted_of(rows, replaced).withColumn("daily_uses", -F.col("daily_uses"))
        new = (new.unionByName(before).groupBy("week_start", "user_id", "feature")
               .agg(F.sum("daily_uses").alias("change")).where(F.col("change") != 0))
    touched = _weeks(new)
    if stopped := log.stopped():
        touched |= _weeks(rows.where(F.col("batch").isin(stopped)))
        touched |= _weeks(log.counted_of(rows, {path for name in stopped for path in log.batches[name]}))
    if not touched:
        return
    after = Log({**log.batches, batch: changes}, {*log.done, batch})
    current = after.counted(rows.where(F.col("week_start").isin(sorted(touched))))
    rebuilt = current.groupBy("week_start", "user_id", "feature").agg(F.sum("daily_uses").alias("uses_this_week"))
    (rebuilt.repartition("week_start", F.pmod(F.xxhash64("user_id"), F.lit(FILES_PER_WEEK)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_start").parquet(counts))
    # A week without rows has no partition to write, so its former rows are overwritten by an empty file.
    for week in touched - _weeks(current) if replaced or stopped else ():
        if path_exists(spark, path := os.path.join(counts, f"week_start={week}")):
            rebuilt.drop("week_start").limit(0).write.mode("overwrite").parquet(path)


def _weeks(rows: DataFrame) -> set:
    return {row["week_start"] for row in rows.select("week_start").distinct().collect()}


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], COUNTS).select(*COLUMNS)
    return spark.read.schema(COUNTS).parquet(table).select(*COLUMNS)


def read_rejected(spark: SparkSession, table_dir: str) -> DataFrame:
    """The refused rows of all files, each in its latest state."""
    rows = spark.read.schema(REFUSED).parquet(os.path.join(table_dir, "_rejected"))
    return Log.read(spark, table_dir).counted(rows).select("user_id", "feature", "event_type", "event_time", "reason")
