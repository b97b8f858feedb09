"""Distinct users of each feature in any range of dates, from a small stored summary.

The summary holds, per event file, feature and day, the number of uses and a
sketch of the users.  Sketches of several days merge into one that counts each
user once, so every range is answered without reading events.  New and changed
files are added as they appear; of a changed file only the latest state counts.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.columns import event_date
from uptake.plans.storage import write_text
from uptake.plans.weekly_partitions import Log, file_changes
from uptake.sources import raw

# A sketch of 2^16 registers has a standard error of 0.4%, so 2% are five standard errors.
SKETCH_BITS = 16

SUMMARY = "feature string, event_date date, file string, uses long, users binary, batch string"
RECENT_DAYS = (7, 28, 91)


def update_summary(spark: SparkSession, events: str | list[str], table_dir: str, fmt: str = "parquet") -> None:
    """Add the event files that are new or changed to the summary in ``table_dir``."""
    log = Log.read(spark, table_dir)
    changes = file_changes(spark, events, log)
    if not changes:
        return
    batch = f"b{len(log.batches):08d}"
    entry = os.path.join(table_dir, "_files", batch)
    write_text(spark, f"{entry}.json", json.dumps(changes))
    if files := sorted(path for path, state in changes.items() if state):
        rows = raw.read_feature_events(spark, files, fmt).withColumn("file", F.col("_metadata.file_path"))
        classified = raw.classify_events(rows, "file").where(F.col("reason").isNull())
        days = classified.groupBy("feature", event_date("parsed_time").alias("event_date"), "file").agg(
            F.count(F.lit(1)).alias("uses"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        days.write.mode("overwrite").parquet(os.path.join(table_dir, "summary", f"batch={batch}"))
    write_text(spark, f"{entry}.done", "")


def read_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The summary rows that count: ``feature, event_date, uses, users``."""
    rows = spark.read.schema(SUMMARY).parquet(os.path.join(table_dir, "summary"))
    return Log.read(spark, table_dir).counted(rows).select("feature", "event_date", "uses", "users")


def reach(summary: DataFrame, ranges: Iterable[tuple[dt.date | str, dt.date | str]] | None = None) -> DataFrame:
    """Per range and feature used in it: exact uses and an estimate of the distinct users.

    ``ranges`` are pairs of first and last day; by default the last 7, 28 and 91
    days up to the latest one.  A range that ends before it begins has no rows.
    """
    spark = summary.sparkSession
    if ranges is None:
        last = summary.select(F.max("event_date").alias("to_date"))
        wanted = last.select(F.explode(F.array(*[F.date_sub("to_date", n - 1) for n in RECENT_DAYS])).alias("from_date"), "to_date")
    else:
        wanted = spark.createDataFrame([(str(a), str(b)) for a, b in ranges], "from_date string, to_date string").select(
            F.col("from_date").cast("date"), F.col("to_date").cast("date")).distinct()
    # Each range is joined by its days, so that ranges and days meet by equal keys.
    days = wanted.where(F.col("from_date") <= F.col("to_date")).select(
        "from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("event_date"))
    return summary.join(days, "event_date").groupBy("from_date", "to_date", "feature").agg(
        F.sum("uses").alias("uses"), F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_estimate"))
