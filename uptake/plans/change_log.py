"""The tier change log kept as a table (slowly changing history of each pair's tier).

A run derives the runs of equal tier from all events, because late events
can change past days, and compares them with the stored ones.  Only buckets
that hold a changed pair are written again; that closes the open row of
every pair whose tier changed and opens its new one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.history import tier_change_log
from uptake.plans import buckets
from uptake.plans.tables import Inputs, output_folder
from uptake.session import shared_dir
from uptake.sources.raw import valid_events

LOG = "user_id string, feature string, tier string, valid_from date, valid_to date"


def merge_change_log(events: DataFrame, table_path: str) -> DataFrame:
    """Bring the change-log table at ``table_path`` in line with ``events``; return the table."""
    spark = events.sparkSession
    shared_dir(spark)
    runs = tier_change_log(events).select("user_id", "feature", "tier", "valid_from", "valid_to").checkpoint()
    stored = buckets.read_table(spark, table_path, LOG)
    # A row found on one side only has changed.
    sides = runs.withColumn("side", F.lit(1)).unionByName(stored.withColumn("side", F.lit(-1)))
    changed = sides.groupBy(*runs.columns).agg(F.sum("side").alias("side")).where("side != 0")
    if touched := buckets.buckets_of(changed):
        version = max(buckets.versions(spark, table_path), default=-1) + 1
        buckets.replace_buckets(runs.where(buckets.bucket().isin(touched)), table_path, version, touched)
    return buckets.read_table(spark, table_path, LOG)


def tier_change_log_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the change log of the raw export into ``output_dir`` (or a fresh run folder)."""
    events = valid_events(Inputs(spark, data_dir).classified())
    out = output_folder(spark, "tier_change_log", output_dir)
    return merge_change_log(events, os.path.join(out, "tier_change_log"))
