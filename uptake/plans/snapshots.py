"""Dated snapshots of the tier classification: one partition per ``as_of`` date.

A run computes the tiers from the events dated up to ``as_of`` and writes
them over the ``as_of`` partition of the snapshot table, so a rerun for a date
replaces that date only, also where it has no rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import tiers
from uptake.operators.grains import daily_counts
from uptake.plans.tables import day_grain, latest_date, output_folder


def write_snapshot(events: DataFrame, table_dir: str, as_of: dt.date | str) -> DataFrame:
    """Write the tier snapshot of ``events`` as of ``as_of`` into ``table_dir``; return that snapshot."""
    return write_snapshot_from_days(daily_counts(events), table_dir, as_of)


def write_snapshot_from_days(daily: DataFrame, table_dir: str, as_of: dt.date | str) -> DataFrame:
    """Write the tier snapshot of the day grain ``daily`` as of ``as_of``; return that snapshot."""
    spark = daily.sparkSession
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    snap = tiers.adoption_tiers_as_of_from_days(daily, day)
    snap.write.mode("overwrite").parquet(os.path.join(table_dir, f"as_of={day}"))
    return read_snapshot(spark, table_dir, day)


def read_snapshot(spark: SparkSession, table_dir: str, as_of: dt.date) -> DataFrame:
    table = spark.read.parquet(os.path.join(table_dir, f"as_of={as_of}"))
    return table.select(F.lit(as_of).alias("as_of"), *tiers.TIER_COLUMNS)


def adoption_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Snapshot the tiers as of ``as_of`` (default: the latest valid event date).

    Without events there is no default date, and nothing is kept.
    """
    daily = day_grain(spark, data_dir)
    # The partition value is needed on the driver to name and re-read the partition.
    day = latest_date(daily, as_of)
    if day is None:
        return tiers.adoption_tiers_as_of_from_days(daily).select(F.lit(None).cast("date").alias("as_of"), *tiers.TIER_COLUMNS)
    out = output_folder(spark, "adoption_snapshots", output_dir)
    return write_snapshot_from_days(daily, out, day)
