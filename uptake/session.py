"""Spark session settings suited to the adoption jobs, and run folders for written tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let Spark remove checkpoint files of day grains once no job refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# How much input one task gets.  A compressed megabyte of events or day rows unfolds to a
# hundred thousand rows, which sorts and aggregates hold in memory.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Joins hold a side in memory whose shuffled partitions are no larger than this, and take the other
# row by row.  Otherwise Spark sorts both sides, in which a frequent key fills one task.
HASHED_SIDES = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the steps that run inside; the former ones return afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_in_small_tasks(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` in tasks of bounded size; later steps on its partitions are as small."""
    shared_dir(df.sparkSession)
    with settings(df.sparkSession, SMALL_TASKS):
        return df.checkpoint()


def build_session(master: str | None = None, app_name: str = "uptake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (and any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it when no output folder
    is given; it must be reachable from every executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder or set it on the session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "uptake-runs", f"{job}-{uuid.uuid4().hex[:12]}")
