"""Reading the inputs of a data folder, and writing result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.grains import active_days
from uptake.session import SMALL_TASKS, checkpoint_in_small_tasks, new_run_dir, settings
from uptake.sources import raw, warehouse
from uptake.sources.catalog import read_feature_catalog
from uptake.sources.io import table_path


# A task writes up to this many partitions side by side.  Beyond that Spark sorts the rows that are
# left by partition, which takes memory for each of them.
OPEN_PARTITIONS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class Inputs:
    """The tables of one data folder, read with their fixed schemas."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def raw_events(self) -> DataFrame:
        return raw.read_feature_events(self.spark, self.path("feature_events"), self.fmt)

    def classified(self) -> DataFrame:
        return raw.classify_events(self.raw_events())

    def events(self) -> DataFrame:
        """Valid typed events of the raw export."""
        return raw.valid_events(self.classified())

    def raw_users(self) -> DataFrame:
        return raw.read_app_users(self.spark, self.path("app_users"), self.fmt)

    def users(self) -> DataFrame:
        """One typed row per user of the raw account export."""
        return raw.dedupe_users(self.raw_users())

    def catalog(self) -> DataFrame:
        return read_feature_catalog(self.spark, self.path("feature_catalog"))

    def product_events(self) -> DataFrame:
        return warehouse.read_product_events(self.spark, self.path("product_events"))

    def product_users(self) -> DataFrame:
        return warehouse.read_product_users(self.spark, self.path("product_users"))

    def warehouse_events(self) -> DataFrame:
        """Warehouse engagement events in the canonical event shape."""
        return warehouse.normalize_product_events(self.product_events())

    def warehouse_users(self) -> DataFrame:
        """Warehouse accounts in the canonical user shape."""
        return warehouse.normalize_product_users(self.product_users())


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` at ``path`` as Parquet (or CSV with a header), replacing what this job wrote there before.

    It is written in tasks of bounded size, so large tables take more tasks and files, not more memory.
    Rows of a few partitions are written as they come, not sorted, so a large row group takes no more either.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        # Keep values byte for byte: no trimming of surrounding white space.
        writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("escape", '"')
                  .option("ignoreTrailingWhiteSpace", "false"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with settings(df.sparkSession, SMALL_TASKS | OPEN_PARTITIONS):
        writer.save(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """``output_dir`` if given, else a fresh run folder under the shared folder."""
    return output_dir if output_dir else new_run_dir(spark, job)


def publish(df: DataFrame, out: str, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as table ``name`` in folder ``out`` and return the written table."""
    path = os.path.join(out, name)
    write_table(df, path, partition_by)
    return read_back(df.sparkSession, path)


def day_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day grain of the valid raw events, checkpointed in the shared checkpoint folder.

    Reports that need a default date (the latest event date) compute it from
    this materialised grain and build the report from it, so the raw export
    is read once.  The rows are dealt by user to as many tasks as the grain
    was written in; these grow in number with the export, not in size.
    """
    days = checkpoint_in_small_tasks(active_days(Inputs(spark, data_dir).events()))
    return days.repartition(max(1, days.rdd.getNumPartitions()), "user_id")


def latest_date(daily: DataFrame, as_of=None):
    """``as_of`` if given, else the latest active day of ``daily`` (one small aggregate)."""
    return as_of if as_of is not None else daily.agg(F.max("event_date")).first()[0]
