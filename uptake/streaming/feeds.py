"""Stream sources and the keyed, batch-versioned sinks the streams write to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.plans.storage import path_exists
from uptake.sources import schemas

BATCH = "batch_id"

# Files count however old they are: an export may arrive with an older time stamp than its predecessors.
NO_AGE_LIMIT = "36500d"


def as_stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a pattern that only it matches."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def raw_event_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw event feed as a stream, files taken oldest first; by default all waiting files at once."""
    stream = spark.readStream.schema(schemas.RAW_EVENTS).option("maxFileAge", NO_AGE_LIMIT)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.format(fmt).load(as_stream_path(spark, source))


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<n>``, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH}={batch_id}"))


def read_appended(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows written by all micro-batches to ``root``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def read_latest(spark: SparkSession, root: str, keys: list[str], schema) -> DataFrame:
    """Latest row per key among the micro-batches written to ``root`` (an upsert table read)."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    rows = read_appended(spark, root, with_batch)
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest", BATCH)


def run_to_end(query) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
