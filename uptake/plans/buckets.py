"""Tables of pairs or users kept as hash buckets, so that a merge rewrites only the buckets it touches.

A merge writes the new content of its buckets to a fresh folder and then one
small index file, ``index/<version>.json``, naming the folder that holds each
bucket from now on.  Without that file the merge does not count and is done
again.  Folders that the index no longer names can be deleted at any time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.columns import PAIR
from uptake.plans.storage import list_data_files, list_folders, read_text, write_text_at_once

BUCKETS = 64
DAYS = "user_id string, feature string, event_date date, daily_uses long"


def bucket(keys: tuple[str, ...] = PAIR) -> Column:
    """The bucket of a pair, or of other keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished merges, in order."""
    names = [path.rsplit("/", 1)[1] for path in list_data_files(spark, f"{root}/index")]
    return sorted(int(name.removesuffix(".json")) for name in names)


def _index(spark: SparkSession, root: str, version: int) -> dict[str, str]:
    return json.loads(read_text(spark, f"{root}/index/{version}.json"))


def _held(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """The folder of each bucket after the last finished merge, or the last one below ``before``."""
    done = [v for v in versions(spark, root) if before is None or v < before]
    return _index(spark, root, done[-1]) if done else {}


def _read(spark: SparkSession, root: str, held: dict[str, str], schema: str) -> DataFrame:
    paths = [f"{root}/{folder}/{name}" for name, folder in sorted(held.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of the table."""
    return _read(spark, root, _held(spark, root), schema)


def read_version(spark: SparkSession, root: str, version: int, schema: str) -> DataFrame:
    """All rows of the buckets that merge ``version`` wrote."""
    held = {name: folder for name, folder in _index(spark, root, version).items() if folder.startswith(f"{version}-")}
    return _read(spark, root, held, schema)


def read_before(spark: SparkSession, root: str, version: int, touched: list[int], schema: str) -> DataFrame:
    """All rows that the ``touched`` buckets had before merge ``version``."""
    names = {f"bucket={b}" for b in touched}
    return _read(spark, root, {name: at for name, at in _held(spark, root, version).items() if name in names}, schema)


def written_buckets(spark: SparkSession, root: str, version: int) -> list[int]:
    """The buckets that merge ``version`` wrote, from its index."""
    return [int(name.removeprefix("bucket=")) for name, folder in _index(spark, root, version).items()
            if folder.startswith(f"{version}-")]


def buckets_of(rows: DataFrame, keys: tuple[str, ...] = PAIR) -> list[int]:
    """The buckets that have rows here, at most ``BUCKETS`` numbers."""
    return [row[0] for row in rows.select(bucket(keys)).distinct().collect()]


def replace_buckets(rows: DataFrame, root: str, version: int, touched: list[int], keys: tuple[str, ...] = PAIR) -> None:
    """Make ``rows`` the whole content of the ``touched`` buckets; a finished version stays as it is."""
    spark = rows.sparkSession
    if version in versions(spark, root):
        return
    folder = f"{version}-{uuid.uuid4().hex[:12]}"
    # Rebalancing gives each bucket few files, and several tasks if it is large.
    placed = rows.withColumn("bucket", bucket(keys)).hint("rebalance", F.col("bucket"))
    placed.write.partitionBy("bucket").parquet(f"{root}/{folder}")
    gone = {f"bucket={b}" for b in touched}
    held = {name: at for name, at in _held(spark, root, version).items() if name not in gone}
    held |= {name: folder for name in list_folders(spark, f"{root}/{folder}")}
    write_text_at_once(spark, f"{root}/index/{version}.json", json.dumps(held))


def merge_days(new_days: DataFrame, root: str, version: int) -> DataFrame:
    """Add day counts to those stored in ``root``; return all days of the buckets they fall into.

    ``new_days`` is read twice, so it should be checkpointed or stored.  Repeating a finished version adds nothing and returns the same buckets.
    """
    spark = new_days.sparkSession
    if version not in versions(spark, root):
        new = new_days.select("user_id", "feature", "event_date", "daily_uses")
        touched = buckets_of(new)
        old = read_before(spark, root, version, touched, DAYS)
        days = old.unionByName(new).groupBy(*PAIR, "event_date").agg(F.sum("daily_uses").alias("daily_uses"))
        replace_buckets(days, root, version, touched)
    return read_version(spark, root, version, DAYS)
