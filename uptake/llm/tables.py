"""Reading the corpus tables and storing intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.session import new_run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps start from these files, so a lost executor costs its own
    tasks only and nothing is computed twice.
    """
    path = f"{new_run_dir(df.sparkSession, step)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
