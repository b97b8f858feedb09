"""Reading tables with a fixed schema, and locating tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``: ``<name>.parquet``, or ``<name>`` where only that exists locally."""
    candidate, plain = os.path.join(data_dir, f"{name}.parquet"), os.path.join(data_dir, name)
    return plain if os.path.exists(plain) and not os.path.exists(candidate) else candidate


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               **options) -> DataFrame:
    """Read ``path`` with an explicit schema.

    CSV files carry a header; quoted fields may hold commas, line breaks and doubled quotes.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("mode", "PERMISSIVE")
                  .option("multiLine", "true").option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)
