"""The product's feature catalog: a fixed, small list of canonical features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.sources import schemas
from uptake.sources.io import read_table


def read_feature_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog with its fixed schema."""
    return read_table(spark, path, schemas.FEATURE_CATALOG)
