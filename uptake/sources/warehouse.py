"""The typed warehouse tables, mapped onto the canonical event and user shapes.

The warehouse records every tracked action; only ``engagement`` rows are
feature uses.  The filter is applied in the scan so that it reaches the
Parquet reader as a pushed filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.sources import schemas
from uptake.sources.io import read_table

ENGAGEMENT = "engagement"

# Label given to activated accounts; never-activated accounts are 'trial'.
ACTIVATED_SEGMENT = "activated"


def read_product_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed warehouse events with their fixed schema."""
    return read_table(spark, path, schemas.PRODUCT_EVENTS)


def read_product_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed warehouse accounts with their fixed schema."""
    return read_table(spark, path, schemas.PRODUCT_USERS)


def normalize_product_events(product_events: DataFrame, event_type: str = ENGAGEMENT) -> DataFrame:
    """Engagement rows as canonical events: ``event_name`` becomes the feature.

    Rows with a NULL account, name or time are dropped; identical rows each
    stay.  The account id becomes its decimal text.
    """
    kept = product_events.where(
        (F.col("event_type") == event_type)
        & F.col("user_id").isNotNull()
        & F.col("event_name").isNotNull()
        & F.col("occurred_at").isNotNull()
    )
    return kept.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("event_name").alias("feature"),
        F.col("event_type"),
        F.col("occurred_at").cast("timestamp_ntz").alias("event_time"),
    )


def normalize_product_users(product_users: DataFrame, activated_label: str = ACTIVATED_SEGMENT) -> DataFrame:
    """Accounts as canonical users: never-activated accounts are ``trial``."""
    return product_users.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.when(F.col("activated_at").isNull(), F.lit("trial")).otherwise(F.lit(activated_label)).alias("user_type"),
        F.to_date("created_at").alias("signup_date"),
    )


@dataclass(frozen=True)
class EventMapping:
    """Which columns of a warehouse table hold user, feature and time, and a value that rows must have."""

    user: str
    feature: str
    time: str
    where: tuple[str, str] | None = None


PRODUCT_EVENTS_MAPPING = EventMapping("user_id", "event_name", "occurred_at", ("event_type", ENGAGEMENT))
LAUNCH_EVENTS_MAPPING = EventMapping("account_id", "action", "happened_at")


def mapped_events(table: DataFrame, mapping: EventMapping) -> DataFrame:
    """Rows of any event table as canonical events; rows with a null in a mapped column are dropped."""
    if mapping.where:
        table = table.where(F.col(mapping.where[0]) == mapping.where[1])
    return table.select(
        F.col(mapping.user).cast("string").alias("user_id"), F.col(mapping.feature).alias("feature"),
        F.lit(ENGAGEMENT).alias("event_type"), F.col(mapping.time).cast("timestamp_ntz").alias("event_time"),
    ).dropna(subset=["user_id", "feature", "event_time"])
