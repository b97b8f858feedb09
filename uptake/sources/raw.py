"""The raw text exports: validation, quarantine and user de-duplication.

The event export has no row id and arrives dirty (null keys, broken or
padded times, duplicates).  ``classify_events`` decides, in one narrow
projection, whether a row is usable; valid rows become typed events and the
others go to a quarantine with a reason, so that every input row is
accounted for exactly once.  Nothing is de-duplicated: identical event rows
are separate uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.sources import schemas
from uptake.sources.io import read_table

# Accepted layout of an event time once surrounding spaces and tabs are removed.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Accepted layout of a signup date once surrounding spaces are removed.
SIGNUP_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Quarantine reasons, tested in this order.
NULL_USER, NULL_FEATURE, BAD_TIME = "null_user", "null_feature", "bad_time"


def read_feature_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw event export with its fixed all-text schema (no inference)."""
    return read_table(spark, path, schemas.RAW_EVENTS, fmt)


def read_app_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw account export with its fixed all-text schema."""
    return read_table(spark, path, schemas.RAW_USERS, fmt)


def parse_event_time(text) -> Column:
    """Typed time of a raw ``YYYY-MM-DD HH:MM:SS`` text, or NULL.

    Leading and trailing spaces and tabs are ignored.  The layout is checked
    exactly first; the cast then rejects impossible calendar values (30
    February, hour 25) and yields a timestamp without zone, so the session
    time zone plays no part.
    """
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t"))
    return F.when(t.rlike(EVENT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_signup_date(text) -> Column:
    """Typed date of a raw ``YYYY-MM-DD`` text (spaces trimmed), or NULL if it is not a real date."""
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" "))
    return F.when(t.rlike(SIGNUP_DATE_PATTERN), t.try_cast("date"))


def classify_events(raw: DataFrame, *kept: str) -> DataFrame:
    """Raw rows (with the further columns ``kept``) plus ``parsed_time`` (typed time or NULL)
    and ``reason`` (NULL when valid)."""
    parsed = raw.select("user_id", "feature", "event_type", "event_time", *kept,
                        parse_event_time("event_time").alias("parsed_time"))
    reason = (
        F.when(F.col("user_id").isNull(), F.lit(NULL_USER))
        .when(F.col("feature").isNull(), F.lit(NULL_FEATURE))
        .when(F.col("parsed_time").isNull(), F.lit(BAD_TIME))
    )
    return parsed.withColumn("reason", reason)


def valid_events(classified: DataFrame) -> DataFrame:
    """Typed events from classified rows: one row per valid raw row, duplicates kept."""
    # The explicit not-null keys are implied by the reason; stating them lets
    # Parquet skip null keys and keeps joins from adding the checks again.
    usable = F.col("reason").isNull() & F.col("user_id").isNotNull() & F.col("feature").isNotNull()
    return classified.where(usable).select(
        "user_id", "feature", "event_type", F.col("parsed_time").alias("event_time")
    )


def rejected_events(classified: DataFrame) -> DataFrame:
    """Quarantine from classified rows: the raw text of each refused row and its reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "user_id", "feature", "event_type", "event_time", "reason"
    )


def classified_day_grain(classified: DataFrame, *kept: str) -> DataFrame:
    """One aggregate holding both the day grain of the valid rows and the refused rows.

    Valid rows are counted per (user, feature, day); refused rows are counted
    per distinct raw row and reason.  Columns: ``user_id, feature,
    event_date, event_type, event_time, reason, n`` (``event_type`` and the
    raw ``event_time`` only on refused rows, ``event_date`` only on valid
    ones).  It lets a job read the export once and still write the
    quarantine row for row (see ``rejected_from_grain``), while what it
    keeps is about the size of the day grain.  Rows that differ in a column
    of ``kept`` are counted apart.
    """
    ok = F.col("reason").isNull()
    return classified.groupBy(
        "user_id", "feature",
        F.when(ok, F.to_date("parsed_time")).alias("event_date"),
        F.when(~ok, F.col("event_type")).alias("event_type"),
        F.when(~ok, F.col("event_time")).alias("event_time"),
        "reason", *kept,
    ).agg(F.count(F.lit(1)).alias("n"))


def rejected_from_grain(grain: DataFrame, *kept: str) -> DataFrame:
    """The quarantine from ``classified_day_grain``: each refused row as often as it arrived."""
    refused = grain.where(F.col("reason").isNotNull())
    return refused.select(
        "user_id", "feature", "event_type", "event_time", "reason", *kept,
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"),
    ).drop("copy")


def load_feature_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw export and return its valid rows as typed events."""
    return valid_events(classify_events(read_feature_events(spark, path, fmt)))


def dedupe_users(raw_users: DataFrame) -> DataFrame:
    """One typed row per ``user_id`` (compared byte for byte).

    Among a user's rows the one with the earliest valid signup date wins,
    then the smallest ``user_type``; NULLs lose both times.  The choice is a
    single ``min`` over an ordered struct, so it partially aggregates before
    the shuffle and does not depend on row order.
    """
    typed = raw_users.select(
        "user_id", F.col("user_type"), parse_signup_date("signup_date").alias("signup_date")
    )
    best = F.min(
        F.struct(
            F.col("signup_date").isNull().alias("no_date"),
            F.col("signup_date"),
            F.col("user_type").isNull().alias("no_type"),
            F.col("user_type"),
        )
    ).alias("best")
    return typed.groupBy("user_id").agg(best).select(
        "user_id", F.col("best.user_type").alias("user_type"), F.col("best.signup_date").alias("signup_date")
    )


def load_app_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw account export and keep one typed row per user."""
    return dedupe_users(read_app_users(spark, path, fmt))
