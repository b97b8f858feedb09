"""Checks on one load of the raw exports, to judge a run before publishing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.sources.raw import BAD_TIME, NULL_FEATURE, NULL_USER

# Names of the checks, in report order.
CHECKS = (
    "input_rows", "valid_rows", "null_user", "null_feature", "bad_time", "duplicate_rows",
    "unknown_user_rows", "unlisted_feature_rows", "user_rows", "distinct_users", "conflicting_users",
)


def unlisted_features(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feature values of valid events that are not exactly a catalog feature, with rows and users.

    Rows are counted per (feature, user) first, so a heavy account becomes
    one row per feature before the shuffle on feature.  The catalog is a
    fixed list of features and is broadcast.
    """
    per_user = events.groupBy("feature", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_feature = per_user.groupBy("feature").agg(F.sum("n").alias("event_rows"), F.count(F.lit(1)).alias("users"))
    listed = F.broadcast(catalog.select("feature").distinct())
    return per_feature.join(listed, "feature", "left_anti")


def event_quality_report(classified: DataFrame, raw_users: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per check with its row count; every check is always present.

    ``classified`` is the output of ``classify_events`` on the raw event
    export.  The export is read once: rows are counted per distinct
    (user, feature, type, typed time, reason), and every event check is
    derived from that one aggregate (its shuffle is reused by each check).
    The account export is likewise counted once per distinct raw row.
    """
    groups = classified.groupBy("user_id", "feature", "event_type", "parsed_time", "reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    reason = F.col("reason")
    n = F.col("n")
    event_counts = groups.agg(
        F.sum(n).alias("input_rows"),
        F.sum(F.when(reason.isNull(), n)).alias("valid_rows"),
        F.sum(F.when(reason == NULL_USER, n)).alias("null_user"),
        F.sum(F.when(reason == NULL_FEATURE, n)).alias("null_feature"),
        F.sum(F.when(reason == BAD_TIME, n)).alias("bad_time"),
        F.sum(F.when(reason.isNull(), n - 1)).alias("duplicate_rows"),
    )
    # Checks read ``groups`` whole and count valid rows conditionally, so that
    # every check shares one identical aggregate (a filter on its keys would
    # be pushed below it and defeat the reuse).
    valid_n = F.sum(F.when(reason.isNull(), n))
    versions = raw_users.groupBy("user_id", "user_type", "signup_date").agg(F.count(F.lit(1)).alias("n"))
    per_account = versions.groupBy("user_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    user_counts = per_account.agg(
        F.sum("rows").alias("user_rows"),
        F.count(F.lit(1)).alias("distinct_users"),
        F.count_if(F.col("versions") > 1).alias("conflicting_users"),
    )
    per_user = groups.groupBy("user_id").agg(valid_n.alias("n")).where(F.col("n") > 0)
    unknown = per_user.join(per_account.select("user_id"), "user_id", "left_anti").agg(
        F.sum("n").alias("unknown_user_rows")
    )
    per_feature = groups.groupBy("feature").agg(valid_n.alias("n")).where(F.col("n") > 0)
    listed = F.broadcast(catalog.select("feature").distinct())
    unlisted = per_feature.join(listed, "feature", "left_anti").agg(F.sum("n").alias("unlisted_feature_rows"))
    parts = [event_counts, unknown, unlisted, user_counts]
    # Each part is a global aggregate (exactly one row, even on empty input);
    # its columns are turned into (check, rows) rows and the parts stacked.
    stacked = None
    for part in parts:
        rows = part.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("rows"))
            for c in part.columns
        ])))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked
