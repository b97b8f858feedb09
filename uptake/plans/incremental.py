"""Per-pair lifetime statistics kept current by merging batches of new events.

Lifetime statistics include distinct day and week counts, which cannot be
merged from pair totals alone, so the state is kept at the day grain: one
row per (user, feature, day) with its count, bounded by active days rather
than by events.  Days and pairs are bucketed tables: a batch rewrites only
the buckets of the pairs it holds, and no step reads earlier events.

A batch counts as merged once its pairs are indexed.  A restart resumes at
the first batch that is not; its days are added once, however often it ran.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from uptake.config import DEFAULT_RULES, TierRules
from uptake.functions.columns import PAIR, tier_name, tier_rank
from uptake.operators.grains import active_days_from_grain, pair_stats_from_weeks, weekly_counts
from uptake.plans import buckets
from uptake.session import shared_dir
from uptake.sources import raw

PAIRS = ("user_id string, feature string, total_uses long, active_days long, active_weeks long, "
         "first_use_date date, last_use_date date, adoption_tier string")


def merged_batches(spark: SparkSession, state_dir: str) -> list[int]:
    return buckets.versions(spark, os.path.join(state_dir, "pairs"))


def merge_batch(spark: SparkSession, raw_batch: DataFrame, batch_no: int, state_dir: str,
                rules: TierRules = DEFAULT_RULES) -> None:
    """Validate one raw batch, quarantine its refused rows and merge its events into the state."""
    if batch_no in merged_batches(spark, state_dir):
        return
    shared_dir(spark)
    grain = raw.classified_day_grain(raw.classify_events(raw_batch)).checkpoint()
    (raw.rejected_from_grain(grain).write.mode("overwrite")
     .parquet(os.path.join(state_dir, "rejected", f"batch={batch_no}")))
    stored_days = os.path.join(state_dir, "days")
    days = buckets.merge_days(active_days_from_grain(grain), stored_days, batch_no)
    stats = pair_stats_from_weeks(weekly_counts(days.repartition("user_id")))
    tier = tier_name(tier_rank("total_uses", "active_weeks", rules)).alias("adoption_tier")
    pairs = stats.select(*PAIR, "total_uses", "active_days", "active_weeks", "first_use_date", "last_use_date", tier)
    buckets.replace_buckets(pairs, os.path.join(state_dir, "pairs"), batch_no,
                            buckets.written_buckets(raw_batch.sparkSession, stored_days, batch_no))


def current_pairs(spark: SparkSession, state_dir: str) -> DataFrame:
    """The pair table after the last merged batch."""
    return buckets.read_table(spark, os.path.join(state_dir, "pairs"), PAIRS)


def merge_batches(spark: SparkSession, batch_paths: list[str], state_dir: str, fmt: str = "parquet") -> DataFrame:
    """Merge raw event batches in order (batch n is ``batch_paths[n]``), resuming after the last merged one."""
    for n, path in enumerate(batch_paths):
        merge_batch(spark, raw.read_feature_events(spark, path, fmt), n, state_dir)
    return current_pairs(spark, state_dir)
