"""The full batch run: raw exports in, every adoption table out, restartable.

One run reads the event export once: its classified day grain (valid
rows counted per user, feature and day; refused rows counted per distinct
raw row and reason) is written to a staging table, about the size of the
day grain rather than of the export.  The quarantine is expanded from it
row for row.  The six result tables are built from it too, each with a
single shuffle of the day rows by user.  Each table is replaced whole, and a manifest
records finished tables under a run key, so a restarted run skips finished
tables and rewrites the rest: no table holds rows twice or rows of an older
run.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import funnel, series, tiers
from uptake.operators.grains import daily_from_grain, weekly_counts
from uptake.plans.storage import file_states, is_committed, record, recorded
from uptake.plans.tables import Inputs, output_folder, write_table
from uptake.sources import raw

# The tables one run writes, in order.
TABLES = (
    "rejected_events", "first_use_summary", "weekly_usage", "weekly_trend",
    "rolling_usage", "adoption_tiers", "adoption_funnel",
)


def input_run_key(spark: SparkSession, paths: list[str]) -> str:
    """A key for the input files of a run; a replaced, grown or added file gives another key."""
    states = [state for path in paths for state in file_states(spark, path)]
    return hashlib.sha1("\n".join(states).encode()).hexdigest()[:16]


def lifecycle_batch_run(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        run_key: str | None = None) -> DataFrame:
    """Write every adoption table for the exports in ``data_dir``; return ``table_name, rows``."""
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, "lifecycle", output_dir)
    key = run_key or input_run_key(spark, [inputs.path("feature_events"), inputs.path("app_users")])
    manifest = os.path.join(out, "_manifest")
    done = recorded(spark, manifest, key)

    staging = os.path.join(out, "_staging", key, "grain")
    if not is_committed(spark, staging):
        write_table(raw.classified_day_grain(inputs.classified()), staging)
    grain = spark.read.parquet(staging)
    users = inputs.users()

    d = daily_from_grain(grain)

    def build(name: str) -> DataFrame:
        if name == "rejected_events":
            return raw.rejected_from_grain(grain)
        if name == "first_use_summary":
            return series.first_use_summary_from_days(d)
        if name == "weekly_usage":
            return series.weekly_usage_from_weeks(weekly_counts(d))
        if name == "weekly_trend":
            return series.weekly_trend_from_weeks(weekly_counts(d))
        if name == "rolling_usage":
            return series.rolling_usage_from_days(d)
        if name == "adoption_tiers":
            return tiers.usage_standing(tiers.pair_tier_stats_from_days(d)).select(*tiers.TIER_COLUMNS)
        if name == "adoption_funnel":
            return funnel.funnel_from_pairs(tiers.segment_pairs(tiers.pair_tier_stats_from_days(d), users))
        raise ValueError(name)

    for name in TABLES:
        if name in done:
            continue
        path = os.path.join(out, name)
        write_table(build(name), path)
        rows = spark.read.parquet(path).count()
        record(spark, manifest, key, name, rows)
        done[name] = rows

    return spark.createDataFrame([(t, int(done[t])) for t in TABLES], "table_name string, rows bigint")
