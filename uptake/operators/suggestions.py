"""Features to suggest to each user: what it has not used yet, described by how likely it is to take it up.

Every (user, unused feature) row is described by three things known on a date:
how fast the feature is being taken up, how well it goes with what the user
already uses, and how new and active the user is.  A model fitted on an earlier date,
whose take-ups are known by now, weighs them (see ``uptake.plans.models``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import PAIR

# Take-ups within this many days count as the outcome of a suggestion.
OUTCOME_DAYS = 28
SUGGESTIONS = 3

SUGGESTION_FEATURES = (
    "log_rate", "log_share", "log_age", "affinity", "log_tenure", "log_active_days", "log_idle", "used_count",
    "rate_by_tenure", "share_by_tenure", "affinity_by_tenure", "rate_by_used", "share_by_used",
)


def candidates(catalog: DataFrame, as_of: dt.date) -> DataFrame:
    """The catalog features that were launched by ``as_of``, with their age in days."""
    return catalog.where(F.col("feature").isNotNull() & (F.col("launched_on") <= F.lit(as_of))).groupBy("feature").agg(
        F.datediff(F.lit(as_of), F.min("launched_on")).alias("age"))


def user_profiles(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Per user seen by ``as_of``: the features used with their first day, days since the first and last use, recent days."""
    recent = F.col("event_date") > F.date_sub(F.lit(as_of), OUTCOME_DAYS)
    pairs = daily.where(F.col("event_date") <= F.lit(as_of)).groupBy(*PAIR).agg(
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
        F.count_if(recent).alias("recent_days"))
    return pairs.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "first_date"))).alias("used"),
        F.datediff(F.lit(as_of), F.min("first_date")).alias("tenure"),
        F.datediff(F.lit(as_of), F.max("last_date")).alias("idle"), F.sum("recent_days").alias("recent_days"))


def _feature_facts(profiles: DataFrame, offered: DataFrame, as_of: dt.date) -> DataFrame:
    """Per candidate: its share of users, its recent take-up rate, and how its users overlap those of each other one."""
    names = offered.agg(F.collect_list("feature").alias("names")).select("names").scalar()
    # Users with the same features count once, with a weight; only candidates are paired, never all feature values.
    held = profiles.select(F.sort_array(F.array_intersect(F.map_keys("used"), names)).alias("held"))
    groups = held.groupBy("held").agg(F.count("*").alias("n"))
    total = groups.agg(F.sum("n").alias("total"))
    both = groups.select("n", "held", F.explode("held").alias("feature")).select(
        "n", "feature", F.explode("held").alias("other")).groupBy("feature", "other").agg(F.sum("n").alias("both"))
    users = both.where(F.col("feature") == F.col("other")).select("feature", F.col("both").alias("users"))
    others = users.select(F.col("feature").alias("other"), F.col("users").alias("other_users"))
    # Log of observed over expected overlap; ten users are added so that small features do not stand out by chance.
    expected = F.col("users") * F.col("other_users") / total.scalar()
    lifts = both.join(users, "feature").join(others, "other").where(F.col("feature") != F.col("other")).groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("other", F.log((F.col("both") + 10) / (expected + 10))))).alias("lifts"))
    recent = profiles.select(F.explode("used").alias("feature", "first_date")).where(
        F.col("first_date") > F.date_sub(F.lit(as_of), OUTCOME_DAYS)).groupBy("feature").agg(F.count("*").alias("recent"))
    facts = offered.join(users, "feature", "left").join(recent, "feature", "left").join(lifts, "feature", "left")
    known = F.coalesce(F.col("users"), F.lit(0))
    taken = F.coalesce(F.col("recent"), F.lit(0))
    days_offered = F.least(F.col("age") + 1, F.lit(OUTCOME_DAYS))
    return facts.select(
        "feature", known.alias("users"), F.log1p("age").alias("log_age"), F.log((known + 1) / (total.scalar() + 1)).alias("log_share"),
        F.log((taken + 1) * OUTCOME_DAYS / days_offered / (total.scalar() - known + taken + 1)).alias("log_rate"),
        F.coalesce("lifts", F.create_map().cast("map<string,double>")).alias("lifts"))


def unused_features(daily: DataFrame, catalog: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per user seen by ``as_of`` and candidate it has not used, with the columns of ``SUGGESTION_FEATURES``.

    ``users`` is how many users had used the candidate.  Later days of ``daily`` are ignored.
    """
    profiles = user_profiles(daily, as_of)
    facts = _feature_facts(profiles, candidates(catalog, as_of), as_of)
    # One row holds the facts of all candidates, as many as the catalog lists, and each user expands its own.
    offered = facts.agg(F.collect_list(F.struct("*")).alias("facts")).select("facts").scalar()
    rows = profiles.select("*", F.explode(offered).alias("fact")).where(~F.map_contains_key("used", F.col("fact.feature")))
    lifts = F.transform(F.map_keys("used"), lambda other: F.coalesce(F.try_element_at(F.col("fact.lifts"), other), F.lit(0.0)))
    described = rows.select(
        "user_id", "fact.feature", "fact.users", "fact.log_rate", "fact.log_share", "fact.log_age",
        F.aggregate(lifts, F.lit(0.0), lambda total, lift: total + lift).alias("affinity"),
        F.log1p("tenure").alias("log_tenure"), F.log1p("recent_days").alias("log_active_days"),
        F.log1p("idle").alias("log_idle"), F.size("used").cast("double").alias("used_count"))
    return described.select(
        "*", (F.col("log_rate") * F.col("log_tenure")).alias("rate_by_tenure"),
        (F.col("log_share") * F.col("log_tenure")).alias("share_by_tenure"),
        (F.col("affinity") * F.col("log_tenure")).alias("affinity_by_tenure"),
        (F.col("log_rate") * F.col("used_count")).alias("rate_by_used"),
        (F.col("log_share") * F.col("used_count")).alias("share_by_used"))


def taken_up(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """The pairs first used in the ``OUTCOME_DAYS`` days after ``as_of``."""
    first = daily.groupBy(*PAIR).agg(F.min("event_date").alias("first_date"))
    return first.where((F.col("first_date") > F.lit(as_of)) & (F.col("first_date") <= F.date_add(F.lit(as_of), OUTCOME_DAYS))).select(*PAIR)


def best_unused(rows: DataFrame, score: str, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` rows of each user with the highest ``score``, equal scores in the order of the features' names."""
    order = Window.partitionBy("user_id").orderBy(F.col(score).desc(), "feature")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= k).select("user_id", "rank", "feature")
