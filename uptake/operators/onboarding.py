"""How users enter the product: their first feature and the sign-up steps of new accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import days_between, pct
from uptake.operators.series import first_use
from uptake.session import shared_dir

# The sign-up flow of a new account, in order.
SIGNUP_STEPS = ("account_started", "email_entered", "profile_completed", "account_confirmed")

SIGNUP_FLOW = "signup_flow"


def entry_feature_share(events: DataFrame) -> DataFrame:
    """Per feature: users whose very first use of the product was this feature, and their share.

    A user's entry feature is the feature of their earliest event; when
    several features share that exact time, each of them counts.  The first
    time is found per (user, feature) with a map-side combine, then per user
    over those few rows.
    """
    per_pair = events.groupBy("user_id", "feature").agg(F.min("event_time").alias("first_time"))
    first_of_user = F.min("first_time").over(Window.partitionBy("user_id"))
    entries = per_pair.withColumn("user_first", first_of_user).where(F.col("first_time") == F.col("user_first"))
    # Every user has an entry feature, so the entries also count all users.
    users = entries.agg(F.count_distinct("user_id")).scalar()
    counts = entries.groupBy("feature").agg(F.count(F.lit(1)).alias("entering_users"))
    return counts.select("feature", "entering_users", pct("entering_users", users).alias("pct_of_users"))


def signup_step_funnel(product_events: DataFrame, steps=SIGNUP_STEPS) -> DataFrame:
    """Per sign-up step: accounts reaching it, share of started accounts, conversion from the
    previous step, and the median minutes from the account's first start step.

    Each account's first time at each step is one aggregate per (account,
    step); the per-step figures aggregate those rows.
    """
    flow = product_events.where(
        (F.col("event_type") == SIGNUP_FLOW) & F.col("user_id").isNotNull()
        & F.col("occurred_at").isNotNull() & F.col("event_name").isin(*steps)
    )
    per_account = flow.groupBy("user_id", "event_name").agg(F.min("occurred_at").alias("first_at"))
    start = F.min(F.when(F.col("event_name") == steps[0], F.col("first_at"))).over(Window.partitionBy("user_id"))
    timed = per_account.withColumn("started_at", start)
    minutes = (F.unix_timestamp("first_at") - F.unix_timestamp("started_at")) / 60.0
    per_step = timed.groupBy(F.col("event_name").alias("step")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.median(minutes).alias("median_minutes_from_start"),
    )
    # From the list of steps, so that one that nobody reached shows as 0.
    listed = product_events.sparkSession.createDataFrame([(i, s) for i, s in enumerate(steps, start=1)],
                                                         "step_number long, step string")
    per_step = listed.join(per_step, "step", "left").withColumn("accounts", F.coalesce("accounts", F.lit(0)))
    # One row per step: a single-partition window over a handful of rows.
    ordered = Window.orderBy("step_number")
    started = F.first("accounts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    previous = F.lag("accounts").over(ordered)
    return per_step.select(
        "step_number", "step", "accounts",
        F.when(F.col("step_number") == 1, pct("accounts", "accounts"))
        .otherwise(pct("accounts", started)).alias("pct_of_started"),
        pct("accounts", previous).alias("step_conversion_pct"),
        F.round("median_minutes_from_start", 1).alias("median_minutes_from_start"),
    )


def next_feature_adopted(events: DataFrame) -> DataFrame:
    """Per feature: which feature its users took up next, how many of them, and the median days until then.

    ``next_feature`` is null for users who took up nothing after it.  Features
    first used at the same time are ordered by name.
    """
    by_time = Window.partitionBy("user_id").orderBy("first_use_time", "feature")
    steps = first_use(events).select(
        "feature", F.lead("feature").over(by_time).alias("next_feature"),
        days_between(F.lead("first_use_date").over(by_time), "first_use_date").alias("days"))
    counts = steps.groupBy("feature", "next_feature").agg(
        F.count(F.lit(1)).alias("users"), F.median("days").cast("double").alias("median_days"))
    everyone = F.sum("users").over(Window.partitionBy("feature"))
    return counts.select("feature", "next_feature", "users", pct("users", everyone).alias("share_pct"), "median_days")


def common_adoption_paths(events: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Orders of two or more features in which many users took them up, with other features allowed in between.

    A path must be followed by two users at least and by ``min_share_pct``
    percent of all users.  Paths grow by one feature at a time from paths that
    are common themselves, since a longer path has no more users than its
    beginning.  Equal orders are counted once, with their number of users.
    """
    shared_dir(events.sparkSession)
    order = F.transform(F.array_sort(F.collect_list(F.struct("first_use_time", "feature"))), lambda step: step["feature"])
    orders = (first_use(events).groupBy("user_id").agg(order.alias("features")).groupBy("features")
              .agg(F.count(F.lit(1)).alias("users")).checkpoint())
    everyone = orders.agg(F.sum("users")).first()[0] or 0
    grown = orders.select(F.array().cast("array<string>").alias("path"), "features", "users")
    found = None
    while True:
        # What follows the path's last feature, and each way to go on.
        steps = grown.select("path", "features", "users", F.posexplode("features").alias("at", "step")).select(
            F.array_append("path", F.col("step")).alias("path"), "users",
            F.slice("features", F.col("at") + 2, F.size("features")).alias("features"))
        counts = steps.groupBy("path").agg(F.sum("users").alias("followers"))
        common = counts.where((F.col("followers") >= 2) & (100 * F.col("followers") >= min_share_pct * everyone))
        grown = steps.join(common, "path").checkpoint()
        paths = grown.select("path", F.col("followers").alias("users")).distinct()
        found = paths if found is None else found.unionByName(paths)
        if grown.isEmpty():
            return found.where(F.size("path") >= 2).select("path", "users", (100 * F.col("users") / everyone).alias("share_pct"))
        grown = grown.drop("followers")
