"""Propensity models: held-out accuracy and the saved model."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.builders import events, weekly_uses
from tests.compare import assert_same_rows, rows_of
from uptake.operators.grains import daily_counts
from uptake.operators.propensity import churn_features
from uptake.plans import models
from uptake.plans.tables import day_grain, latest_date


def test_activation_model_on_held_out_accounts(spark, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = models.activation_propensity(spark, data_dir, scratch)
    assert scores.columns == ["user_id", "activation_score"]
    assert scores.where((F.col("activation_score") < 0) | (F.col("activation_score") > 1)).count() == 0
    assert models.test_auc(spark, scratch) >= 0.75
    reloaded = models.load_model(scratch)
    assert len(reloaded.stages) == 3


def test_power_user_model_on_held_out_users(spark, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = models.power_user_propensity(spark, data_dir, scratch)
    assert scores.count() > 0
    assert models.test_auc(spark, scratch) >= 0.75


def test_churn_scores_rank_the_pairs_that_stop(spark, scratch):
    # The test users of the smaller tables hold too few churned pairs to measure.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = models.churn_propensity(spark, data_dir, output_dir=scratch).collect()
    daily = day_grain(spark, data_dir)
    as_of = latest_date(daily) - dt.timedelta(days=30)
    stayed = {(r.user_id, r.feature) for r in daily.where(F.col("event_date") > F.lit(as_of)).collect()}
    kept = [r.churn_score for r in scores if (r.user_id, r.feature) in stayed]
    lost = [r.churn_score for r in scores if (r.user_id, r.feature) not in stayed]
    auc = sum((a > b) + (a == b) / 2 for a in lost for b in kept) / (len(lost) * len(kept))
    assert auc >= 0.7, (auc, len(lost), len(kept))
    assert models.test_auc(spark, scratch) >= 0.7


def test_churn_features_take_nothing_from_later_events(spark):
    as_of = dt.date(2025, 6, 30)
    past = weekly_uses("stays", "search", "2025-01-06", [3] * 26) + weekly_uses("stops", "search", "2025-01-06", [3] * 21)
    before = churn_features(daily_counts(events(spark, past)), as_of)
    later = past + weekly_uses("stops", "search", "2025-07-07", [9] * 4)
    assert_same_rows(rows_of(churn_features(daily_counts(events(spark, later)), as_of)), rows_of(before))
    labels = {(r.user_id, r.as_of_date): r.label for r in before.collect()}
    assert labels["stays", as_of] is None and ("stops", as_of) not in labels
    assert labels["stays", dt.date(2025, 5, 31)] == 0 and labels["stops", dt.date(2025, 5, 31)] == 1
