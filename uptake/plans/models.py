"""Propensity models: train on early behaviour, keep the model, score every row.

Training, scoring and evaluation are Spark ML pipelines (vector assembly,
scaling, logistic regression), so they run distributed like the reports.
Rows are split by a fixed rule on the id into training and test sets; test
labels are never used for training.  Each run saves the fitted model and a
one-row metrics table with the test-set area under the ROC curve.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.columns import PAIR
from uptake.operators.grains import daily_counts
from uptake.operators.propensity import (ACCOUNT_FEATURES, CHURN_DAYS, CHURN_FEATURES, PAIR_FEATURES,
                                         account_features, churn_features, pair_features_from_days)
from uptake.operators.suggestions import (OUTCOME_DAYS, SUGGESTION_FEATURES, best_unused, taken_up, unused_features)
from uptake.plans.reports import mapped_event_log
from uptake.plans.tables import Inputs, day_grain, latest_date, output_folder, publish
from uptake.session import shared_dir
from uptake.sources import schemas
from uptake.sources.io import read_table


def _pipeline(features) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def train_and_score(rows: DataFrame, features, is_test, out: str, score_name: str) -> DataFrame:
    """Fit on the training rows, save the model and test AUC under ``out``, and score every row.

    Rows without a label are scored only.  Where the training rows do not have
    both outcomes, as in a short history, there is no model and every score is null.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    # Fitting, scoring and evaluation all read the feature table: materialise it once.
    tagged = rows.withColumn("is_test", is_test).checkpoint()
    training = tagged.where(~F.col("is_test") & F.col("label").isNotNull())
    if training.select("label").distinct().count() < 2:
        return tagged.withColumn(score_name, F.lit(None).cast("double"))
    model = _pipeline(features).fit(training)
    model.write().overwrite().save(os.path.join(out, "model"))
    scored = model.transform(tagged).withColumn(score_name, vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol=score_name, labelCol="label",
                                        metricName="areaUnderROC").evaluate(
            scored.where(F.col("is_test") & F.col("label").isNotNull()))
    spark.createDataFrame([("test_auc", float(auc))], "metric string, value double").write.mode(
        "overwrite").parquet(os.path.join(out, "metrics"))
    return scored


def load_model(path: str) -> PipelineModel:
    """A saved propensity model, for scoring later rows."""
    return PipelineModel.load(os.path.join(path, "model"))


def test_auc(spark: SparkSession, out: str) -> float:
    return spark.read.parquet(os.path.join(out, "metrics")).where("metric = 'test_auc'").first()["value"]


def activation_propensity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score each eligible warehouse account's chance of activation from its first two weeks.

    Accounts whose id is divisible by 5 form the test set.
    """
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, "activation_propensity", output_dir)
    rows = account_features(inputs.product_users(), inputs.product_events())
    scored = train_and_score(rows, ACCOUNT_FEATURES, F.col("user_id") % 5 == 0, out, "activation_score")
    return scored.select("user_id", "activation_score")


def power_user_propensity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score each pair's chance of becoming a power user from its first two weeks with the feature.

    Users whose id hashes to 0 modulo 5 form the test set, so a user's pairs
    are never split between training and test.
    """
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, "power_user_propensity", output_dir)
    daily = day_grain(spark, data_dir)
    rows = pair_features_from_days(daily, inputs.users(), last_day=latest_date(daily))
    is_test = F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0
    scored = train_and_score(rows, PAIR_FEATURES, is_test, out, "power_user_score")
    return scored.select("user_id", "feature", "first_use_date", "power_user_score", "is_test", "label")


def churn_propensity(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Score how likely each active regular or power user of a feature is to stop using it within 30 days.

    ``as_of`` defaults to 30 days before the latest event.  The model learns
    from earlier dates whose outcomes were known by then.  Users whose id
    hashes to 0 modulo 5 form the test set.
    """
    out = output_folder(spark, "churn_propensity", output_dir)
    daily = day_grain(spark, data_dir)
    if as_of is None and (last := latest_date(daily)):
        as_of = last - dt.timedelta(days=CHURN_DAYS)
    is_test = F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0
    scored = train_and_score(churn_features(daily, as_of), CHURN_FEATURES, is_test, out, "churn_score")
    return scored.where(F.col("as_of_date") == F.lit(as_of)).select(*PAIR, "churn_score")


def suggest_features(events: DataFrame, catalog: DataFrame, out: str, as_of: dt.date | None = None) -> DataFrame:
    """Up to three features for each user that it is likeliest to take up next: ``user_id, rank, feature``.

    Candidates are the features of ``catalog`` launched by ``as_of`` (default: 28
    days before the latest event) that the user has not used.  The model learns
    from the take-ups of the 28 days before ``as_of`` and is saved in ``out``;
    where nothing was taken up then, the most used candidates are suggested.
    ``out/metrics`` reports the first uses of the 28 days after ``as_of``, and how
    many of them these suggestions name and how many the most used candidates would.
    """
    spark = events.sparkSession
    shared_dir(spark)
    daily = daily_counts(events).checkpoint()
    if as_of is None:
        as_of = (latest_date(daily) or dt.date.max) - dt.timedelta(days=OUTCOME_DAYS)
    known = daily.where(F.col("event_date") <= F.lit(as_of))
    before = as_of - dt.timedelta(days=OUTCOME_DAYS)
    outcome = taken_up(known, before).withColumn("taken", F.lit(1.0))
    training = unused_features(known, catalog, before).join(outcome, ["user_id", "feature"], "left").withColumn(
        "label", F.coalesce("taken", F.lit(0.0))).checkpoint()
    rows = unused_features(known, catalog, as_of).checkpoint()
    if training.select("label").distinct().count() == 2:
        model = _pipeline(SUGGESTION_FEATURES).fit(training)
        model.write().overwrite().save(os.path.join(out, "model"))
        scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = rows.withColumn("score", F.col("users"))
    suggested = publish(best_unused(scored, "score"), out, "suggestions")
    later = taken_up(daily, as_of).join(rows.select("user_id", "feature"), ["user_id", "feature"]).checkpoint()
    named = {"first_uses": later, "suggested": later.join(suggested, ["user_id", "feature"]),
             "most_used": later.join(best_unused(rows, "users"), ["user_id", "feature"])}
    counts = [(name, float(found.count())) for name, found in named.items()]
    spark.createDataFrame(counts, "metric string, value double").write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    return suggested


def feature_suggestions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Suggest features of both catalogs to every account of the warehouse, for hints inside the product."""
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, "feature_suggestions", output_dir)
    launched = read_table(spark, inputs.path("launch_catalog"), schemas.FEATURE_CATALOG)
    return suggest_features(mapped_event_log(spark, data_dir, out), inputs.catalog().unionByName(launched), out, as_of)
