"""Misspelled feature names matched to the catalog by edit distance.

Two names within ``k`` edits have a form in common that each of them gives
when at most ``k`` characters are left out.  Joining on those forms finds all
candidates by equal keys; only they are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(name: str | Column) -> Column:
    """A name with A to Z in lower case; other characters stay as they are."""
    return F.translate(name, CAPITALS, CAPITALS.lower())


def shortened_forms(name: Column, max_distance: int) -> Column:
    """All forms of a name with up to ``max_distance`` characters left out."""
    def without_one(form: Column) -> Column:
        places = F.when(F.length(form) > 0, F.sequence(F.lit(1), F.length(form))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))

    forms = F.array(name)
    for _ in range(max_distance):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, without_one))))
    return forms


def feature_repairs(values: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """``raw_feature, feature`` for each misspelled value of ``values.feature``.

    A value outside the catalog belongs to the catalog feature that the fewest
    inserted, deleted or replaced characters away from it, if there is one such
    feature and it is at most ``max_distance`` away.  Case does not count for A
    to Z.  Values that match no feature, or several equally well, are left out.
    """
    listed = catalog.select("feature").where(F.col("feature").isNotNull()).distinct()
    names = listed.select("feature", folded("feature").alias("name"))
    # Values of a length that no feature can match have no forms made of them.
    longest = names.select(F.max(F.length("name"))).scalar()
    unlisted = (values.select(F.col("feature").alias("raw_feature")).distinct()
                .where(F.length("raw_feature") <= longest + max_distance)
                .join(listed.withColumnRenamed("feature", "raw_feature"), "raw_feature", "left_anti")
                .withColumn("raw_name", folded("raw_feature")))
    with_forms = lambda df, name: df.select("*", F.explode(shortened_forms(F.col(name), max_distance)).alias("form"))
    near = (with_forms(unlisted, "raw_name").join(with_forms(names, "name"), "form")
            .select("raw_feature", "feature", F.levenshtein("raw_name", "name").alias("distance")).distinct()
            .where(F.col("distance") <= max_distance))
    nearest = near.groupBy("raw_feature", "distance").agg(F.min("feature").alias("feature"), F.count("*").alias("n"))
    best = nearest.groupBy("raw_feature").agg(F.min(F.struct("distance", "n", "feature")).alias("best"))
    return best.where(F.col("best.n") == 1).select("raw_feature", F.col("best.feature").alias("feature"))


def repaired_events(events: DataFrame, repairs: DataFrame) -> DataFrame:
    """Events with misspelled features put right; ``raw_feature`` keeps the value as it arrived."""
    renamed = events.withColumnRenamed("feature", "raw_feature")
    repairs = repairs.withColumnRenamed("feature", "repaired")
    return renamed.join(repairs, "raw_feature", "left").select(
        "user_id", F.coalesce("repaired", "raw_feature").alias("feature"), "event_type", "event_time", "raw_feature")
