from pyspark.sql import functions as F

from uptake.llm import tables
from uptake.llm.jobs import document_languages
from uptake.llm.language import identify, learn


def test_held_out_languages_are_found(spark, small_dir):
    found = document_languages(spark, small_dir)
    labels = tables.read(spark, small_dir, "documents").select("doc_id", "lang")
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts_and_missing_labels(spark):
    schema = "doc_id long, text string, lang string, score string"
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", None),
                                  (3, None, "en", None), (4, "123 !", None, None), (None, "the end", None, None)], schema)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, learn(docs)).collect()}
    assert found[3] == found[4] == ("und", 0.0)
    assert found[1][0] == "en" and found[2][0] == "de" and found[None][0] == "en"
    assert learn(docs.where("lang is null")) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
