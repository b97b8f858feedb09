import numpy as np

from tests.llm.texts import DOC_SCHEMA, documents
from uptake.llm.jobs import document_grades
from uptake.llm.quality import GradeModel, features, grade, graded_labels, learn


def test_grades_follow_the_words():
    texts = [f"{'awful ' * (i % 3 == 0)}{'dull ' * (i % 3 == 1)}some plain words {i}" for i in range(300)]
    grades = np.arange(300) % 3
    model = GradeModel.fit(features(texts[:200]), grades[:200], 3)
    tails = model.tails(features(texts[200:]))
    assert (np.diff(model.thresholds) > 0).all() and (tails[:, 0] >= tails[:, 1]).all()
    assert ((tails > 0.5).sum(axis=1) == grades[200:]).mean() > 0.95


def test_worst_label_counts(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 1), (2, 0, 0), (3, 1, 0), (4, None, 0), (5, 1, None)],
                                   "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, graded_labels(labels).collect())) == [(1, 0), (2, 1), (3, 2)]


def test_every_document_is_graded(spark, small_dir):
    found = document_grades(spark, small_dir)
    assert found.count() == 200
    assert found.where("expected_grade between 0 and 2 and tail_probability between 0 and 1").count() == 200


def test_odd_texts_and_no_ratings(spark):
    docs = spark.createDataFrame(documents(3), DOC_SCHEMA)
    rated = docs.selectExpr("doc_id", "text", "int(doc_id % 2) as grade")
    assert grade(docs, learn(rated, 2), 1).where("tail_probability is null").count() == 0
    assert learn(rated.limit(0), 2) is None
    assert grade(docs, None, 1).where("selected").count() == 0
