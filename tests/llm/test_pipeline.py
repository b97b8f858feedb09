import pytest

import corpus_pipeline
from tests.llm.texts import DOC_SCHEMA, documents


def test_stages_keep_clean_documents(spark, scratch, odd_dir):
    rows = documents(8)
    extra = [(5001, "these twelve words and a few more of them stand in the benchmark of this test too", None, None, 1)]
    spark.createDataFrame(rows + rows[:3] + extra, DOC_SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, extra[0][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = [r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()]
    assert len(found) == len(set(found)) and 5001 not in found
    texts = {i: t for i, t, *_ in rows}
    assert {i for i, t in texts.items() if t and list(texts.values()).count(t) == 1 and "edited" not in t
            and not any(o and "edited" in o and o[:20] == t[:20] for o in texts.values()) and any(c.isalpha() for c in t)
            } - set(found) == set()


def test_odd_tables_run(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    assert found.count() > 500 and found.where("not exact").count() == 0


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_known_languages_stay(spark, label):
    rows = [(5, "the cat and the dog", label, None, 1), (None, "a", label, None, 1), (2**60 + 1, "é", label, None, 1),
            (7, "123 !", label, None, 1), (8, None, label, None, 1), (9, "", label, None, 1)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOC_SCHEMA), "")
    assert {tuple(r) for r in kept.collect()} == set(rows[:3])


def test_single_held_out_document_stays(spark):
    docs = spark.createDataFrame([(5, "the cat and the dog", "en", None, 1)], DOC_SCHEMA)
    assert docs.where(corpus_pipeline.held_out()).count() == 1
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 1


def test_only_the_leaking_text_of_an_id_is_dropped(spark, scratch):
    passage = "these fourteen words stand in the benchmark and also in one of the documents"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(i, t, None, None, 1) for i in (None, 3, 2**60 + 1) for t in (f"See: {passage}", "a clean text", None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, DOC_SCHEMA), scratch)
    assert {tuple(r) for r in kept.collect()} == {row for row in rows if not (row[1] or "").startswith("See")}


def test_one_of_each_group_of_near_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    edited = [text.replace("word7 ", f"other{i} ") for i in range(3)]
    rows = [(None, edited[0]), (None, edited[1]), (None, "a text of its own under no id"), (9, text), (4, edited[2]),
            (2**60 + 1, text + " end"), (4, edited[2]), (5, "short"), (6, None), (6, "")]
    docs = spark.createDataFrame([(*r, None, None, 1) for r in rows], DOC_SCHEMA)
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert kept == {(4, edited[2]), (None, rows[2][1]), (5, "short"), (6, None), (6, "")}
    without_ids = corpus_pipeline.drop_near_copies(spark, docs.where("doc_id is null"), "").collect()
    assert len(without_ids) == 2 and rows[2][1] in {r.text for r in without_ids}


def test_stages_take_columns_of_any_name(spark, scratch):
    spark.createDataFrame([(1, "no such passage")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "one text", None, "a", 1), (2, "one  text", None, "b", 2), (3, "another", None, "c", 3)],
                                 "doc_id long, text string, lang string, _id string, key long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns, name
    clashing = docs.selectExpr("*", "'x' as _text", "1 as row", "1 as id", "2 as text_sha256", "3 as group")
    assert corpus_pipeline.drop_exact_copies(spark, clashing, scratch).count() == 2
    assert corpus_pipeline.drop_near_copies(spark, clashing, scratch).count() == 2
    assert corpus_pipeline.drop_benchmark_leaks(spark, clashing, scratch).count() == 3
