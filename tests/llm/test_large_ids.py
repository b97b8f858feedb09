"""Ids beyond the whole numbers that floating point can hold, next to null ones."""

from uptake.llm import decontamination, language, quality, warc

LARGE = 2**60 + 1
PASSAGE = "these fourteen words stand in the benchmark and also in one of the documents"


def test_documents_keep_their_ids(spark):
    docs = spark.createDataFrame([(LARGE, PASSAGE, "en"), (LARGE + 2, PASSAGE, "de"), (None, PASSAGE, "en")],
                                 "doc_id long, text string, lang string").coalesce(1)
    ids = {LARGE, LARGE + 2, None}
    assert {r.doc_id for r in language.identify(docs, language.learn(docs)).collect()} == ids
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated(docs, items).collect()} == ids
    rated = docs.selectExpr("doc_id", "text", "int(lang = 'en') as grade")
    assert {r.doc_id for r in quality.grade(docs, quality.learn(rated, 2), 1).collect()} == ids


def test_pages_refer_to_pages_that_exist(spark, scratch):
    pages = spark.createDataFrame([(i, "http://a.example/", "x" * 200) for i in (LARGE, LARGE + 2, LARGE + 4, None)],
                                  "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.archive_pages(pages, scratch).collect()}
    assert found == {LARGE: ("response", None), LARGE + 2: ("revisit", LARGE), LARGE + 4: ("revisit", LARGE),
                     None: ("revisit", LARGE)}
