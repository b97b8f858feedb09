"""Corpus preparation from raw documents to token ids.

Each stage takes the documents that the one before it kept.  Every stage but
the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import decontamination, exact_dedup, language, pieces, similar_sets
from uptake.llm.jobs import held_out, piece_model
from uptake.llm.tables import read, stored
from uptake.session import new_run_dir


def _rows_by(docs: DataFrame, **keys: Column) -> DataFrame:
    """The whole rows as one column ``row``, so that no column clashes with the keys beside it."""
    return docs.select(F.struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()])


def _key(doc_id: str) -> Column:
    """An id to join by, in which null equals null."""
    return F.coalesce(F.col(doc_id), F.lit((1 << 63) - 1))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, or no letter in it.

    Where no document is labelled with a language to learn from, all others stay.
    """
    model = language.learn(docs.where(~held_out() & (F.col("lang") != language.UNDETERMINED)))
    if model is None:
        return language.with_letters(docs)
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts, and one of its repeated rows."""
    kept = exact_dedup.deduplicate(docs).where("kept").select(_key("doc_id").alias("id"), "text_sha256")
    rows = _rows_by(docs, id=_key("doc_id"), text_sha256=F.sha2(exact_dedup.normalised(F.col("text")), 256))
    return rows.join(kept, ["id", "text_sha256"]).dropDuplicates(["id", "text_sha256"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of its repeated rows.

    Rows are told apart by id and text; a null id counts as larger than all others.
    """
    rows = _rows_by(docs, key=F.xxhash64("doc_id", "text"))
    groups = stored(similar_sets.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
                    .select(F.col("doc_id").alias("key"), F.col("class_id").alias("group")).distinct(), "near-groups")
    first = F.min_by("key", F.struct(_key("id"), "key"))
    kept = (groups.join(rows.select("key", F.col("row.doc_id").alias("id")).distinct(), "key")
            .groupBy("group").agg(first.alias("key")).select("key"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; other texts under the same id stay."""
    rows = _rows_by(docs, key=F.xxhash64("doc_id", "text"))
    found = decontamination.contaminated(rows.select(F.col("key").alias("doc_id"), "row.text"),
                                         read(spark, sf_dir, "benchmark"))
    leaked = stored(found.select(F.col("doc_id").alias("key")).distinct(), "leaked")
    return rows.join(leaked, "key", "left_anti").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result written and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
