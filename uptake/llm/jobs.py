"""Ready-made corpus jobs over a data folder that holds ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import (decontamination, exact_dedup, fill_middle, language, pieces, quality, ranked_search,
                        repeated_bytes, sharding, similar_sets, token_counts, url_filter, warc)
from uptake.llm.tables import read
from uptake.session import new_run_dir

# Which hosts and paths to keep or refuse: host, path, action.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(read(spark, data_dir, "documents"), piece_model())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as written to WARC archives and read back, with repeated pages as revisits."""
    return warc.archive_pages(read(spark, data_dir, "pages"), new_run_dir(spark, "warc"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and the digest of the rest."""
    return repeated_bytes.remove_repeats(read(spark, data_dir, "documents"), with_bytes=False)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document and its number of links."""
    return similar_sets.near_duplicates(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal size; equal texts share a shard."""
    return sharding.shard_documents(read(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each group of equal texts."""
    return exact_dedup.deduplicate(read(spark, data_dir, "documents"))


def held_out() -> Column:
    """Documents that no language model is fitted on: a quarter of all, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document (0 toxic, 1 poor, 2 good), learned from the labels."""
    docs = read(spark, data_dir, "documents")
    rated = docs.select("doc_id", "text").join(quality.graded_labels(read(spark, data_dir, "labels")), "doc_id")
    return quality.grade(docs, quality.learn(rated, 3), wanted=2)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.filter_urls(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that each benchmark item's words rank highest."""
    index = ranked_search.build_index(read(spark, data_dir, "documents"))
    return ranked_search.search(index, read(spark, data_dir, "benchmark"), k=50)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged for fill-in-the-middle training, with digests of the output and of the way back."""
    moved = fill_middle.fill_in_middle(read(spark, data_dir, "documents"))
    return fill_middle.restore(moved).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it is too long for a context of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer, limit=2048)
