"""Exact deduplication by Grace hash partitioning.

Records are dealt to buckets by the hash of their text, and a bucket that is
too large for one task's memory is split again by another hash until it fits.
The buckets lie on disk in Spark's shuffle files.  A task reads one bucket
into a hash table that compares complete texts (a Python dict: open addressing,
full comparison of keys), and this comparison alone decides which texts are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.tables import stored

# Copies of one text that travel as one row.
MOST_IDS = 200_000


def normalised(text: Column) -> Column:
    """Null as the empty text; every run of space, tab and line-break characters as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merged_copies(texts: DataFrame, most_chars: int) -> DataFrame:
    """Rows of equal text that meet in a task as one row: ``part`` (its number), ``text, ids``."""

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, chars, rows = {}, 0, 0
        for frame in frames:
            for text, doc_id in zip(frame["text"], frame["doc_id"].tolist()):
                ids = table.get(text)
                if ids is None:
                    table[text] = [doc_id]
                    chars += len(text)
                else:
                    ids.append(doc_id)
                rows += 1
                if chars > most_chars or rows >= MOST_IDS:
                    yield pd.DataFrame({"text": list(table), "ids": list(table.values())})
                    table, chars, rows = {}, 0, 0
        if table:
            yield pd.DataFrame({"text": list(table), "ids": list(table.values())})

    # The numbers hold once they are written: a task that is done again changes none of them.
    return stored(texts.mapInPandas(merge, "text string, ids array<long>").select(
        F.monotonically_increasing_id().alias("part"), F.xxhash64("text").alias("hash"),
        F.octet_length("text").cast("long").alias("n_bytes"), "text", "ids"), "exact-parts")


def in_buckets(parts: DataFrame, bucket_bytes: int) -> DataFrame:
    """``parts`` with a ``bucket``: at most ``bucket_bytes`` of text each, or a single text and its copies."""
    total = parts.agg(F.sum("n_bytes")).first()[0] or 0
    dealt = parts.withColumn("bucket", F.pmod("hash", F.lit(2 * total // bucket_bytes + 1)).cast("string"))
    level = 0
    while True:
        sizes = dealt.groupBy("bucket").agg(F.sum("n_bytes").alias("size"), F.min("hash").alias("lo"), F.max("hash").alias("hi"))
        large = stored(sizes.where((F.col("size") > bucket_bytes) & (F.col("lo") != F.col("hi"))).select(
            "bucket", F.ceil(2 * F.col("size") / bucket_bytes).alias("pieces")), "large-buckets")
        if large.isEmpty():
            return dealt
        level += 1
        piece = F.pmod(F.xxhash64("hash", F.lit(level)), F.col("pieces"))
        dealt = dealt.join(large, "bucket", "left").withColumn(
            "bucket", F.concat_ws(".", "bucket", piece.cast("string"))).drop("pieces")


def _resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the texts of one bucket: for each part the id that stays, the part that holds it, and the group's size."""
    table = {}
    for frame in frames:
        for text, part, least, n in zip(frame["text"], frame["part"].tolist(), frame["least"].tolist(), frame["n"].tolist()):
            group = table.get(text)
            if group is None:
                table[text] = [(least, part), n, [part]]
            else:
                group[0] = min(group[0], (least, part))
                group[1] += n
                group[2].append(part)
    rows = [(part, *keep, n, digest) for text, (keep, n, members) in table.items()
            for digest in [hashlib.sha256(text.encode("utf-8")).hexdigest()] for part in members]
    yield pd.DataFrame(rows, columns=["part", "keep_id", "keep_part", "group_size", "text_sha256"])


def deduplicate(docs: DataFrame, bucket_bytes: int = 32 << 20) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of documents with equal normalised text the smallest ``doc_id`` stays.
    Null and empty texts are equal.  Of repeated rows with that same id only
    one is marked ``kept``; a null id counts as larger than all others.  Other
    columns of ``docs`` are ignored.  Copies within a task are merged before the
    shuffle, and a bucket is read in batches, so a text that a third of all
    documents share is held in memory once.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id"), F.lit(last)).alias("doc_id"), normalised(docs["text"]).alias("text"))
    parts = _merged_copies(texts, bucket_bytes)

    resolved = in_buckets(parts, bucket_bytes).select(
        "bucket", "part", "text", F.array_min("ids").alias("least"), F.size("ids").cast("long").alias("n")).groupBy(
        "bucket").applyInPandas(_resolve, "part long, keep_id long, keep_part long, group_size long, text_sha256 string")
    # Of repeated rows of the surviving id, the first one in its part stays.
    stays = F.when(F.col("part") == F.col("keep_part"), F.array_position("ids", F.col("keep_id")) - 1)
    rows = parts.select("part", "ids").join(resolved, "part").withColumn("stays", stays).select(
        "keep_id", "group_size", "text_sha256", "stays", F.posexplode("ids").alias("place", "doc_id"))
    given = lambda c: F.when(F.col(c) != last, F.col(c))
    return rows.select(given("doc_id").alias("doc_id"), given("keep_id").alias("keep_id"), "group_size",
                       F.coalesce(F.col("place") == F.col("stays"), F.lit(False)).alias("kept"), "text_sha256")
