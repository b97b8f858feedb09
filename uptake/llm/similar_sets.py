"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is the set of its runs of five words.  In each run of the join all
sets are split by one sampled shingle (the smallest under a hash), so similar
sets tend to stay together.  Buckets that are still large are split again by
further samples; small buckets, and large ones whose members nearly all stay
together, are compared pair by pair.  Enough independent runs are made for
the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.tables import stored
from uptake.llm.textarrays import mix, shingles, slices, words

WORDS = 5
SAMPLES = 16
NO_ID = (1 << 63) - 1

# Sizes of the tables in which a block of sets is compared.
STRIP = 256
COLUMNS = 1024
TASK_BYTES = 1 << 25


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair at the threshold has met with the wanted probability.

    A pair passes the first split with probability ``similarity`` and a later one,
    made by two samples, with ``1 - (1 - similarity)^2``.  Two later splits are
    allowed for, since all runs draw from the same samples and so miss the same
    pairs more often than independent ones would.
    """
    one_run = similarity * (1 - (1 - similarity) ** 2) ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - one_run))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty for a text without words."""
    hashes, owner = shingles(*words(texts), WORDS)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def set_id(members: np.ndarray) -> int:
    """A number that equal sets share."""
    total = np.add.reduce(mix(members * np.uint64(3)), dtype=np.uint64)
    return int(mix(np.array([total], np.uint64) + np.uint64(len(members))).view(np.int64)[0])


def _sketches(docs: DataFrame, samples: int) -> DataFrame:
    """``doc_id, set_id, size, samples`` (null for a text without words); ``size`` counts the shingles."""
    orders = mix(np.arange(101, 101 + samples, dtype=np.uint64)) | np.uint64(1)

    def sketch(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text", 2_000_000):
            sets = shingle_sets(list(frame["text"]))
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "set_id": pd.array([set_id(s) if len(s) else None for s in sets], "Int64"),
                "size": [len(s) for s in sets],
                "samples": [np.array([(s * order).min() for order in orders], np.uint64).view(np.int64)
                            if len(s) else None for s in sets]})

    return docs.mapInPandas(sketch, "doc_id long, set_id long, size long, samples array<long>")


def _buckets(sets: DataFrame, runs: int, samples: int, small: int) -> DataFrame:
    """``path, set_id, n`` for every bucket of two or more sets whose pairs are to be compared."""
    rows = sets.select("set_id", F.posexplode(F.slice("samples", 1, runs)).alias("run", "sample")).select(
        F.xxhash64("run", "sample").alias("path"), "set_id")
    finished = []
    while True:
        sizes = rows.groupBy("path").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
        level = stored(rows.join(sizes.where(F.col("n") > 1), "path"), "similar-buckets")
        finished.append(level.where(F.col("n") <= small))
        large = level.where(F.col("n") > small)
        if large.isEmpty():
            break
        # Two samples, chosen by the bucket's path, split each large bucket.
        first = F.pmod("path", F.lit(samples)).cast("int")
        second = F.pmod(first + 1 + F.pmod(F.shiftright("path", 8), F.lit(samples - 1)).cast("int"), F.lit(samples))
        split = stored(
            large.join(sets.select("set_id", "samples"), "set_id")
            .select("path", "set_id", "n", "members", F.explode(F.array(first, second)).alias("sample"), "samples")
            .select("path", "set_id", "n", "members", "sample",
                    F.xxhash64("path", "sample", F.get("samples", F.col("sample"))).alias("child")), "similar-splits")
        together = (split.groupBy("path", "n", "child").count().groupBy("path")
                    .agg(F.max(F.col("count") / F.col("n")).alias("together")))
        judged = split.join(together, "path")
        finished.append(judged.where(F.col("together") >= 0.5).select("path", "set_id", "n", "members").distinct())
        rows = judged.where(F.col("together") < 0.5).select(F.col("child").alias("path"), "set_id")
    every = finished[0]
    for more in finished[1:]:
        every = every.unionByName(more)
    # Several runs often form the same bucket; one of them is enough.
    kept = every.groupBy("n", "members").agg(F.min("path").alias("path")).select("path")
    return every.join(kept, "path").select("path", "set_id", "n")


def _strips(n: int) -> list[slice]:
    """Rows to work on at once, so that a table of all pairs of ``n`` sets is never needed in wide numbers."""
    return [slice(start, start + STRIP) for start in range(0, n, STRIP)]


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets reach the similarity."""
    sizes = np.array([len(s) for s in sets], np.float32)
    if len(sets) == 2:
        common = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)), np.float32)
    else:
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), times[column] > 1
        row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        common, order = np.zeros((len(sets), len(sets)), np.float32), np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            present = np.zeros((len(sets), COLUMNS), np.float32)
            present[row[a:b], column[a:b] - start] = 1
            for strip in _strips(len(sets)):
                common[strip] += present[strip] @ present.T
    alike = np.empty(common.shape, bool)
    for strip in _strips(len(sets)):
        either = sizes[strip, None] + sizes[None, :] - common[strip]
        alike[strip] = common[strip] >= similarity * either.astype(np.float64) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def _forget_met_before(alike: np.ndarray, path: int, paths: list[np.ndarray]) -> None:
    """Take out the pairs that also share a bucket with a smaller path, where their link is counted."""
    earlier = [p[p < path] for p in paths]
    flat = np.concatenate(earlier)
    values, column = np.unique(flat, return_inverse=True)
    row = np.repeat(np.arange(len(paths)), [len(e) for e in earlier])
    for start in range(0, len(values), COLUMNS):
        inside = (column >= start) & (column < start + COLUMNS)
        present = np.zeros((len(paths), min(COLUMNS, len(values) - start)), np.float32)
        present[row[inside], column[inside] - start] = 1
        for strip in _strips(len(paths)):
            alike[strip] &= present[strip] @ present.T == 0


def _compare(frame: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links and local group of each set, from all pairs of each block in the frame."""
    out = []
    for (path, low, high), block in frame.groupby(["path", "low", "high"], sort=False):
        block = block.drop_duplicates("set_id").sort_values("set_id")
        if len(block) < 2:
            continue
        alike = _similar([np.frombuffer(s, np.uint64) for s in block["shingles"]], similarity)
        if low != high:
            piece = block["piece"].to_numpy()
            alike &= piece[:, None] != piece[None, :]
        linked = alike.any(axis=1)
        if not linked.any():
            continue
        group = np.arange(len(block))
        while True:
            least = group.copy()
            for strip in _strips(len(block)):
                least[strip] = np.minimum(group[strip], np.where(alike[strip], group[None, :], len(block)).min(axis=1))
            least = least[least]
            if (least == group).all():
                break
            group = least
        _forget_met_before(alike, path, [np.frombuffer(p, np.int64) for p in block["paths"]])
        copies = block["copies"].to_numpy(np.int64)
        links = np.concatenate([alike[strip] @ copies for strip in _strips(len(block))])
        ids = block["set_id"].to_numpy()
        out.append(pd.DataFrame({"set_id": ids, "links": links, "hub": ids[group]})[linked])
    return pd.concat(out) if out else pd.DataFrame({"set_id": [], "links": [], "hub": []}, dtype=np.int64)


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of the graph with an edge from each ``node`` to its ``hub``."""
    labels = stored(edges.groupBy("node").agg(F.min("hub").alias("component")), "similar-labels")
    while True:
        by_hub = edges.join(labels, "node").groupBy("hub").agg(F.min("component").alias("least"))
        step = edges.join(by_hub, "hub").groupBy("node").agg(F.min("least").alias("least"))
        after = stored(labels.join(step, "node").select("node", F.least("component", "least").alias("component"),
                                                        (F.col("least") < F.col("component")).alias("moved")),
                       "similar-labels")
        labels = after.select("node", "component")
        if after.where("moved").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, small: int = 256,
                    block: int = 2048, rows_per_task: int = 4000) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least ``similarity`` (a shorter text is one
    shingle; case and punctuation do not count).  ``class_id`` is the smallest
    ``doc_id`` of the documents connected by links, ``n_links`` the number of
    documents a document is linked with.  A text without words has no links.
    A null ``doc_id`` counts as larger than all others.

    Documents with equal sets are represented by one of them.  Large buckets
    are compared in blocks of at most about two times ``block`` sets.
    """
    docs = docs.select(F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"), "text")
    runs = runs_for(recall, similarity)
    samples = max(SAMPLES, 2 * runs)
    members = stored(_sketches(docs, samples), "similar-sketches")
    sets = members.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("samples").alias("samples"))
    sets = stored(sets, "similar-sets")
    pieces = F.ceil(F.col("n") / block)
    rows = (_buckets(sets, runs, samples, small)
            .withColumn("pieces", F.when(F.col("n") > small, pieces).otherwise(1).cast("int"))
            .withColumn("piece", F.pmod(F.xxhash64("set_id"), F.col("pieces")).cast("int")))
    places = rows.groupBy("set_id").agg(F.collect_list(F.struct("path", "piece", "pieces")).alias("places"))
    wanted = stored(places.join(sets.drop("samples"), "set_id"), "similar-places")

    def to_blocks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text", 1_000_000):
            out = []
            for number, places, copies, members in zip(frame["set_id"], frame["places"], frame["copies"],
                                                       shingle_sets(list(frame["text"]))):
                if len(members) and set_id(members) == number:
                    paths = np.array([p["path"] for p in places], np.int64).tobytes()
                    content = members.tobytes()
                    out += [(p["path"], min(p["piece"], other), max(p["piece"], other), p["piece"], number, copies,
                             content, paths) for p in places for other in range(p["pieces"])]
            yield pd.DataFrame(out, columns=["path", "low", "high", "piece", "set_id", "copies", "shingles", "paths"])

    blocks = docs.join(wanted.hint("shuffle_hash"), "doc_id").select("text", "set_id", "places", "copies").mapInPandas(
        to_blocks, "path long, low int, high int, piece int, set_id long, copies long, shingles binary, paths binary")
    n_rows, n_bytes = wanted.select("size", F.explode("places").alias("p")).agg(
        F.sum("p.pieces"), F.sum(8 * F.col("size") * F.col("p.pieces"))).first()
    tasks = max(1, -(-(n_rows or 0) // rows_per_task), -(-(n_bytes or 0) // TASK_BYTES))
    links = stored(
        blocks.withColumn("task", F.pmod(F.xxhash64("path", "low", "high"), F.lit(tasks))).groupBy("task")
        .applyInPandas(lambda frame: _compare(frame, similarity), "set_id long, links long, hub long"), "similar-links")
    groups = components(links.select(F.col("set_id").alias("node"), "hub").distinct())
    of_set = (sets.select("set_id", "doc_id", "copies")
              .join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
              .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    classes = of_set.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    of_set = of_set.join(classes, "component").select(
        "set_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    known = lambda c: F.when(c != NO_ID, c)
    return members.join(of_set, "set_id", "left").select(
        known(F.col("doc_id")).alias("doc_id"), known(F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
