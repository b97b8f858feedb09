"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

A partial partition is a list of part sizes.  Differencing repeatedly takes
the two partial partitions with the largest spread and joins them in opposite
order, the largest part of one with the smallest of the other.  It runs over
buckets of groups first, then over the buckets' results, so no task holds
more than one bucket.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.tables import stored


def difference(sizes: np.ndarray) -> np.ndarray:
    """Join partial partitions (rows of part sizes) into one; returns the joint part of each part."""
    n, parts = sizes.shape
    if n == 0:
        return np.zeros((0, parts), np.int64)
    first_order = np.argsort(-sizes, axis=1, kind="stable")
    sums = [tuple(row) for row in np.take_along_axis(sizes, first_order, 1).tolist()]
    heap = [(s[-1] - s[0], i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joins = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        joint = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        order = sorted(range(parts), key=joint.__getitem__, reverse=True)
        joins.append((a, b, order))
        sums[a] = sums[b] = None
        sums.append(tuple(joint[p] for p in order))
        heapq.heappush(heap, (sums[-1][-1] - sums[-1][0], len(sums) - 1))
    targets = {len(sums) - 1: list(range(parts))}
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, order = joins[node - n]
        target, of_a, of_b = targets.pop(node), [0] * parts, [0] * parts
        for position, source in enumerate(order):
            of_a[source] = of_b[parts - 1 - source] = target[position]
        targets[a], targets[b] = of_a, of_b
    result = np.empty((n, parts), np.int64)
    for i in range(n):
        result[i, first_order[i]] = targets[i]
    return result


def assign_groups(groups: DataFrame, shards: int, groups_per_task: int = 20_000) -> DataFrame:
    """``key, shard`` for ``groups`` (``key, size``), with near-equal total size per shard."""
    spark = groups.sparkSession
    nodes = max(1, -(-groups.count() // groups_per_task))

    def place_groups(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("key")
        sizes = np.zeros((len(frame), shards), np.int64)
        sizes[:, 0] = frame["size"]
        return frame.assign(part=difference(sizes)[:, 0])[["key", "node", "part", "size"]]

    placed = stored(
        groups.select("key", F.pmod(F.xxhash64("key"), F.lit(nodes)).alias("node"), "size")
        .groupBy("node").applyInPandas(place_groups, "key string, node long, part int, size long"), "shard-groups")
    sums = placed.groupBy("node", "part").agg(F.sum("size").alias("size"))

    def join_nodes(frame: pd.DataFrame) -> pd.DataFrame:
        wide = frame.pivot_table(index="node", columns="part", values="size", fill_value=0, aggfunc="sum")
        wide = wide.reindex(columns=range(shards), fill_value=0).sort_index()
        joint = difference(wide.to_numpy(np.int64))
        return pd.DataFrame({
            "node": np.repeat(wide.index.to_numpy(), shards), "part": np.tile(np.arange(shards), len(wide)),
            "next_node": frame["next_node"].iloc[0], "next_part": joint.ravel(), "size": wide.to_numpy().ravel()})

    while nodes > 1:
        nodes = -(-nodes // groups_per_task)
        step = stored(
            sums.withColumn("next_node", F.pmod("node", F.lit(nodes))).groupBy("next_node")
            .applyInPandas(join_nodes, "node long, part int, next_node long, next_part int, size long"), "shard-nodes")
        placed = placed.join(step.drop("size"), ["node", "part"]).select(
            "key", F.col("next_node").alias("node"), F.col("next_part").alias("part"))
        sums = step.groupBy(F.col("next_node").alias("node"), F.col("next_part").alias("part")).agg(
            F.sum("size").alias("size"))
    return spark.createDataFrame([], "key string, shard int") if nodes == 0 else placed.select(
        "key", F.col("part").cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 16, rows_per_task: int = 100_000) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    Documents of equal text form a group that stays in one shard (null counts
    as the empty text).  ``size`` is the text's UTF-8 bytes plus 1; the shards'
    sums of it are near equal unless one group alone is larger than a shard's
    share.  ``slot`` numbers the rows of each shard from 0 without gaps.
    Repeated rows are separate documents; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("key")), "shard-sizes")
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    salts = max(1, -(-rows.count() // rows_per_task))
    placed = stored(rows.join(assign_groups(groups, shards), "key")
                    .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts))), "shard-rows")
    # Rows are numbered within small pieces of a shard; each piece starts where the one before it ends.
    pieces = placed.groupBy("shard", "salt").count()
    before = Window.partitionBy("shard").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("shard", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "salt").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("row", F.row_number().over(within)).join(starts, ["shard", "salt"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("row") - 1).alias("slot")))
