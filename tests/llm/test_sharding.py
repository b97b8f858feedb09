import zlib
from collections import defaultdict
from itertools import product

import numpy as np

from tests.llm.texts import DOC_SCHEMA, documents
from uptake.llm.sharding import assign_groups, difference, shard_documents


def test_differencing_beats_greedy_and_is_near_the_best():
    sizes = np.array([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]])
    part = difference(sizes)[:, 0]
    sums = [int(sizes[part == p, 0].sum()) for p in (0, 1)]
    best = min(abs(sum(s if k else -s for s, k in zip(sizes[:, 0], kinds))) for kinds in product((0, 1), repeat=5))
    assert abs(sums[0] - sums[1]) == 2 and best == 0


def test_documents_fill_shards_evenly(spark):
    rows = [(i, t, *rest) for i, t, *rest in documents(n=200)] + [(1, "again", "en", None, 5)] * 3
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    found = shard_documents(docs, 4, rows_per_task=40).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in found) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    shards, of_text = defaultdict(list), defaultdict(set)
    for r in found:
        shards[r.shard].append(r)
        of_text[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    totals = [sum(r["size"] for r in shards[s]) for s in range(4)]
    assert max(totals) - min(totals) <= 5
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))


def test_many_buckets_are_joined_and_empty_input_is_fine(spark):
    groups = spark.range(500).selectExpr("string(id) as key", "id % 97 + 1 as size")
    placed = assign_groups(groups, 5, groups_per_task=20).join(groups, "key").groupBy("shard").sum("size").collect()
    totals = [r[1] for r in placed]
    assert len(totals) == 5 and max(totals) - min(totals) <= 3
    assert shard_documents(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
