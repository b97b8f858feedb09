import hashlib
import re
from collections import defaultdict

import pandas as pd

from tests.llm.texts import DOC_SCHEMA, documents
from uptake.llm.exact_dedup import _resolve, deduplicate, in_buckets


def test_smallest_id_of_equal_texts_stays(spark):
    rows = documents(2)
    rows += [(i + 5000, (t or "").replace(" ", " \t\r\n"), None, None, None) for i, t, *_ in rows[::4]]
    rows += [(9000, "a\u00a0b", None, None, 3), (9001, "a b", None, None, 3), (None, "a b", None, None, 3)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", t or "")].append(i)
    expected = []
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    for bucket_bytes in (1, 1 << 20):
        found = deduplicate(spark.createDataFrame(rows, DOC_SCHEMA), bucket_bytes).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_repeated_rows_keep_one(spark):
    rows = [(3, "x", None, None, 1)] * 4 + [(4, "x", None, None, 1)]
    found = deduplicate(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (3, 3, 5, False)] * 3 + [(3, 3, 5, True), (4, 3, 5, False)]
    assert deduplicate(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_only_buckets_that_are_too_large_are_split(spark):
    rows = [(i, i // 4, 60 if i // 4 == 3 else 1, "x", [i]) for i in range(400)]
    parts = spark.createDataFrame(rows, "part long, hash long, n_bytes long, text string, ids array<long>")
    buckets = defaultdict(list)
    for r in in_buckets(parts, 30).collect():
        buckets[r.bucket].append(r)
    assert sum(map(len, buckets.values())) == 400
    for held in buckets.values():
        assert sum(r.n_bytes for r in held) <= 30 or len({r.hash for r in held}) == 1
    assert any("." in name for name in buckets) and any("." not in name for name in buckets)


def test_complete_texts_decide_not_their_hashes():
    frame = pd.DataFrame({"text": ["a", "b", "a"], "part": [0, 1, 2], "least": [5, 4, 3], "n": [2, 1, 1], "hash": 7})
    found = pd.concat(_resolve(iter([frame[:2], frame[2:]])))
    assert sorted(zip(found["part"], found["keep_id"], found["keep_part"], found["group_size"])) == [(0, 3, 2, 3), (1, 4, 1, 1), (2, 3, 2, 3)]
