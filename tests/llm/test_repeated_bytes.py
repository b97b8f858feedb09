import hashlib
import random

import numpy as np
import pandas as pd

from tests.llm.texts import DOC_SCHEMA, documents, sentence
from uptake.llm.repeated_bytes import (END, LENGTH, _anchor_rows, _pieces, _shared_anchors, _unpack, remove_repeats,
                                         suffix_order)


def brute(rows):
    first = {}
    raw = sorted((i, (t or "").encode()) for i, t, *_ in rows)
    for i, b in raw:
        for q in range(len(b) - LENGTH + 1):
            first.setdefault(b[q:q + LENGTH], i)
    for i, b in raw:
        gone = [False] * len(b)
        for q in range(len(b) - LENGTH + 1):
            if first[b[q:q + LENGTH]] < i:
                gone[q:q + LENGTH] = [True] * LENGTH
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield i, len(b), len(b) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept


def test_suffixes_are_ordered():
    rnd = np.random.default_rng(1)
    for size in (1, 2, 5, 60, 300):
        for letters in (1, 2, 4):
            data = np.append(rnd.integers(97, 97 + letters, size), END).astype(np.uint8)
            order = suffix_order(data)
            prefixes = [data.tobytes()[i:i + LENGTH] for i in order]
            assert sorted(order) == list(range(size)) and prefixes == sorted(prefixes)


def test_against_every_string(spark):
    rows = documents(7, 90)
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    for batch_bytes, per_bucket in ((3000, 100), (1 << 20, 1 << 20)):
        found = [(*r[:5], bytes(r.kept)) for r in remove_repeats(docs, batch_bytes, per_bucket).collect()]
        assert sorted(found) == sorted(brute(rows))


def test_repeated_rows_and_null_ids(spark):
    text = "a passage of more than fifty bytes that three rows of the table hold"
    docs = spark.createDataFrame([(4, text, None, None, 1), (4, text, None, None, 1), (None, text, None, None, 1)], DOC_SCHEMA)
    assert sorted(((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()), key=str) == [
        (4, 0), (4, 0), (None, len(text))]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_work_does_not_grow_with_the_number_of_buckets(spark):
    rnd = random.Random(4)
    shared = sentence(rnd, 30)
    frame = pd.DataFrame({"doc_id": range(400), "batch": 0, "text": [f"{sentence(rnd, 300)} {shared}" for _ in range(400)]})

    def bucket_rows(buckets):
        anchors = _anchor_rows(frame, buckets)
        return list(_pieces(frame, _shared_anchors(anchors), buckets))

    # A passage that all documents hold travels once, and its places stay with the batch.
    for buckets in (1, 100, 1 << 31):
        rows = bucket_rows(buckets)
        sent = sum(len(_unpack(r[4], np.uint8)) for r in rows if r[0] >= 0)
        held = sum(len(_unpack(r[6], np.int32)) for r in rows if r[0] < 0)
        assert sent < 400 * 100 and held >= 400 and len(rows) < 1500
