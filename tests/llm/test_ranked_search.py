import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import DOC_SCHEMA
from uptake.llm import ranked_search
from uptake.llm.ranked_search import TERM, build_index, packed, search, term_counts, unpacked


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, queries, k):
    """Every document scored for every query."""
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, length = len(counts), sum(n for _, _, n in counts)
    held = Counter(term for _, c, _ in counts for term in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c, n in counts:
            m = 50 + 50 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if t in c)
            if score > 0:
                scored.append((-score, i is None, i))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(scored[:k], 1)]
    return out


def corpus(seed, n):
    """Made-up documents with very common and very rare words, and some odd ones."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 1) for i in range(3000)]
    docs = [(i, " ".join(rnd.choices(words, weights, k=rnd.choice([3, 20, 200])))) for i in rnd.sample(range(10 * n), n)]
    docs += [(-1, None), (-2, ""), (-3, "?!"), (None, "w5 w900 w901"), (7, "w5 w900"), (7, "w5 w900"), (2**60 + 1, "W900 é É"),
             (-4, "w900 " * 5000), (-5, "漢字 w17_w18\x00w19"), *[(-100 - i, "w900 w901 w902") for i in range(80)]]
    queries = [(i, " ".join(rnd.choices(words, weights, k=rnd.choice([1, 5, 40])))) for i in range(40)]
    return docs, queries + [(100, None), (101, ""), (102, "nowhere"), (103, "É w900"), (104, "w900 w900 W901"), (None, "漢字")]


@pytest.mark.parametrize("k", [1, 10, 50])
def test_equals_scoring_every_document(spark, k):
    docs, queries = corpus(k, 1500)
    index = build_index(spark.createDataFrame([(*d, None, None, 1) for d in docs], DOC_SCHEMA).repartition(3))
    found = search(index, spark.createDataFrame(queries, "item_id long, text string"), k, terms_per_block=300).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, brute_force(docs, queries, k)))


def test_common_words_are_read_only_around_the_documents_that_can_win(monkeypatch):
    builder = ranked_search._ShardBuilder()
    for i in range(20_000):
        builder.add(i, "common" + " filler" * (i % 50) + (" rare" if i % 5000 == 0 else ""))
    rows = builder.rows(0).to_pylist()
    ids, lengths = np.frombuffer(rows[0]["postings"], np.int64).reshape(2, -1)
    lists = {row["term"]: ranked_search._List(row, 8000 if row["term"] == "rare" else 10, 50 + lengths)
             for row in rows[1:] if row["term"] in ("common", "rare")}
    best, read = ranked_search._Best(4), []
    best.add(np.full(4, 5_000_000), np.arange(4))
    decompressed = ranked_search._List._decompressed
    monkeypatch.setattr(ranked_search._List, "_decompressed",
                        lambda self, blocks: read.append(len(blocks)) or decompressed(self, blocks))
    ranked_search._search_shard(list(lists.values()), ids, best, 4)
    assert best.ids.tolist() == [0, 5000, 10000, 15000]
    assert len(lists["common"].bounds) == 157 and sum(read) <= 1 + 4


def test_repeated_queries_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a", 1), ("q", "c", 2), ("q", "c", 2)], "item_id string, text string, score int")
    assert [(r.item_id, r.rank, r.doc_id) for r in search(build_index(docs), queries).collect()] == [("q", 1, 1), ("q", 2, 2)]
    assert search(build_index(docs.limit(0)), queries).count() == 0
    assert search(build_index(docs), queries.limit(0)).count() == 0


def test_numbers_and_long_texts():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**62, 5])
    data, ends = packed(values)
    assert unpacked(data).tolist() == values.tolist() and ends[-1] == len(data)
    text = "Ab-cd é " * 500
    assert term_counts(text, 50) == term_counts(text) == {b"ab": 500, b"cd": 500, "é".encode(): 500}
