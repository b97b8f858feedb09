import random
import re

import numpy as np
import pytest

from tests.llm.texts import DOC_SCHEMA, documents, sentence
from uptake.llm.similar_sets import near_duplicates, runs_for


def brute(rows):
    def shingles(text):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for _, t, *_ in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) / len(a | b) >= 0.8:
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, *_), g in zip(rows, group):
        least[g] = min(i, least.get(g, i))
    return sorted((row[0], least[g], n) for row, g, n in zip(rows, group, links))


def copies(rnd, n, words=60):
    base = sentence(rnd, words).split()
    for _ in range(n):
        edited = list(base)
        edited[rnd.randrange(words)] = "edit" + str(rnd.randint(0, 9))
        yield " ".join(edited)


@pytest.mark.parametrize("small, block", [(256, 2048), (8, 10)])
def test_against_all_pairs(spark, small, block):
    rnd = random.Random(3)
    rows = documents(6)
    rows += [(10_000 + i, t, None, None, None) for i, t in enumerate(copies(rnd, 40))]
    shared = sentence(rnd, 30)
    rows += [(20_000 + i, f"{shared} {sentence(rnd, 30)}", None, None, None) for i in range(40)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    found = near_duplicates(docs, recall=0.999999, small=small, block=block, rows_per_task=50).collect()
    assert sorted(map(tuple, found)) == brute(rows)


def test_runs_and_empty_input(spark):
    assert runs_for(0.999, 0.8) == 6 and runs_for(0.9, 0.8) < runs_for(0.99, 0.8)
    assert near_duplicates(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    odd = spark.createDataFrame([(None, "one two three", None, None, 1), (2, "One, two: three!", None, None, 1),
                                 (2, "One, two: three!", None, None, 1), (2, "other words", None, None, 1)], DOC_SCHEMA)
    assert sorted(map(tuple, near_duplicates(odd).collect()), key=str) == [(2, 2, 0), (2, 2, 2), (2, 2, 2), (None, 2, 2)]


def test_near_copies_in_a_script_without_spaces(spark):
    rnd = random.Random(4)
    text = "".join(chr(rnd.randrange(0x4E00, 0x9FFF)) for _ in range(300))
    rows = [(1, text), (2, text[:150] + "\uff0c" + text[151:]), (3, text[::-1]), (4, "\u201c" + text + "\u201d")]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 1}


def test_production_setting_finds_nearly_all_links(spark):
    """Pairs just above the threshold inside a crowd that shares a passage, so that large buckets are split."""
    rnd, rows = random.Random(5), []
    shared = sentence(rnd, 20)
    for pair in range(1500):
        words = f"{shared} {sentence(rnd, 60)}".split()
        edited = list(words)
        edited[40] = edited[77] = "edited"
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(edited))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), small=64).where("n_links > 0").count()
    assert found >= 0.999 * len(rows)
