import random
from itertools import combinations

from tests.llm.texts import sentence
from uptake.llm.decontamination import LEAST_EQUAL, WINDOW, Benchmark, contaminated


def brute(doc, item):
    a, b = doc.split(), item.split()
    if len(b) < WINDOW:
        whole = a == b if len(b) < 5 else any(a[i:i + len(b)] == b for i in range(len(a)))
        return len(b) if b and whole else 0
    return max((sum(x == y for x, y in zip(a[i:i + WINDOW], b[j:j + WINDOW]))
                for i in range(len(a) - WINDOW + 1) for j in range(len(b) - WINDOW + 1)), default=0)


def test_any_two_replacements_are_tolerated():
    words = sentence(random.Random(1), WINDOW).split()
    item = Benchmark([7], [" ".join(words)])
    texts = [" ".join("changed" if i in pair else w for i, w in enumerate(words)) for pair in combinations(range(WINDOW), 2)]
    found = item.overlaps(texts)
    assert list(found["text"]) == list(range(len(texts))) and set(found["equal_words"]) == {LEAST_EQUAL}


def test_against_every_window(spark):
    rnd = random.Random(2)
    items = [(i, sentence(rnd, rnd.randint(10, 40))) for i in range(12)]
    docs = []
    for i in range(80):
        words = items[i % 12][1].split()
        start = rnd.randint(0, 10)
        part = [w if rnd.random() > 0.12 else "new" for w in words[start:start + rnd.randint(8, 25)]]
        docs.append((i, f"{sentence(rnd, rnd.randint(0, 30))} {' '.join(part)} {sentence(rnd, 5)}"))
    expected = {(i, k, n) for i, doc in docs for k, item in items if (n := brute(doc, item)) >= (LEAST_EQUAL if len(item.split()) >= WINDOW else 1)}
    assert 10 < len(expected) < 80
    df = spark.createDataFrame([(i, t.upper().replace(" ", ", "), 0) for i, t in docs] + [(100, None, 0), (101, "", 0)],
                               "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, (50, None), (51, ""), (52, "short item")], "item_id long, text string")
    for block_chars in (300, 1 << 20):
        assert {tuple(r) for r in contaminated(df, bench, block_chars).collect()} == expected
    assert contaminated(df, bench.limit(0)).count() == 0 and contaminated(df.limit(0), bench).count() == 0


def test_short_items_and_other_scripts(spark):
    items = [(1, "Which word comes after these?"), (2, "Yes, it is"), (3, "Yes"), (4, "床前明月光，疑是地上霜。举头望明月，低头思故乡。")]
    docs = [(1, "so: which WORD comes \u2014 after\u00a0\u201cthese\u201d, then?"), (2, "yes it is."), (3, "yes, it is so"), (4, "Yes!"),
            (5, "他说:床前明月光疑是地上霜举头望明月低头思故乡了"), (6, "which word comes before these"), (7, "床前明月光")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (4, 3), (5, 4)}
