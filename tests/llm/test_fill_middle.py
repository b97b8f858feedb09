import hashlib

from tests.llm.texts import DOC_SCHEMA, documents
from uptake.llm import fill_middle
from uptake.llm.fill_middle import fill_in_middle, restore


def expected(doc_id, text, seed=1, moved=90, suffix_first=20):
    """The same transformation by plain string slicing."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= moved:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def rows():
    odd = ["漢字かな 🙂 é́", "a<P>b", "<S", "P><M", "<<P", "M>>", "<M>", "\x00", "é", "🙂", "x" * 300_000, "é" * 99_999]
    made = documents(3, 300) + [(None, "no id", None, None, 5), (None, None, None, None, 0), (7, "twice", None, None, 5)] * 2
    return made + [(10_000 + 50 * j + i, text, None, None, 1) for i, text in enumerate(odd) for j in range(8)]


def test_equals_slicing_and_restores_exactly(spark):
    docs = spark.createDataFrame(rows(), DOC_SCHEMA)
    found = [tuple(r) for r in restore(fill_in_middle(docs)).collect()]
    key = lambda r: (str(r[0]), r[-1] or "")
    wanted = [(*expected(i, text), text or "") for i, text, *_ in rows()]
    assert sorted(found, key=key) == sorted(wanted, key=key)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_windows_smaller_than_a_text(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(fill_middle, "WINDOW", 7)
    cases = [r for r in rows() if r[1] is None or len(r[1]) < 1000]
    made = [expected(i, text) for i, text, *_ in cases]
    form = np.array([m[2] for m in made], object)
    n, first, middle = (np.array([m[k] or 0 for m in made]) for k in (1, 3, 4))
    texts = pa.array([text or "" for _, text, *_ in cases])
    output = fill_middle._rearranged(texts, form, n, first, first + middle)
    assert output.to_pylist() == [m[5] for m in made]
    assert fill_middle._put_back(output, form).to_pylist() == texts.to_pylist()


def test_parameters_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "some words here", "a", "b") for i in range(50)],
                                 "doc_id long, text string, output string, _digest string")
    found = fill_in_middle(docs, seed=2, moved_pct=100, suffix_first_pct=100).collect()
    assert {tuple(r) for r in found} == {expected(i, "some words here", 2, 100, 100) for i in range(50)}
    assert restore(fill_in_middle(docs.limit(0))).count() == 0
    assert restore(restore(fill_in_middle(docs))).where("restored = 'some words here'").count() == 50
