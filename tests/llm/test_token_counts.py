import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.texts import DOC_SCHEMA, documents
from uptake.llm.token_counts import TokenCounter, count_tokens, parts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["'s", "'re", "'r", "'", "'l", "'ll", "'ve", "a", "b", "the", "in", "ing", " ", "\n", "1", "é", "É", "Σ", "ΑΣ", "İ", "漢",
          "🙂", "!", "?", "́", "<|endoftext|>", "<|", "\x1c", "\x85", "　", "\xa0", "x", "ß", "ﬁ", "½", "²", "\x00", "th", "s"]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(FILE)


def library(texts):
    return [len(e.ids) for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]


def mixtures(n, seed=2):
    rnd = random.Random(seed)
    letters = ["abcdefghijklmnopqrstuvwxyz", "aeit", "!?.-=*#'"]
    return (["".join(rnd.choices(PIECES, k=rnd.randint(0, 40))) for _ in range(n)]
            + ["".join(rnd.choices(rnd.choice(letters), k=rnd.randint(0, 40))) for _ in range(n)])


def test_equals_the_library(counter):
    texts = mixtures(4000) + [text or "" for _, text, *_ in documents(6)]
    texts += ["x" * 50_000, "ab" * 9999 + " end", "=" * 1234, "é" * 777, "<|startoftext|><|endoftext|>x", "'" * 300 + "re"]
    assert counter.count(texts).tolist() == library(texts)
    assert counter.count([]).tolist() == []


def test_forgetting_states_changes_nothing(counter, monkeypatch):
    monkeypatch.setattr(counter._words, "_most_states", 50)
    texts = mixtures(300, 3) + ["qzjxkvbw" * 200 + "a", "thequickbrownfox" * 90]
    assert counter.count(texts).tolist() == library(texts)


def test_long_texts_are_cut_at_white_space(counter):
    text = " ".join(mixtures(200, 4)) + "y" * 400
    cut = list(parts(text, 100))
    assert len(cut) > 20 and "".join(cut) == text
    assert sum(counter.count([part])[0] for part in cut) == library([text])[0]


def test_documents(spark):
    rows = documents(5) + [(None, "no id", None, None, 5), (2**60 + 1, "large id", None, None, 8), (3, "a b", None, None, 3)] * 2
    found = count_tokens(spark.createDataFrame(rows, DOC_SCHEMA), FILE, limit=20).collect()
    counts = library([text or "" for _, text, *_ in rows])
    wanted = [(i, len((text or "").encode()), n, n > 20) for (i, text, *_), n in zip(rows, counts)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    clashing = spark.createDataFrame([("k", "a b", 1)], "doc_id string, text string, n_bytes long")
    assert [tuple(r) for r in count_tokens(clashing, FILE).collect()] == [("k", 3, 2, False)]
    assert count_tokens(spark.createDataFrame([], DOC_SCHEMA), FILE).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
