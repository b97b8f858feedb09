"""Made-up documents for the tests: copies, shared passages and odd rows."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rnd: random.Random, words: int) -> str:
    return " ".join("".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 7))) for _ in range(words))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts that share passages, copies and edited copies, and null, empty and very short ones."""
    rnd = random.Random(seed)
    shared = [sentence(rnd, 25) for _ in range(4)]
    texts = []
    for i in range(n):
        parts = [sentence(rnd, rnd.randint(3, 60))]
        if i % 3 == 0:
            parts.insert(rnd.randint(0, 1), rnd.choice(shared))
        texts.append("\n".join(parts))
    for i in range(0, n, 6):
        words = texts[i].split(" ")
        words[len(words) // 2] = "edited"
        texts += [texts[i], " ".join(words)]
    texts += [None, "", " ", "a", "é" * 70, "x" * 300, "x" * 120, "ab " * 100, shared[0] * 2]
    ids = rnd.sample(range(10 * len(texts)), len(texts))
    return [(i, t, "en", "web", len(t or "")) for i, t in zip(ids, texts)]
