"""Finding benchmark passages in training documents, also with some words replaced.

Spaced seeds hash only the word positions that a mask names, so a replaced
word at an ignored position changes nothing.  The two masks together hit
every window of 13 words with up to two replacements.  Seeds of the documents
are joined with those of the benchmark, and each hit is confirmed by
comparing the words around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.textarrays import mix, owners, shingles, slices, words

WINDOW = 13
LEAST_EQUAL = 11
# An item of fewer words than this is too common to be a leak inside a text; it must be the whole text.
LEAST_PASSAGE = 5
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
SPAN = min(mask[-1] for mask in MASKS) + 1

_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def seeds(hashes: np.ndarray, owner: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Seed hash at each position whose mask lies within one text, and those positions."""
    n = max(0, len(hashes) - mask[-1])
    total = np.zeros(n, np.uint64)
    for factor, offset in zip(_FACTORS, mask):
        total += hashes[offset:offset + n] * factor
    places = np.flatnonzero(owner[:n] == owner[mask[-1]:mask[-1] + n])
    return mix(total[places]), places


class Benchmark:
    """Words and sorted seeds of some benchmark items."""

    def __init__(self, item_ids: list, texts: list[str]):
        self.item_ids = np.array(item_ids, np.int64)
        self.words, begins = words(texts)
        self.owner = owners(begins)
        self.seeds = []
        for mask in MASKS:
            keys, places = seeds(self.words, self.owner, mask)
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[keys & np.uint64(len(maybe) - 1)] = True
            self.seeds.append((mask, keys[order], places[order], maybe))
        # Items shorter than a window, by the hash of all their words.
        self.short = []
        for length in np.unique(np.diff(begins)).tolist():
            if 0 < length < WINDOW:
                keys, item = shingles(self.words, begins, length)
                of_length = np.diff(begins)[item] == length
                self.short.append((length, pd.DataFrame({"key": keys[of_length], "item_id": self.item_ids[item[of_length]]})))

    def overlaps(self, texts: list[str | None]) -> pd.DataFrame:
        """``text`` (position in the list), ``item_id`` and the most ``equal_words`` of any window they share."""
        hashes, begins = words(texts)
        owner = owners(begins)
        found = [pd.DataFrame({"text": [], "item_id": [], "equal_words": []}, dtype=np.int64)]
        for mask, keys, places, maybe in self.seeds:
            own, at = seeds(hashes, owner, mask)
            likely = maybe[own & np.uint64(len(maybe) - 1)]
            own, at = own[likely], at[likely]
            first = np.searchsorted(keys, own, "left")
            times = np.searchsorted(keys, own, "right") - first
            total = np.cumsum(times)
            for start in range(0, int(total[-1]) if len(total) else 0, 100_000):
                hit = np.arange(start, min(start + 100_000, total[-1]))
                seed = np.searchsorted(total, hit, "right")
                there = places[first[seed] + hit - (total[seed] - times[seed])]
                found.append(self._confirm(hashes, owner, at[seed], there))
        for length, items in self.short:
            keys, text = shingles(hashes, begins, length)
            same = np.isin(keys, items["key"])
            if length < LEAST_PASSAGE:
                same &= np.diff(begins)[text] == length
            hits = pd.DataFrame({"key": keys[same], "text": text[same]}).merge(items, on="key")
            found.append(hits[["text", "item_id"]].assign(equal_words=length))
        return pd.concat(found).groupby(["text", "item_id"], as_index=False)["equal_words"].max()

    def _confirm(self, hashes: np.ndarray, owner: np.ndarray, here: np.ndarray, there: np.ndarray) -> pd.DataFrame:
        """Count equal words in every window that covers the seeds at ``here`` and ``there``."""
        steps = np.arange(SPAN - WINDOW, WINDOW)
        a, b = here[:, None] + steps, there[:, None] + steps
        inside = (a >= 0) & (a < len(hashes)) & (b >= 0) & (b < len(self.words))
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        inside &= (owner[a] == owner[here][:, None]) & (self.owner[b] == self.owner[there][:, None])
        equal = inside & (hashes[a] == self.words[b])
        counts = np.lib.stride_tricks.sliding_window_view(equal, WINDOW, axis=1).sum(axis=2)
        whole = np.lib.stride_tricks.sliding_window_view(inside, WINDOW, axis=1).all(axis=2)
        best = np.where(whole, counts, 0).max(axis=1, initial=0)
        good = best >= LEAST_EQUAL
        return pd.DataFrame({"text": owner[here[good]], "item_id": self.item_ids[self.owner[there[good]]],
                             "equal_words": best[good]})


def contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = 8 << 20) -> DataFrame:
    """``doc_id, item_id, equal_words`` for each document that shares a passage with a benchmark item.

    A shared passage is a window of 13 words of which at least 11 are equal,
    position by position, without regard to case and punctuation.  An item of 5
    to 12 words must be in the text as a whole, and a still shorter one must be
    all of the text.  Null texts share none.  The benchmark is taken in blocks of about ``block_chars`` characters, and each block is held
    against all documents.  Repeated documents give repeated rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id"), F.lit(-1)).cast("long").alias("item_id"), "text").where(
        F.col("text").isNotNull())
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    schema = "doc_id long, item_id long, equal_words int"

    def held_against(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in slices(frames, "text", 2_000_000):
                found = shared.value.overlaps(list(frame["text"]))
                found["doc_id"] = frame["doc_id"].to_numpy()[found["text"]]
                yield found[["doc_id", "item_id", "equal_words"]]

        # Ids pass as text: pandas would round large ones beside null ones.
        return (docs.select(F.col("doc_id").cast("string"), "text").where(F.col("text").isNotNull())
                .mapInPandas(search, schema.replace("doc_id long", "doc_id string"))
                .withColumn("doc_id", F.col("doc_id").cast("long")))

    return reduce(DataFrame.unionByName, map(held_against, range(blocks)), spark.createDataFrame([], schema))
