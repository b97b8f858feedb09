"""Quality grades by ordinal regression on rated documents.

The model has one weight per hashed word and shape feature, shared by all
grades, and ordered thresholds between neighbouring grades:
``P(grade <= k) = sigmoid(threshold[k] - score)``.  It gives each document an
expected grade and the probability of reaching a grade, by which documents
are selected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.textarrays import batch_slices, slices, symbol_runs, words

WORD_FEATURES = 1 << 16
STEM_BYTES = 5
SYMBOL_FEATURES = 1 << 10
SHAPE_BINS = 12
N_FEATURES = WORD_FEATURES + SYMBOL_FEATURES + 3 * SHAPE_BINS


def features(texts: list[str | None]) -> list[np.ndarray]:
    """Distinct feature numbers of each text: hashed words and word beginnings, hashed runs of symbols, and three binned
    shares (distinct words, capitals, symbol runs per word)."""
    hashes, begins = words(texts)
    stems, _ = words(texts, STEM_BYTES)
    symbols, symbol_begins, capitals = symbol_runs(texts)
    stems, hashes, symbols = stems % np.uint64(WORD_FEATURES), hashes % np.uint64(WORD_FEATURES), symbols % np.uint64(SYMBOL_FEATURES)
    found = []
    for i in range(len(begins) - 1):
        own = np.unique(hashes[begins[i]:begins[i + 1]])
        parts = np.unique(np.concatenate([own, stems[begins[i]:begins[i + 1]]]))
        marks = np.unique(symbols[symbol_begins[i]:symbol_begins[i + 1]])
        n = max(1, begins[i + 1] - begins[i])
        shares = len(own) / n, 2 * capitals[i], (symbol_begins[i + 1] - symbol_begins[i]) / n
        bins = [WORD_FEATURES + SYMBOL_FEATURES + k * SHAPE_BINS + min(SHAPE_BINS - 1, int(share * SHAPE_BINS))
                for k, share in enumerate(shares)]
        found.append(np.concatenate([parts, marks + np.uint64(WORD_FEATURES), bins]).astype(np.int32))
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """Total weight of each row's features (every row has its shape features, so none is empty)."""
    begins = np.cumsum([0, *map(len, rows)])[:-1]
    return np.add.reduceat(weights[np.concatenate(rows)], begins) if rows else np.zeros(0)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], grades: np.ndarray, n_grades: int, penalty: float = 3e-4,
            steps: int = 200, rate: float = 0.03) -> GradeModel:
        """Maximum likelihood with Adam; gaps between thresholds are exponentials, so they stay ordered."""
        flat, lengths = np.concatenate(rows), np.array([len(r) for r in rows])
        begins = np.cumsum(lengths) - lengths
        n = len(rows)
        # A feature of a single document would only learn that document by heart.
        common = np.bincount(flat, minlength=N_FEATURES) > 1
        share = np.clip(np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / n, 0.01, 0.99)
        start = np.log(share / (1 - share))
        gaps = np.log(np.maximum(np.diff(start), 0.05))
        params = np.concatenate([np.zeros(N_FEATURES), start[:1], gaps])
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            w = params[:N_FEATURES]
            widths = np.exp(params[N_FEATURES + 1:])
            cuts = np.concatenate([[-np.inf], params[N_FEATURES] + np.concatenate([[0], np.cumsum(widths)]), [np.inf]])
            score = np.add.reduceat(w[flat], begins)
            upper, lower = _sigmoid(cuts[grades + 1] - score), _sigmoid(cuts[grades] - score)
            upper[grades == n_grades - 1], lower[grades == 0] = 1.0, 0.0
            chance = np.maximum(upper - lower, 1e-9)
            up, low = upper * (1 - upper) / chance / n, lower * (1 - lower) / chance / n
            by_cut = np.bincount(grades, low, n_grades)[1:] - np.bincount(grades, up, n_grades)[:-1]
            later = np.cumsum(by_cut[::-1])[::-1]
            slope = np.concatenate([common * np.bincount(flat, np.repeat(up - low, lengths), N_FEATURES) + penalty * w,
                                    later[:1], later[1:] * widths])
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            params = params - rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        return cls(params[:N_FEATURES], params[N_FEATURES] + np.concatenate([[0], np.cumsum(np.exp(params[N_FEATURES + 1:]))]))

    def tails(self, rows: list[np.ndarray]) -> np.ndarray:
        """``P(grade > k)`` for each row and each k below the highest grade."""
        return 1 - _sigmoid(self.thresholds[None, :] - _sums(self.weights, rows)[:, None])


def learn(rated: DataFrame, n_grades: int, most_rated: int = 6_000) -> GradeModel | None:
    """Fit on about ``most_rated`` rated documents (``doc_id, text, grade``), chosen by a hash of the id."""
    rows = rated.where(F.col("grade").isNotNull())
    total = rows.count()
    if not total:
        return None
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, most_rated / total) * 1_000_000)

    def describe(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "grade": frame["grade"],
                                "x": [r.tobytes() for r in features(list(frame["text"]))]})

    sample = (chosen.select("doc_id", "text", "grade").mapInPandas(describe, "doc_id long, grade int, x binary")
              .toPandas().sort_values(["doc_id", "x"]))
    if sample.empty:
        return None
    return GradeModel.fit([np.frombuffer(x, np.int32) for x in sample["x"]], sample["grade"].to_numpy(np.int64),
                          n_grades)


def grade(docs: DataFrame, model: GradeModel | None, wanted: int, least: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id, expected_grade, tail_probability, selected``.

    ``tail_probability`` is that of reaching grade ``wanted``; documents with at
    least ``least`` are selected.  Null and empty texts are graded by their
    shape alone.  Without a model the figures are null and nothing is selected.
    Every row gives a row, also with null or repeated ids; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", 4_000_000):
            tails = model.tails(features(batch.column("text").to_pylist()))
            tail = tails[:, wanted - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tail), pa.array(tail >= least)],
                ["doc_id", "expected_grade", "tail_probability", "selected"])

    schema = "doc_id long, expected_grade double, tail_probability double, selected boolean"
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("tail_probability"), F.lit(False).alias("selected"))
    return docs.select("doc_id", "text").mapInArrow(predict, schema)


def graded_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from quality and toxicity labels: 0 toxic, 1 poor, 2 good.

    Of several labels of a document the worst counts; rows with a null label are left out.
    """
    label = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return (labels.where(F.col("toxic").isNotNull()).select("doc_id", label.alias("grade"))
            .where(F.col("grade").isNotNull()).groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade")))
