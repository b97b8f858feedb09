"""Language identification in two steps: the language family first, then the language within it.

Texts are described by the frequencies of their letter trigrams, hashed into
a fixed number of features.  One-versus-one linear support vector machines
choose the family; another set, trained only within that family, separates
its closely related languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from uptake.llm.textarrays import slices

UNDETERMINED = "und"
FEATURES = 4096

# Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

# Letters keep their bytes, everything else is a gap between words.
_LETTER = np.full(256, ord(" "), np.uint8)
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[128:] = np.arange(128, 256)


def features(text: str) -> np.ndarray:
    """Unit-length vector of square-rooted trigram counts over the whole text."""
    data = _LETTER[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)].astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    counts = np.bincount(code[data[1:-1] != ord(" ")] >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts, dtype=np.float32)
    return counts / max(np.linalg.norm(counts), 1e-9)


def has_letter(text: str | None) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights (last one the intercept) of a linear SVM with squared hinge loss; ``y`` is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * 2 + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead - rate * (penalty * ahead - 2 * ((share * slack * y) @ x))
        w, ahead = after, after + step / (step + 3) * (after - w)
    return w


@dataclass
class Machines:
    """One-versus-one machines over some classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Machines:
        classes = sorted(set(labels))
        weights = [np.zeros(x.shape[1] + 1, np.float32)]
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            weights.append(fit_machine(x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32)))
        return cls(classes, np.array(weights[len(classes) > 1:]))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most wins (of equal ones, the larger total margin) and a confidence from 0 to 1."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        wins, total, least = {c: 0 for c in self.classes}, dict.fromkeys(self.classes, 0.0), {}
        for (a, b), margin in zip(combinations(self.classes, 2), margins.tolist()):
            wins[a if margin >= 0 else b] += 1
            for c, m in ((a, margin), (b, -margin)):
                total[c] += m
                least[c] = min(least.get(c, m), m)
        best = max(self.classes, key=lambda c: (wins[c], total[c]))
        return best, float(1 / (1 + np.exp(-4 * least[best])))


@dataclass
class LanguageModel:
    families: Machines
    within: dict[str, Machines]

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY_OF.get(language, language) for language in languages])
        return cls(Machines.fit(x, family),
                   {f: Machines.fit(x[family == f], languages[family == f]) for f in sorted(set(family))})

    def predict(self, text: str | None) -> tuple[str, float]:
        if not has_letter(text):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = self.families.predict(x)
        language, surer = self.within[family].predict(x)
        return language, sure * surer


def learn(labelled: DataFrame, per_language: int = 800) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of each language (``doc_id, text, lang``), chosen by a hash of the id.

    Returns None when no row has a language and a text with a letter.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def describe(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[frame["text"].map(has_letter)]
            yield pd.DataFrame({"lang": frame["lang"], "x": [features(text).tobytes() for text in frame["text"]]})

    sample = (chosen.select("text", "lang").mapInPandas(describe, "lang string, x binary")
              .limit(2 * per_language * len(sizes)).toPandas().sort_values(["lang", "x"]))
    if sample.empty:
        return None
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(len(sample), FEATURES)
    return LanguageModel.fit(x, sample["lang"].to_numpy(object))


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter."""
    return docs.where(F.col("text").rlike(r"\p{L}"))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of each whole text.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text when there is no model.  Result columns replace columns of the
    same name.
    """
    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) if model else (UNDETERMINED, 0.0) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, schema)
