"""Vectorised hashing of words and byte strings, for use inside tasks.

A batch of texts is laid out as one byte array.  Prefix sums of a polynomial
hash then give the hash of any byte range by one subtraction, so words,
shingles and fixed-length strings of a whole batch are hashed without a loop
over characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

# Beyond ASCII: white space and punctuation, and characters of scripts written without spaces
# (Thai to Tibetan, Burmese, Khmer, Japanese and Chinese), each of which is a word of its own.
_GAPS = re.compile("[\x80-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7\u2000-\u206f\u2190-\u2bff\u2e00-\u2e7f\u3000-\u3004"
                   "\u3008-\u3020\u30fb\ufe10-\ufe1f\ufe30-\ufe6f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65\ufeff]")
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")

# Bytes that belong to words: digits, lower-case letters and every byte of a non-ASCII character.
_IS_WORD = np.zeros(256, bool)
_IS_WORD[ord("0"):ord("9") + 1] = _IS_WORD[ord("a"):ord("z") + 1] = _IS_WORD[128:] = True
_IS_SYMBOL = ~_IS_WORD
_IS_SYMBOL[:33] = _IS_SYMBOL[ord("A"):ord("Z") + 1] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 1 << 20)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


class ByteHashes:
    """Hashes of byte ranges of one array."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position on (positions whose window fits)."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


def slices(frames: Iterable[pd.DataFrame], column: str, chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut frames so that each piece holds about ``chars`` characters of ``column`` (one row at least)."""
    for frame in frames:
        if len(frame):
            total = frame[column].str.len().fillna(0).cumsum().to_numpy()
            piece = (total // chars).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(frame)]
            for a, b in zip(cuts, cuts[1:]):
                yield frame.iloc[a:b]


def batch_slices(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``size`` bytes of a text column (one row at least)."""
    for batch in batches:
        if batch.num_rows:
            total = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(False).astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(total // size)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield batch.slice(a, b - a)


def _layout(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a space around each, and the position of each text's first byte (and of the end)."""
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    return np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8), np.cumsum([1, *(len(b) + 1 for b in raw)])


def _runs(data: np.ndarray, inside: np.ndarray, first_bytes: np.ndarray,
          most_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    ends = ends if most_bytes is None else np.minimum(ends, starts + most_bytes)
    return ByteHashes(data).ranges(starts, ends), np.searchsorted(starts, first_bytes)


def _plain(text: str | None) -> str:
    """A text in lower case whose words are told apart by ASCII symbols and spaces."""
    text = (text or "").lower()
    return text if text.isascii() else _UNSPACED.sub(r" \1 ", _GAPS.sub(" ", text))


def words(texts: Iterable[str | None], most_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word of the texts in order, and where each text's words begin.

    With ``most_bytes`` only that many bytes of each word count, so words with a common stem are equal.

    The second array has one entry more than there are texts: text ``i`` owns
    words ``begins[i]`` to ``begins[i + 1]``.
    """
    data, first_bytes = _layout(map(_plain, texts))
    return _runs(data, _IS_WORD[data], first_bytes, most_bytes)


def symbol_runs(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of symbols (neither letters, digits nor white space), where each text's runs begin,
    and the share of ASCII capitals among each text's bytes."""
    data, first_bytes = _layout(texts)
    capitals = np.concatenate([[0], np.cumsum((data >= ord("A")) & (data <= ord("Z")))])
    share = np.diff(capitals[first_bytes]) / np.maximum(1, np.diff(first_bytes) - 1)
    hashes, begins = _runs(data, _IS_SYMBOL[data], first_bytes)
    return hashes, begins, share


def owners(begins: np.ndarray) -> np.ndarray:
    """For each word, the position of the text that holds it."""
    return np.repeat(np.arange(len(begins) - 1), np.diff(begins))


def shingles(hashes: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a text, and the text of each.

    A text of fewer words gives one shingle of all its words.
    """
    owner = owners(begins)
    n = len(hashes)
    total, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for j in range(width):
        factor = np.uint64((_BASE * (2 * j + 3)) % (1 << 64) | 1)
        inside = owner[j:] == owner[:n - j] if j < n else np.zeros(0, bool)
        total[:len(inside)] += np.where(inside, hashes[j:], 0) * factor
        whole[:len(inside)] &= inside
        whole[len(inside):] = False
    short = np.diff(begins) < width
    first = begins[:-1][short & (np.diff(begins) > 0)]
    whole[first] = True
    return mix(total[whole]), owner[whole]
