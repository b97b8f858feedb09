"""SentencePiece encoding and decoding by a best-score segmentation.

An Aho-Corasick automaton over the vocabulary reports, in one pass over the
text, every piece that ends at each position (longest first, along its output
links).  Each report relaxes the best score of that position, and the path
back from the end is the segmentation with the highest total piece score.
Characters without a piece of their own become byte pieces.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"

# Merge-rank models score a piece by minus its rank.  Zipf's law turns that into a log-probability;
# the offset keeps the first ranks from outweighing everything else.
RANK_OFFSET = 100


class PieceCodec:
    """Encoder and decoder over the pieces and scores of a SentencePiece model file with byte pieces.

    Spaces become ``SPACE``, one is put before the text, and a ``SPACE``
    character of the text itself is written as bytes, so ``decode`` gives back
    every text exactly.
    """

    def __init__(self, model_file: str, cached_words: int = 400_000):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._bytes, self._decoded = [0] * 256, []
        self._automaton = ahocorasick.Automaton()
        pieces, singles, split_at_space = {}, set(), True
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self._bytes[value] = i
                self._decoded.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self._decoded.append(b"")
            else:
                pieces[piece] = (i, model.get_score(i))
                self._decoded.append(piece.replace(SPACE, " ").encode("utf-8"))
                singles.update(piece if len(piece) == 1 else "")
                split_at_space &= SPACE not in piece.lstrip(SPACE)
        ranked = all(score == int(score) for _, score in pieces.values())
        for piece, (i, score) in pieces.items():
            self._automaton.add_word(piece, (len(piece), -math.log(1 + RANK_OFFSET - score) if ranked else score, i))
        self._automaton.make_automaton()
        self._singles = singles
        # No piece holds a space after another character or any line break, so the parts are independent.
        line_break = "" if "\n" in singles else "\n"
        self._parts = (re.compile(f"{SPACE}*[^{SPACE}{line_break}]+|{SPACE}+|\n+").findall if split_at_space
                       else lambda text: [text])
        self._cache, self._cached_words = {}, cached_words

    def _segment(self, text: str) -> array:
        """Piece ids of the highest-scoring segmentation; of equal scores the longest last piece."""
        if not self._singles.issuperset(text):
            found = array("i")
            for known, run in groupby(text, self._singles.__contains__):
                run = "".join(run)
                found.extend(self._segment(run) if known else map(self._bytes.__getitem__, run.encode("utf-8")))
            return found
        best = [0.0] + [float("-inf")] * len(text)
        came = best.copy()
        for last, edge in self._automaton.iter(text):
            total = best[last + 1 - edge[0]] + edge[1]
            if total > best[last + 1]:
                best[last + 1], came[last + 1] = total, edge
        found, end = [], len(text)
        while end:
            length, _, piece = came[end]
            found.append(piece)
            end -= length
        found.reverse()
        return array("i", found)

    def encode(self, text: str) -> array:
        ids = array("i")
        if not text:
            return ids
        cache = self._cache
        for i, stretch in enumerate(text.split(SPACE)):
            if i:
                ids.extend(self._bytes[b] for b in SPACE.encode("utf-8"))
            for part in self._parts((SPACE if i == 0 else "") + stretch.replace(" ", SPACE)):
                known = cache.get(part)
                if known is None:
                    known = self._segment(part)
                    if len(cache) >= self._cached_words:
                        cache.clear()
                    if len(part) <= 64:
                        cache[part] = known
                ids.extend(known)
        return ids

    def forget(self) -> None:
        """Free the memory of the words encoded so far."""
        self._cache.clear()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; the space put before it is taken off."""
        return b"".join(map(self._decoded.__getitem__, ids))[1:].decode("utf-8", "replace")


_codecs: dict[str, PieceCodec] = {}


def codec(model_file: str) -> PieceCodec:
    """One codec per worker and model file."""
    if model_file not in _codecs:
        _codecs[model_file] = PieceCodec(model_file)
    return _codecs[model_file]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id, token_ids, n_tokens, exact``.

    ``exact`` tells whether decoding the ids gives back the text.  A null text
    has null ids, an empty one has none.  ``model_file`` must exist on every
    executor.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            flat, ends, exact = array("i"), [0], []
            for text in batch.column("text"):
                text = text.as_py()
                ids = pieces.encode(text or "")
                exact.append(None if text is None else pieces.decode(ids) == text)
                flat.extend(ids)
                ends.append(len(flat))
            missing = np.append(np.asarray(batch.column("text").is_null()), False)
            offsets = pa.array(np.array(ends, np.int32), mask=missing)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(flat, np.int32)))
            counts = pa.array(np.diff(ends).astype(np.int32), mask=missing[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, counts, pa.array(exact, pa.bool_())],
                                             ["doc_id", "token_ids", "n_tokens", "exact"])
        pieces.forget()

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens int, exact boolean")
