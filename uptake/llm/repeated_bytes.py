"""Removing passages that repeat an earlier document, found with suffix arrays.

Every string of ``LENGTH`` bytes contains an anchor: the 20-byte string with
the smallest hash inside it.  Equal strings have equal anchors, so the text
around equal anchors is brought together, and only there are suffixes sorted.
The sort is two-stage: suffixes smaller than their successor are sorted
directly, the others follow from one scan over the buckets of first bytes.
Neighbours with a common prefix of ``LENGTH`` bytes are equal strings.

Documents travel in batches, and each batch sends an anchor or a piece of text
once however many of its documents hold it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.textarrays import ByteHashes, mix, slices

LENGTH = 50
ANCHOR = 20
STARTS = LENGTH - ANCHOR + 1
END = 255  # never occurs in UTF-8
NO_DOC = np.iinfo(np.int64).max
_MARKS = ["batch", "numbers", "bits", "lengths", "rows", "places", "later"]
_BITS = np.uint32(1) << np.arange(STARTS, dtype=np.uint32)


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = best(values[:-span], values[span:]), span * 2
    rest = width - span
    return best(values[:-rest], values[rest:]) if rest else values


def lay_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and the bounds of the texts in it."""
    raw = [text.encode("utf-8", "surrogatepass") for text in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def _take(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given ranges of ``data``, one after the other."""
    return data[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position and hash of each anchor, and the smallest hash within each string of ``LENGTH`` bytes.

    The last is 0 for strings that cross from one text into the next.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = ByteHashes(data).windows(ANCHOR) | np.uint64(1)
    least = _sliding(np.minimum, hashes, STARTS)
    steps = np.zeros(len(least) + 1, np.int32)
    np.add.at(steps, np.clip(bounds[1:-1] - LENGTH + 1, 0, len(least)), 1)
    np.add.at(steps, np.clip(bounds[1:-1], 0, len(least)), -1)
    least[np.cumsum(steps[:-1]) > 0] = 0
    edge = np.zeros(STARTS - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), STARTS) == hashes)
    return at, hashes[at], least


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` (ending in ``END``) in the order of their suffixes' first ``LENGTH`` bytes.

    Positions that hold ``END`` are left out.
    """
    changes = np.flatnonzero(data[1:] != data[:-1])
    rises = np.append(data[changes] < data[changes + 1], False)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], changes, [len(data) - 1]])))
    direct = np.flatnonzero(smaller)
    padded = np.append(data, np.zeros(LENGTH, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[direct].view(f"S{LENGTH}").ravel()
    direct = direct[np.argsort(keys)]
    cuts = np.searchsorted(data[direct], np.arange(END + 1))
    waiting, ordered = [[] for _ in range(END)], []
    for first in range(END):
        # Suffixes larger than their successor come first in a bucket, in the order of their successors.
        induced = waiting[first]
        for group in induced:
            before = group[group > 0] - 1
            before = before[data[before] == first]
            if len(before):
                induced.append(before)
        bucket = np.concatenate([*induced, direct[cuts[first]:cuts[first + 1]]])
        if not len(bucket):
            continue
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        values = data[before]
        before, values = before[(values > first) & (values < END)], values[(values > first) & (values < END)]
        by_value = np.argsort(values, kind="stable")
        before, values = before[by_value], values[by_value]
        for part in np.split(before, np.flatnonzero(values[1:] != values[:-1]) + 1):
            if len(part):
                waiting[data[part[0]]].append(part)
    return np.concatenate(ordered).astype(np.int64) if ordered else np.zeros(0, np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length, up to ``LENGTH``, of the common prefix of each suffix in ``order`` with the one before it."""
    found = np.zeros(len(order), np.int64)
    view = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    for start in range(1, len(order), 200_000):
        here, before = order[start:start + 200_000], order[start - 1:start - 1 + len(order[start:start + 200_000])]
        differs = view[here] != view[before]
        found[start:start + len(here)] = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
    return found


def smallest_holders(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each piece and each of its first ``STARTS`` positions, the smallest document whose pieces hold the
    string of ``LENGTH`` bytes from there (``NO_DOC`` where the piece is too short)."""
    n = lengths - LENGTH + 1
    ends = np.full(len(starts), END, np.uint8)
    text = np.insert(_take(data, starts, lengths), np.cumsum(lengths), ends)
    piece = np.repeat(np.arange(len(starts)), lengths + 1)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
    order = suffix_order(text)
    order = order[offset[order] < n[piece[order]]]
    groups = np.flatnonzero(common_prefixes(text, order) < LENGTH)
    result = np.full((len(starts), STARTS), NO_DOC, np.int64)
    if len(order):
        least = np.minimum.reduceat(docs[piece[order]], groups)
        result[piece[order], offset[order]] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return result


def _sorted(frame: pd.DataFrame) -> pd.DataFrame:
    """The rows of a batch in an order that any later task repeats."""
    return frame.sort_values(["doc_id", "text"], ignore_index=True)


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each anchor in the upper half and 32 bits of its hash in the lower half.

    As many anchors go to a bucket whatever the input size, so 32 bits tell nearly all of them
    apart; a mistaken match only brings a piece of text along that turns out to be unshared.
    """
    hashes = mix(hashes)
    return (hashes % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)


def _runs_of(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a sorted array with the start and end of its run."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return zip(values[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)])


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), kind)


def _anchor_rows(frame: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The batch's distinct anchors per bucket, and whether several of its documents hold them."""
    found, holders = [], []
    for part in slices([_sorted(frame)], "text", 2_000_000):
        data, bounds = lay_out(list(part["text"]))
        at, hashes, _ = anchors(data, bounds)
        found.append(hashes)
        holders.append(part.index.to_numpy()[np.searchsorted(bounds, at, "right") - 1])
    keys, holders = _keys(np.concatenate(found), buckets), np.concatenate(holders)
    order = np.argsort(keys, kind="stable")
    keys, holders = keys[order], holders[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    last = np.append(first[1:], len(keys)) - 1
    several, keys = holders[first] != holders[last], keys[first]
    rows = [(b, int(frame["batch"].iloc[0]), keys[i:j].astype(np.uint32).tobytes(), several[i:j].tobytes())
            for b, i, j in _runs_of(keys >> np.uint64(32))]
    return pd.DataFrame(rows, columns=["bucket", "batch", "anchors", "several"])


def _shared_anchors(frame: pd.DataFrame) -> pd.DataFrame:
    """For each batch, its anchors of this bucket that more than one document holds."""
    lists = [np.frombuffer(a, np.uint32) for a in frame["anchors"]]
    _, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = (times[place] > 1) | np.frombuffer(b"".join(frame["several"]), bool)
    cuts = np.cumsum([0, *map(len, lists)])
    return pd.DataFrame({"batch": frame["batch"], "bucket": frame["bucket"], "anchors": [
        keys[shared[a:b]].tobytes() for keys, a, b in zip(lists, cuts, cuts[1:])]})


def _pieces(frame: pd.DataFrame, shared: pd.DataFrame, buckets: int) -> Iterator[tuple]:
    """The text around each shared anchor, once per distinct content, for its bucket; and the places that hold it.

    The places of a batch form a bucket of their own, so a passage of many documents burdens no other one.
    """
    wanted = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
        np.frombuffer(a, np.uint32) | np.uint64(b << 32) for b, a in zip(shared["bucket"], shared["anchors"]))]))
    if not len(wanted) or frame.empty:
        return
    batch, known = int(frame["batch"].iloc[0]), 0
    for part in slices([_sorted(frame)], "text", 2_000_000):
        data, bounds = lay_out(list(part["text"]))
        at, hashes, least = anchors(data, bounds)
        keys = _keys(hashes, buckets)
        hit = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
        at, hashes, bucket = at[hit], hashes[hit], (keys[hit] >> np.uint64(32)).astype(np.int64)
        if not len(at):
            continue
        # The strings whose smallest hash this anchor is begin at neighbouring positions.
        begins = at[:, None] + np.arange(1 - STARTS, 1)
        own = (begins >= 0) & (begins < len(least))
        own &= least[np.where(own, begins, 0)] == hashes[:, None]
        starts = at + 1 - STARTS + own.argmax(axis=1)
        ends = at - own[:, ::-1].argmax(axis=1) + LENGTH
        row = np.searchsorted(bounds, at, "right") - 1
        docs = part["doc_id"].to_numpy(np.int64)[row]
        content = ByteHashes(data).ranges(starts, ends) ^ mix((ends - starts).astype(np.uint64))
        order = np.lexsort((docs, content))
        first = np.append(True, content[order][1:] != content[order][:-1])
        piece, chosen = np.cumsum(first) - 1, order[first]
        lengths = ends - starts
        yield (-1 - batch, batch, _pack((known + piece).astype(np.int32)), _pack(lengths[order].astype(np.uint8)), None, None,
               _pack(part.index.to_numpy(np.int32)[row[order]]), _pack((starts - bounds[row])[order].astype(np.int32)),
               _pack(docs[order] > docs[chosen][piece]))
        by_bucket = np.argsort(bucket[chosen], kind="stable")
        chosen = chosen[by_bucket]
        for b, i, j in _runs_of(bucket[chosen]):
            mine = chosen[i:j]
            yield (b, batch, _pack((known + by_bucket[i:j]).astype(np.int32)), _pack(lengths[mine].astype(np.uint8)),
                   _pack(_take(data, starts[mine], lengths[mine])), _pack(docs[mine]), None, None, None)
        known += len(chosen)


def _earlier_strings(frame: pd.DataFrame) -> pd.DataFrame:
    """Which strings of each piece also begin in a document with a smaller id, as bits from its start on.

    Rows that hold the places of a batch pass as they are.
    """
    if frame["bucket"].iloc[0] < 0:
        return frame.assign(bits=None)[_MARKS]
    lengths = [_unpack(x, np.uint8).astype(np.int64) for x in frame["lengths"]]
    docs = np.concatenate([_unpack(x, np.int64) for x in frame["docs"]])
    data, length = np.concatenate([_unpack(x, np.uint8) for x in frame["pieces"]]), np.concatenate(lengths)
    starts = np.cumsum(length) - length
    content = ByteHashes(data).ranges(starts, starts + length) ^ mix(length.astype(np.uint64))
    order = np.lexsort((docs, content))
    first = np.append(True, content[order][1:] != content[order][:-1])
    chosen, distinct = order[first], np.empty(len(order), np.int64)
    distinct[order] = np.cumsum(first) - 1
    least = smallest_holders(data, starts[chosen], length[chosen], docs[chosen])
    earlier = ((least[distinct] < docs[:, None]) @ _BITS).astype(np.uint32)
    out, base = [], 0
    for batch, own, numbers in zip(frame["batch"], lengths, frame["numbers"]):
        bits = earlier[base:base + len(own)]
        base += len(own)
        hit = bits > 0
        if hit.any():
            out.append((batch, _pack(_unpack(numbers, np.int32)[hit]), _pack(bits[hit])))
    return pd.DataFrame(out, columns=["batch", "numbers", "bits"]).reindex(columns=_MARKS).astype(object)


def _marked(marks: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, place in its text and bits of the strings to remove, from a batch's places and its pieces' bits."""
    answers = marks[marks["bits"].notna()]
    numbers = np.concatenate([np.zeros(0, np.int32), *(_unpack(x, np.int32) for x in answers["numbers"])])
    bits = np.concatenate([np.zeros(0, np.uint32), *(_unpack(x, np.uint32) for x in answers["bits"])])
    order = np.argsort(numbers)
    numbers, bits = np.append(numbers[order], -1), np.append(bits[order], np.uint32(0))
    held = marks[marks["bits"].isna()]
    for number, lengths, rows, places, later in zip(*(held[c] for c in ("numbers", "lengths", "rows", "places", "later"))):
        number, lengths = _unpack(number, np.int32), _unpack(lengths, np.uint8).astype(np.int64)
        at = np.searchsorted(numbers[:-1], number)
        earlier = np.where(numbers[at] == number, bits[at], 0)
        # A later document of the same batch repeats the whole piece.
        inside = (1 << (lengths - LENGTH + 1)) - 1
        found = np.where(_unpack(later, bool), inside, earlier).astype(np.uint32)
        yield _unpack(rows, np.int32)[found > 0], _unpack(places, np.int32)[found > 0], found[found > 0]


def _removed(frame: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    """Cut the marked strings out of a batch's documents."""
    frame = _sorted(frame)
    data, bounds = lay_out(list(frame["text"]))
    begins = np.zeros(len(data) + 1, np.int32)
    for rows, places, bits in _marked(marks):
        at = bounds[rows] + places
        for step in range(STARTS):
            begins[at[(bits >> np.uint32(step)) & np.uint32(1) > 0] + step] = 1
    begun = np.cumsum(begins[:-1], dtype=np.int32)
    begun[LENGTH:] -= begun[:-LENGTH].copy()
    gone = begun > 0
    first = gone & ~np.append(False, gone[:-1])
    first[bounds[:-1][bounds[:-1] < len(data)]] = gone[bounds[:-1][bounds[:-1] < len(data)]]
    out = []
    for doc_id, a, b in zip(frame["doc_id"], bounds, bounds[1:]):
        kept = data[a:b][~gone[a:b]].tobytes()
        out.append((doc_id, b - a, b - a - len(kept), int(first[a:b].sum()), hashlib.sha256(kept).hexdigest(), kept))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, batch_bytes: int = 8 << 20, anchors_per_bucket: int = 300_000,
                   with_bytes: bool = True) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if wanted, ``kept``.

    Every byte covered by a string of 50 bytes that also begins in a document
    with a smaller ``doc_id`` is removed; overlaps count, strings never cross
    documents, and all are judged on the input texts.  ``kept`` holds the bytes
    that are left, which may split a character.  A null text is empty.  Rows with
    one id never remove each other's text; a null id counts as larger than all others.
    """
    docs = docs.select(F.coalesce(F.col("doc_id"), F.lit(int(NO_DOC) - 1)).alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-size // batch_bytes))
    buckets = max(1, -(-size // 16 // anchors_per_bucket))
    texts = docs.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)))
    shared = (texts.groupBy("batch").applyInPandas(
        lambda frame: _anchor_rows(frame, buckets), "bucket long, batch long, anchors binary, several binary")
        .groupBy("bucket").applyInPandas(_shared_anchors, "batch long, bucket long, anchors binary"))
    fields = ["bucket", "batch", "numbers", "lengths", "pieces", "docs", "rows", "places", "later"]
    kinds = ", ".join(f"{name} {'long' if name in ('bucket', 'batch') else 'binary'}" for name in fields)
    pieces = texts.groupBy("batch").cogroup(shared.groupBy("batch")).applyInPandas(
        lambda frame, own: pd.DataFrame(list(_pieces(frame, own, buckets)), columns=fields), kinds)
    marks = pieces.groupBy("bucket").applyInPandas(
        _earlier_strings, ", ".join(f"{name} {'long' if name == 'batch' else 'binary'}" for name in _MARKS))
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    wanted = [c.split()[0] for c in columns.split(", ")] + ["kept"] * with_bytes
    return texts.groupBy("batch").cogroup(marks.groupBy("batch")).applyInPandas(
        lambda frame, own: _removed(frame, own)[wanted], columns + ", kept binary" * with_bytes).withColumn(
        "doc_id", F.when(F.col("doc_id") != int(NO_DOC) - 1, F.col("doc_id")))
