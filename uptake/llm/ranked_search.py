"""Ranked word search over documents: a sharded inverted index searched by bounds on the scores.

Each shard of the index lists, for every term, the documents that hold it, in
compressed blocks with the most occurrences in each block.  A search adds up
the lists of a query from the highest possible score down.  Once the lists
that are left cannot lift a document over the worst of the best ``k`` found so
far, only the documents already met are followed, and the block bounds reject
most of those before a block is decompressed.  The best documents of all
shards are merged.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.tables import stored
from uptake.llm.textarrays import batch_slices

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are put in lower case.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(CAPITALS.encode(), CAPITALS.lower().encode()))

SHARD_BYTES = 1 << 25
SHARD_DOCUMENTS = 1 << 16
BLOCK = 128
NO_ID = (1 << 63) - 1

INDEX = ("shard long, term string, documents long, occurrences long, block_firsts array<int>, block_most array<long>, "
         "block_ends array<int>, postings binary")


def term_counts(text: str, piece: int = 1 << 22) -> Counter[bytes]:
    """How often each term occurs in a text; a long text is counted in pieces."""
    data = text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    counts, start = Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + piece)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits each, the last below 128, and where each number ends."""
    widths = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        widths += values >= (1 << bits)
    ends = np.cumsum(widths)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for place in range(int(widths.max(initial=0))):
        has = widths > place
        out[ends[has] - 1 - place] = (values[has] >> (7 * place)) & 127 | (128 if place else 0)
    return out, ends


def unpacked(data: np.ndarray) -> np.ndarray:
    """The numbers that ``packed`` made the bytes from."""
    ends = np.flatnonzero(data < 128)
    values, starts = np.zeros(len(ends), np.int64), np.concatenate([[0], ends[:-1] + 1])
    for place in range(int((ends - starts).max(initial=-1)) + 1):
        has = ends - starts >= place
        values[has] |= (data[ends[has] - place] & np.int64(127)) << (7 * place)
    return values


class _Numbers(dict):
    def __missing__(self, term: bytes) -> int:
        number = self[term] = len(self)
        return number


class _ShardBuilder:
    """Collects documents and gives the index rows of their shard."""

    def __init__(self):
        self._terms, self._ids, self._lengths, self._distinct = _Numbers(), [], [], []
        self._postings: list[np.ndarray] = []
        self.size = 0

    def __len__(self) -> int:
        return len(self._ids)

    def add(self, doc_id: int | None, text: str) -> None:
        counts = term_counts(text)
        if counts:
            n = len(counts)
            self._postings.append(np.array([np.fromiter(map(self._terms.__getitem__, counts), np.int64, n),
                                            np.fromiter(counts.values(), np.int64, n)]))
            self._ids.append(NO_ID if doc_id is None else doc_id)
            self._lengths.append(int(self._postings[-1][1].sum()))
            self._distinct.append(n)
            self.size += len(text)

    def rows(self, shard: int) -> pa.RecordBatch:
        """One row per term in order, behind a row for the documents themselves, whose term is empty.

        Documents are numbered by length, so the first one of a block is its shortest.
        """
        ids, lengths = np.array(self._ids, np.int64), np.array(self._lengths, np.int64)
        by_length = np.lexsort([ids, lengths])
        numbers = np.empty(len(ids), np.int64)
        numbers[by_length] = np.arange(len(ids))
        terms = sorted(self._terms)
        places = np.empty(len(terms), np.int64)
        places[[self._terms[term] for term in terms]] = np.arange(len(terms))
        term, times = np.concatenate(self._postings, axis=1)
        term, document = places[term], np.repeat(numbers, self._distinct)
        order = np.argsort(term * len(ids) + document)
        term, document, times = term[order], document[order], times[order]

        starts = np.flatnonzero(np.diff(term, prepend=-1))
        held = np.diff(starts, append=len(term))
        first = (np.arange(len(term)) - np.repeat(starts, held)) % BLOCK == 0
        blocks = np.flatnonzero(first)
        gaps = np.where(first, 0, np.diff(document, prepend=0))
        data, ends = packed(np.column_stack([gaps, times]).ravel())
        list_ends = ends[2 * (starts + held) - 1]
        list_starts = np.concatenate([[0], list_ends[:-1]])
        of_term = term[blocks]
        block_ends = ends[2 * np.append(blocks[1:], len(term)) - 1] - list_starts[of_term]
        offsets = np.concatenate([[0, 0], np.cumsum(np.bincount(of_term, minlength=len(terms)))]).astype(np.int32)

        lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind)))
        documents = np.concatenate([ids[by_length], lengths[by_length]]).view(np.uint8)
        byte_ends = np.concatenate([[0, len(documents)], len(documents) + list_ends]).astype(np.int32)
        postings = pa.Array.from_buffers(pa.binary(), len(terms) + 1, [
            None, pa.py_buffer(byte_ends), pa.py_buffer(np.concatenate([documents, data]))])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(terms) + 1, shard)), pa.array([b"", *terms], pa.binary()).cast(pa.string()),
             pa.array(np.append(len(ids), held)), pa.array(np.append(lengths.sum(), np.add.reduceat(times, starts))),
             lists(document[blocks], np.int32), lists(np.maximum.reduceat(times, blocks), np.int64),
             lists(block_ends, np.int32), postings],
            ["shard", "term", "documents", "occurrences", "block_firsts", "block_most", "block_ends", "postings"])


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``doc_id, text``: one row per shard and term.

    A shard holds about ``SHARD_BYTES`` of text.  Texts without terms, null ones
    included, are left out.  Rows that share an id are separate documents, and
    a null id counts as larger than all others.  Other columns are ignored.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = _ShardBuilder(), TaskContext.get().partitionId() << 32
        for batch in batch_slices(batches, "text", SHARD_BYTES):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                shard.add(doc_id, text.as_py())
                if shard.size >= SHARD_BYTES or len(shard) == SHARD_DOCUMENTS:
                    yield shard.rows(number)
                    shard, number = _ShardBuilder(), number + 1
        if len(shard):
            yield shard.rows(number)

    return stored(docs.where(F.col("text").isNotNull()).select("doc_id", "text").mapInArrow(index, INDEX), "search-index")


class _List:
    """The documents of one term in one shard, decompressed by block."""

    def __init__(self, row: dict, weight: int, norms: np.ndarray):
        self.weight, self._norms = weight, norms
        self._firsts, self._ends = np.array(row["block_firsts"], np.int64), np.array(row["block_ends"], np.int64)
        self._data = np.frombuffer(row["postings"], np.uint8)
        self.bounds = self._scores(np.array(row["block_most"], np.int64), norms[self._firsts])
        self.bound = int(self.bounds.max())
        self._all: tuple[np.ndarray, np.ndarray] | None = None
        self._read = 0

    def _scores(self, times: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * times // (1000 * times + 20 * norms))

    def _decompressed(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.concatenate([[0], self._ends[:-1]])
        data = self._data if len(blocks) == len(self._ends) else np.concatenate(
            [self._data[starts[b]:self._ends[b]] for b in blocks.tolist()])
        gaps, times = unpacked(data).reshape(-1, 2).T
        # All blocks but the last of a list are full, and each begins at a known document.
        documents = np.cumsum(gaps)
        begins = np.arange(0, len(gaps), BLOCK)
        documents += np.repeat(self._firsts[blocks] - documents[begins], np.diff(begins, append=len(gaps)))
        return documents, self._scores(times, self._norms[documents])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """Every document of the term and its part of the score."""
        if self._all is None:
            self._all = self._decompressed(np.arange(len(self._ends)))
        return self._all

    def blocks_of(self, documents: np.ndarray) -> np.ndarray:
        """The block in which each document would be; -1 before the first."""
        return np.searchsorted(self._firsts, documents, side="right") - 1

    def of(self, documents: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The term's part of the score of some documents (ascending), 0 where they lack it."""
        wanted = np.flatnonzero(np.bincount(blocks))
        # Once as many blocks as the list has were read for single documents, all are kept.
        self._read += len(wanted)
        held, scores = self.all() if self._all or self._read >= len(self._ends) else self._decompressed(wanted)
        places = np.minimum(np.searchsorted(held, documents), len(held) - 1)
        return np.where(held[places] == documents, scores[places], 0)


class _Best:
    """The best ``k`` documents of a query so far."""

    def __init__(self, k: int):
        self._k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self._k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[:self._k]
        self.scores, self.ids = scores[order], ids[order]


def _search_shard(lists: list[_List], ids: np.ndarray, best: _Best, k: int) -> None:
    """Add the best documents of one shard for one query."""
    lists = sorted(lists, key=lambda held: -held.bound)
    left = np.append(np.cumsum([held.bound for held in lists][::-1])[::-1], 0).tolist()
    least, scores, used = best.least, np.zeros(len(ids), np.int64), 0
    while used < len(lists) and left[used] >= least:
        documents, parts = lists[used].all()
        scores[documents] += parts
        used += 1
        if used % 4 == 0 and len(ids) > k:
            # What has been added up already is the least that these documents reach.
            least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero(scores + left[used] >= least)
    totals = scores[found]
    for held, rest in zip(lists[used:], left[used + 1:]):
        blocks = held.blocks_of(found)
        bounds = np.where(blocks >= 0, held.bounds[blocks], 0)
        able = totals + bounds + rest >= least
        found, totals, blocks = found[able], totals[able], blocks[able]
        inside = blocks >= 0
        if inside.any():
            totals[inside] += held.of(found[inside], blocks[inside])
    able = totals >= least
    best.add(totals[able], ids[found[able]])


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The index rows of each shard, from batches in the order of shards."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["shard"] != row["shard"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def query_terms(text: Column) -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(TERM), F.lit(0)))


def search(index: DataFrame, queries: DataFrame, k: int = 50, terms_per_block: int = 500_000) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id, rank, doc_id, score``.

    A document scores for each term of the query that it holds: more for rare
    terms and for repeated ones, less if the document is long.  Only scores
    above 0 count, and equal scores are ranked by ``doc_id``.  With N documents
    and L terms in all, a term in ``df`` documents weighs
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, and its part of the score is
    ``weight * (1000000000 * tf div (1000 * tf + 20 * m))`` with
    ``m = 50 + 50 * n * N div L`` for ``tf`` occurrences among ``n`` terms.

    ``queries`` has ``item_id, text``; rows that share an id are one query with
    the terms of all, and queries without terms give no rows.  Queries are
    searched in blocks of about ``terms_per_block`` terms, the most that is
    sent to the workers at once.
    """
    spark = index.sparkSession
    terms = stored(queries.select("item_id", F.explode(query_terms(F.col("text"))).alias("term")).distinct(), "search-terms")
    kind = terms.select("item_id").limit(0).toArrow().schema.field("item_id").type
    n_blocks = max(1, -(-terms.count() // terms_per_block))
    totals = index.where("term = ''").agg(F.sum("documents"), F.sum("occurrences")).first()
    n_documents, n_terms = totals[0] or 0, totals[1] or 0
    found = []
    for block in range(n_blocks):
        wanted = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)
        names = wanted.select("term").distinct()
        weights = {row.term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * row.held + 1))) for row in
                   index.join(F.broadcast(names), "term").groupBy("term").agg(F.sum("documents").alias("held")).collect()}
        items = defaultdict(list)
        for row in wanted.collect():
            if weights.get(row.term):
                items[row.item_id].append(row.term)

        def best_documents(batches: Iterator[pa.RecordBatch], weights=weights, items=dict(items)) -> Iterator[pa.RecordBatch]:
            best = {item: _Best(k) for item in items}
            for rows in _shards(batches):
                of_shard = next(row for row in rows if not row["term"])
                ids, lengths = np.frombuffer(of_shard["postings"], np.int64).reshape(2, -1)
                norms = np.array([50 + 50 * n * n_documents // n_terms for n in lengths.tolist()], np.int64)
                lists = {row["term"]: _List(row, weights[row["term"]], norms) for row in rows if weights.get(row["term"])}
                for item, names in items.items():
                    held = [lists[name] for name in names if name in lists]
                    if held:
                        _search_shard(held, ids, best[item], k)
            for item, of_item in best.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(of_item.ids), kind), pa.array(of_item.ids), pa.array(of_item.scores)],
                    ["item_id", "doc_id", "score"])

        lists = index.join(F.broadcast(names.unionByName(spark.createDataFrame([("",)], "term string"))), "term")
        item_id = terms.schema["item_id"].dataType.simpleString()
        found.append(lists.repartition("shard").sortWithinPartitions("shard").select(index.columns)
                     .mapInArrow(best_documents, f"item_id {item_id}, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
