"""Fill-in-the-middle transformation: texts cut in three and put in another order, and back.

Each text is cut at two characters.  A batch of texts is one byte array, and
each part of a text moves as a whole, so a difference array over the batch
that changes only where a part begins sums up to the displacement of every
byte.  One scatter then writes all outputs; the way back is one gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from uptake.llm.textarrays import batch_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = 3

WINDOW = 1 << 22
BATCH_BYTES = 1 << 26


def _draw(number: int) -> Column:
    """The given group of eight hexadecimal digits of ``_digest`` as a number."""
    return F.conv(F.substring("_digest", 8 * number - 7, 8), 16, 10).cast("long")


def _planned(docs: DataFrame, seed: int, moved_pct: int, suffix_first_pct: int) -> DataFrame:
    """``doc_id, n, form, first, second, text``: the form of each text and the characters at which it is cut."""
    text = F.coalesce("text", F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("n") == 0) | marked | (_draw(3) % 100 >= moved_pct), "plain")
            .when(_draw(4) % 100 < suffix_first_pct, "spm").otherwise("psm"))
    a, b = _draw(1) % (F.col("n") + 1), _draw(2) % (F.col("n") + 1)
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", "text", F.length("text").cast("long").alias("n"),
                    F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
                    .alias("_digest"))
            .select("doc_id", "n", form.alias("form"), F.least(a, b).alias("first"), F.greatest(a, b).alias("second"),
                    "text"))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins (with the end of the last)."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def _texts_of(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _character_bytes(data: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """The first byte of each of the given characters (ascending, counted over the whole array)."""
    found, seen = np.full(len(characters), len(data), np.int64), 0
    for low in range(0, len(data), WINDOW):
        leads = np.flatnonzero((data[low:low + WINDOW] & 0xC0) != 0x80)
        a, b = np.searchsorted(characters, [seen, seen + len(leads)])
        found[a:b] = low + leads[characters[a:b] - seen]
        seen += len(leads)
    return found


def _moved_to(starts: np.ndarray, targets: np.ndarray, length: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of ``length`` bytes goes when the part that begins at ``starts[i]`` moves to ``targets[i]``.

    Parts cover all bytes in order.  Positions come in windows, so that a very
    long text needs little more memory than itself.
    """
    changes, displacement = np.diff(targets - starts, prepend=0), 0
    for low in range(0, length, WINDOW):
        high = min(length, low + WINDOW)
        a, b = np.searchsorted(starts, [low, high])
        steps = np.zeros(high - low, np.int64)
        np.add.at(steps, starts[a:b] - low, changes[a:b])
        steps[0] += displacement
        shifts = np.cumsum(steps)
        displacement = int(shifts[-1])
        yield slice(low, high), shifts + np.arange(low, high)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _rearranged(text: pa.Array, form: np.ndarray, n: np.ndarray, first: np.ndarray, second: np.ndarray) -> pa.Array:
    """The texts in their form, with marks between the parts."""
    data, begins = _bytes_of(text)
    characters = _starts(n)[:-1]
    cuts = _character_bytes(data, np.column_stack([characters + first, characters + second]).ravel()).reshape(-1, 2)
    starts = np.column_stack([begins[:-1], cuts])
    prefix, middle, suffix = cuts[:, 0] - begins[:-1], cuts[:, 1] - cuts[:, 0], begins[1:] - cuts[:, 1]
    plain, suffix_first = form == "plain", form == "spm"
    ends = _starts(np.diff(begins) + np.where(plain, 0, 3 * MARK))
    at = ends[:-1]
    to_prefix = np.where(suffix_first, at + suffix + 2 * MARK, at + MARK)
    to_suffix = np.where(suffix_first, at + MARK, at + prefix + 2 * MARK)
    to_middle = at + prefix + suffix + 3 * MARK
    targets = np.column_stack([np.where(plain, at, to_prefix), np.where(plain, at + prefix, to_middle),
                               np.where(plain, at + prefix + middle, to_suffix)])
    out = np.empty(ends[-1], np.uint8)
    for window, positions in _moved_to(starts.ravel(), targets.ravel(), len(data)):
        out[positions] = data[window]
    for mark, target in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for i, byte in enumerate(mark.encode()):
            out[target[~plain] - MARK + i] = byte
    return _texts_of(out, ends)


def _put_back(output: pa.Array, form: np.ndarray) -> pa.Array:
    """The texts from which the outputs were made, by the marks in them."""
    data, begins = _bytes_of(output)
    plain, suffix_first, at = form == "plain", form == "spm", begins[:-1]
    marks = [at + MARK + pc.find_substring(output, mark).to_numpy(False) for mark in (PREFIX, SUFFIX, MIDDLE)]
    prefix_from, suffix_from, middle_from = (np.where(plain, at, mark) for mark in marks)
    suffix_to = np.where(suffix_first, prefix_from, middle_from) - MARK
    prefix_to = np.where(suffix_first, middle_from, suffix_from) - MARK
    prefix = np.where(plain, np.diff(begins), prefix_to - prefix_from)
    middle = np.where(plain, 0, begins[1:] - middle_from)
    suffix = np.where(plain, 0, suffix_to - suffix_from)
    ends = _starts(prefix + middle + suffix)
    starts = np.column_stack([ends[:-1], ends[:-1] + prefix, ends[:-1] + prefix + middle])
    sources = np.column_stack([prefix_from, middle_from, suffix_from])
    text = np.empty(ends[-1], np.uint8)
    for window, positions in _moved_to(starts.ravel(), sources.ravel(), len(text)):
        text[window] = data[positions]
    return _texts_of(text, ends)


def fill_in_middle(docs: DataFrame, seed: int = 1, moved_pct: int = 90, suffix_first_pct: int = 20) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    A text of ``n`` characters is cut at two characters drawn from the digest
    of ``seed`` and ``doc_id``, so a document is always cut alike.
    ``moved_pct`` percent of the texts are rearranged: most to prefix, suffix,
    middle (form ``psm``), ``suffix_first_pct`` percent of them to suffix,
    prefix, middle (``spm``), each part behind its mark.  The others stay as
    they are (``plain``, without part lengths), as do empty texts and those
    that hold a mark themselves.

    A null text counts as empty.  Null ids are all cut by the same draw, and so
    are rows that share an id.  Every row gives a row; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", BATCH_BYTES):
            form = np.asarray(batch.column("form").to_pylist(), object)
            n, first, second = (batch.column(name).to_numpy() for name in ("n", "first", "second"))
            plain = form == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n"), batch.column("form"), pa.array(first, mask=plain),
                 pa.array(second - first, mask=plain), _rearranged(batch.column("text"), form, n, first, second)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    planned = _planned(docs, seed, moved_pct, suffix_first_pct)
    doc_id = planned.schema["doc_id"].dataType.simpleString()
    return planned.mapInArrow(rearrange, f"doc_id {doc_id}, n long, form string, prefix_chars long, "
                                         "middle_chars long, output string")


def restore(transformed: DataFrame) -> DataFrame:
    """The rows with the text that each ``output`` was made from, as column ``restored``.

    Only ``output`` and ``form`` are used.  Other columns are kept, but for one
    already named ``restored``, which is replaced.
    """
    transformed = transformed.drop("restored")

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "output", BATCH_BYTES):
            texts = _put_back(batch.column("output"), np.asarray(batch.column("form").to_pylist(), object))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "restored"])

    return transformed.mapInArrow(put_back, StructType(list(transformed.schema)).add("restored", StringType()))
