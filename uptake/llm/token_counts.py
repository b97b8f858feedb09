"""Token counts of texts by finite-state transducers compiled from a tokenizer file.

Two deterministic transducers stand in for the tokenizer.  The first splits
text into words.  A batch of texts is cut into chunks of equal length; for
each chunk the map from every state before it to the state after it is worked
out, all chunks at once, and a parallel prefix scan composes these maps, which
gives the state in which each chunk begins.  The second reads the bytes of a
word, and each of its transitions carries the number of tokens by which the
count changes.  Its states are compiled when first reached.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from uptake.llm.textarrays import batch_slices

# The word pattern that the splitting transducer stands for.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END_OF_WORD = "</w>"

SLICE_BYTES = 1 << 22
CHUNK = 256

# Kinds of characters; later bytes of a character have the kind MORE.
MORE, WHITE, NUMBER, SYMBOL, QUOTE, LETTER, LETTER_STMD, LETTER_RV, LETTER_E, LETTER_L = range(10)
# States of the splitting transducer: between words, inside a word, after a quote that may begin a
# contraction, and after its first letter where it takes two.
GAP, LETTERS, SYMBOLS, QUOTED, QUOTED_RV, QUOTED_L = range(6)
# Outputs: a word begins at this byte, or one began at the byte before.
BEGINS, BEGAN = 1, 2


def _split_step(state: int, kind: int) -> tuple[int, int]:
    """The next state and the output of one transition of the splitting transducer."""
    if kind == MORE:
        return state, 0
    if state == QUOTED:
        after = {LETTER_STMD: GAP, LETTER_RV: QUOTED_RV, LETTER_L: QUOTED_L, SYMBOL: SYMBOLS, QUOTE: SYMBOLS}
        return (after[kind], 0) if kind in after else _split_step(GAP, kind)
    if state in (QUOTED_RV, QUOTED_L):
        if kind == (LETTER_E if state == QUOTED_RV else LETTER_L):
            return GAP, 0
        after, output = _split_step(LETTERS, kind)
        return after, output | BEGAN
    if kind in (WHITE, NUMBER):
        return GAP, BEGINS if kind == NUMBER else 0
    if kind in (SYMBOL, QUOTE):
        return (SYMBOLS, 0) if state == SYMBOLS else (SYMBOLS if kind == SYMBOL else QUOTED, BEGINS)
    return LETTERS, 0 if state == LETTERS else BEGINS


_STEPS = [[_split_step(state, kind) for kind in range(10)] for state in range(6)]
_NEXT = np.array([[after for after, _ in row] for row in _STEPS]).ravel()
_OUTPUT = np.array([[output for _, output in row] for row in _STEPS], np.uint8).ravel()


def _state_maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps from state to state that some text makes, numbered from the one that changes nothing.

    Returns the map after one more character, the map of two texts in a row,
    and the state that each map reaches from ``GAP``.
    """
    numbers, found = {tuple(range(6)): 0}, [tuple(range(6))]
    for states in found:
        for kind in range(10):
            longer = tuple(_STEPS[state][kind][0] for state in states)
            if numbers.setdefault(longer, len(found)) == len(found):
                found.append(longer)
    longer = [numbers[tuple(_STEPS[state][kind][0] for state in states)] for states in found for kind in range(10)]
    both = [numbers[tuple(second[state] for state in first)] for first in found for second in found]
    return np.array(longer), np.array(both), np.array([states[GAP] for states in found])


_LONGER, _BOTH, _FROM_GAP = _state_maps()


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """The bytes at which words begin, from the kind of each byte; the last must be white space."""
    n_chunks = -(-len(kinds) // CHUNK)
    steps = np.full(n_chunks * CHUNK, WHITE, np.uint8)
    steps[:len(kinds)] = kinds
    steps = np.ascontiguousarray(steps.reshape(n_chunks, CHUNK).T)
    maps = np.zeros(n_chunks, np.int64)
    for step in steps:
        maps = _LONGER[maps * 10 + step]
    reach = 1
    while reach < n_chunks:
        maps[reach:] = _BOTH[maps[:-reach] * len(_FROM_GAP) + maps[reach:]]
        reach *= 2
    state = np.concatenate([[GAP], _FROM_GAP[maps[:-1]]])
    outputs = np.empty_like(steps)
    for i, step in enumerate(steps):
        place = state * 10 + step
        outputs[i] = _OUTPUT[place]
        state = _NEXT[place]
    outputs = outputs.T.ravel()
    begins = (outputs & BEGINS) > 0
    begins[:-1] |= (outputs[1:] & BEGAN) > 0
    return np.flatnonzero(begins)


class WordTransducer:
    """Counts the tokens of words by the merges of a byte-pair encoding.

    The tokens of a word depend on its end only through a window: the longest
    end of what was read that a longer token may begin with.  A state is that
    window together with, for each place in it where a token may begin, the
    token before that place and how many tokens lead up to it.  Reading a byte
    looks for the one token that ends there and fits the token before it.

    Words are text with one character per byte; 256 is added to the last one,
    as tokens at the end of a word are different from those inside.
    """

    def __init__(self, merges: list[tuple[str, str]], most_states: int = 150_000):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._tokens = {a + b for a, b in merges} | {chr(c) for c in range(512)}
        self._beginnings = {token[:i] for token in self._tokens for i in range(len(token))}
        self._most_states = most_states
        self._fits: dict[tuple[str, str], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        # Transitions by 512 * state + byte, as 1024 * next state + change + 512: in an open-addressing
        # table for many words at once, and in a dictionary for single ones.
        self._keys, self._values, self._filled = np.full(1 << 18, -1, np.int64), np.zeros(1 << 18, np.int64), 0
        self._single: dict[int, int] = {}
        self._number(("", ((None, 0),)))

    def _number(self, state: tuple) -> int:
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
        return number

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x1E3779B97F4A7C15 >> 30) & (len(self._keys) - 1)

    def _add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Put new transitions into the table."""
        self._filled += len(keys)
        if 3 * self._filled > len(self._keys):
            held = self._keys >= 0
            keys, values = np.concatenate([self._keys[held], keys]), np.concatenate([self._values[held], values])
            size = 4 * len(self._keys)
            self._keys, self._values = np.full(size, -1, np.int64), np.zeros(size, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = (slots[~placed] + 1) & (len(self._keys) - 1)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The transitions with the given keys, -1 where there is none."""
        slots = self._slots(keys)
        held, found = self._keys[slots], self._values[slots]
        found[held == -1] = -1
        others = np.flatnonzero((held != keys) & (held != -1))
        slots = slots[others]
        while len(others):
            slots = (slots + 1) & (len(self._keys) - 1)
            held = self._keys[slots]
            found[others] = np.where(held == -1, -1, self._values[slots])
            going = (held != keys[others]) & (held != -1)
            others, slots = others[going], slots[going]
        return found

    def merged(self, word: str) -> list[str]:
        """The tokens of a word, merged step by step."""
        parts = list(word)
        while len(parts) > 1:
            rank, i = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fit(self, before: str | None, token: str) -> bool:
        """Whether a token stays as it is behind another one."""
        if before is None:
            return True
        known = self._fits.get((before, token))
        if known is None:
            if len(self._fits) > 1_000_000:
                self._fits.clear()
            known = (before, token) not in self._ranks and self.merged(before + token) == [before, token]
            self._fits[before, token] = known
        return known

    def _compile(self, key: int) -> int:
        """Work out one transition: of a state for a byte, or for a byte plus 256 at the end of a word."""
        number, byte = divmod(key, 512)
        window, places = self._states[number]
        read = window + chr(byte)
        for i, place in enumerate(places):
            if place is not None and read[i:] in self._tokens and self._fit(place[0], read[i:]):
                token, count = read[i:], place[1] + 1
                break
        after = 0
        if byte < 256:
            first = next(i for i in range(len(read) + 1) if read[i:] in self._beginnings)
            places = [(place[0], place[1] - count) if place and read[i:] in self._beginnings else None
                      for i, place in enumerate(places[first:], first)]
            after = self._number((read[first:], (*places, (token, 0))))
        return 1024 * after + count + 512

    def _read(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state for each state and byte, and how the count changes; new transitions are compiled."""
        keys = states * 512 + symbols
        found = self._find(keys)
        if (found < 0).any():
            new = np.unique(keys[found < 0])
            self._add(new, np.array([self._compile(key) for key in new.tolist()], np.int64))
            found = self._find(keys)
        return found >> 10, (found & 1023) - 512

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of each word, given as byte ranges."""
        total = np.zeros(len(starts), np.int64)
        order = np.argsort(starts - ends, kind="stable")
        for block in np.array_split(order, -(-len(order) // 50_000) or 1):
            at, left = starts[block], (ends - starts)[block]
            states, sums, active = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64), len(block)
            if len(self._states) > self._most_states:
                self._clear()
            while active > 8:
                if len(self._states) > 2 * self._most_states:
                    states = self._kept(states)
                going = int(np.searchsorted(-left, -1))
                symbols = data[at].astype(np.int64)
                symbols[going:] += 256
                states, changes = self._read(states, symbols)
                sums[:active] += changes
                at, left, states, active = at[:going] + 1, left[:going] - 1, states[:going], going
            for i in range(active):
                sums[i] += self._rest(int(states[i]), data[at[i]:at[i] + left[i]])
            total[block] = sums
        return total

    def _rest(self, state: int, rest: np.ndarray) -> int:
        """How the count changes from a state to the end of its word: for the few words longer than all others."""
        total = 0
        for start in range(0, len(rest), SLICE_BYTES):
            symbols = rest[start:start + SLICE_BYTES].tolist()
            if start + SLICE_BYTES >= len(rest):
                symbols[-1] += 256
            for symbol in symbols:
                found = self._single.get(512 * state + symbol)
                if found is None:
                    if len(self._states) > 2 * self._most_states:
                        state = int(self._kept(np.array([state]))[0])
                    found = self._single[512 * state + symbol] = self._compile(512 * state + symbol)
                total += (found & 1023) - 512
                state = found >> 10
        return total

    def _kept(self, states: np.ndarray) -> np.ndarray:
        """Forget all states but the given ones, and number those anew."""
        numbers, places = np.unique(states, return_inverse=True)
        kept = [self._states[number] for number in numbers]
        self._clear()
        return np.array([self._number(state) for state in kept], np.int64)[places]


class TokenCounter:
    """Counts tokens as the tokenizer in a file does, without special tokens around the text.

    Special tokens that stand in a text count as one token each, as the
    tokenizer takes them.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        model, splits = content["model"], content["pre_tokenizer"].get("pretokenizers", [{}])
        if (splits[0].get("pattern") != {"Regex": WORD_PATTERN} or [s.get("type") for s in splits] != ["Split", "ByteLevel"]
                or model["type"] != "BPE" or model.get("end_of_word_suffix") != END_OF_WORD):
            raise ValueError("only byte-level merges of words with an end mark, split by WORD_PATTERN, can be compiled")
        self._library = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(token["content"]) for token in content["added_tokens"]]
        self._special = re.compile("|".join(special) or "(?!)")
        # Tokens are written with one printable character per byte: printable bytes stand for themselves,
        # the others follow in order from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        alphabet = {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}

        def symbols(token: str) -> str:
            ends = token.endswith(END_OF_WORD)
            token = "".join(map(alphabet.__getitem__, token.removesuffix(END_OF_WORD)))
            return token[:-1] + chr(256 + ord(token[-1])) if ends else token

        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self._words = WordTransducer([(symbols(a), symbols(b)) for a, b in pairs])
        self._kinds = np.zeros(0x110000, np.uint8)
        self._learn_kinds(range(128))
        for letters, kind in (("stmd", LETTER_STMD), ("rv", LETTER_RV), ("e", LETTER_E), ("l", LETTER_L), ("'", QUOTE)):
            self._kinds[[ord(letter) for letter in letters]] = kind

    def _learn_kinds(self, characters: range | np.ndarray) -> None:
        """Take the kind of characters from how the tokenizer splits around them."""
        split = self._library.pre_tokenizer.pre_tokenize_str
        for code in characters:
            pieces = [span for _, span in split(f"a{chr(code)}a")]
            if len(pieces) == 1:
                self._kinds[code] = LETTER
            elif len(pieces) == 2:
                self._kinds[code] = WHITE
            else:
                self._kinds[code] = SYMBOL if len(split(f"!{chr(code)}!")) == 1 else NUMBER

    def _normal(self, text: str) -> str:
        # Latin letters have no combining marks, so putting them in lower case is all that the tokenizer does.
        if text.isascii() or not re.search("[^\\x00-\\u02ff]", text):
            return text.lower()
        return self._library.normalizer.normalize_str(text)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        special = np.zeros(len(texts), np.int64)
        normal = []
        for i, text in enumerate(texts):
            if "<|" in text:
                text, special[i] = self._special.subn(" ", text)
            normal.append(self._normal(text))
        joined = "\n".join([*normal, ""])
        data = np.frombuffer(joined.encode("utf-8"), np.uint8)
        kinds = self._kinds[:256][data]
        if not joined.isascii():
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            codes = codes[codes > 127]
            unknown = np.unique(codes[self._kinds[codes] == 0])
            self._learn_kinds(unknown)
            kinds[data >= 128] = MORE
            kinds[data >= 192] = self._kinds[codes]
        starts = word_starts(kinds)
        breaks = kinds == WHITE
        breaks[starts] = True
        breaks = np.flatnonzero(breaks)
        ends = breaks[np.flatnonzero(kinds[breaks] != WHITE) + 1]
        counts = np.concatenate([[0], np.cumsum(self._words.counts(data, starts, ends))])
        lasts = np.cumsum([len(text.encode("utf-8")) + 1 for text in normal])
        return special + np.diff(counts[np.searchsorted(starts, lasts)], prepend=0)


_counters: dict[str, TokenCounter] = {}


def counter(tokenizer_file: str) -> TokenCounter:
    """One counter per worker and tokenizer file."""
    if tokenizer_file not in _counters:
        _counters[tokenizer_file] = TokenCounter(tokenizer_file)
    return _counters[tokenizer_file]


def parts(text: str, characters: int = SLICE_BYTES) -> Iterator[str]:
    """Cut a very long text before white space, where no token spans the cut."""
    start = 0
    while len(text) - start > characters:
        space = re.compile("[ \n]").search(text, start + characters)
        if space is None:
            break
        yield text[start:space.start()]
        start = space.start()
    yield text[start:]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``n_bytes`` is the length of the text in UTF-8, and ``over_limit`` tells
    whether it has more than ``limit`` tokens.  A null text counts as empty and
    has no tokens.  Every row gives a row, also with null or repeated ids;
    columns other than ``doc_id`` and ``text`` are ignored.
    ``tokenizer_file`` must exist on every executor.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer_file)
        for batch in batch_slices(batches, "text", SLICE_BYTES):
            pieces = [(i, part) for i, text in enumerate(batch.column("text").to_pylist()) for part in parts(text)]
            found = np.zeros(batch.num_rows, np.int64)
            if len(pieces) == batch.num_rows:
                found += tokens.count([part for _, part in pieces])
            else:
                for i, part in pieces:
                    found[i] += tokens.count([part])[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(found)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
            .mapInArrow(count, f"doc_id {doc_id}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
