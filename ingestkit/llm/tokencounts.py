"""Token counts of whole texts by deterministic transducers.

A byte-level vocabulary splits a text into words by a fixed pattern and encodes
each word on its own. Both steps are transducers. The first reads character
classes and marks where words begin; the second (``bpe``) gives the tokens of
one word, and its count becomes the output of the transition that ends the word.

The first runs over many characters at once: a text is cut into chunks, each
chunk is turned into a map from the state before it to the state after it, and a
parallel prefix scan composes the maps, which gives each chunk its entry state.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ingestkit.llm import arrays
from ingestkit.llm.bpe import PieceTransducer

CHUNK = 32
#: Counts of words that a worker remembers before it starts afresh.
REMEMBERED = 500_000

#: Character classes: letter, number, other; a space, or another blank, before a character that
#: isn't blank; any other blank; an apostrophe that one or two letters of a contraction follow.
LETTER, NUMBER, OTHER, SPACE, BLANK, BLANKS, SHORT, LONG = range(8)
#: States: nothing open, in letters, in numbers, in others, after a joining space, in blanks,
#: one or two letters before the end of a contraction.
NONE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)
FIRST = 8  # added to the class of a text's first character
PAD = 16  # changes nothing


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word begins, by class * 8 + state."""
    step = {}
    for state in range(8):
        step[LETTER, state] = {ONE_LEFT: (NONE, 0), TWO_LEFT: (ONE_LEFT, 0)}.get(
            state, (IN_LETTERS, state not in (IN_LETTERS, JOINING)))
        step[NUMBER, state] = IN_NUMBERS, state not in (IN_NUMBERS, JOINING)
        step[OTHER, state] = IN_OTHERS, state not in (IN_OTHERS, JOINING)
        step[SPACE, state] = JOINING, 1
        step[BLANK, state] = NONE, 1
        step[BLANKS, state] = IN_BLANKS, state != IN_BLANKS
        step[SHORT, state] = step[OTHER, state] if state in (IN_OTHERS, JOINING) else (ONE_LEFT, 1)
        step[LONG, state] = step[OTHER, state] if state in (IN_OTHERS, JOINING) else (TWO_LEFT, 1)
        step[PAD, state] = state, 0
    for kind in range(8):
        for state in range(8):
            step[kind + FIRST, state] = step[kind, NONE]
    table = [step[kind, state] for kind in range(17) for state in range(8)]
    return np.array([x[0] for x in table], np.uint8), np.array([x[1] for x in table], bool)


NEXT, BEGINS = _machine()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANKS for every code point."""
    major = {"L": LETTER, "N": NUMBER}
    table = np.array([major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    # Characters with the Unicode property White_Space.
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANKS
    return table


def classes(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The machine's input for code points of texts that begin at ``first``."""
    kind = character_classes()[points]
    blank = kind == BLANKS
    starts = np.zeros(len(points) + 3, bool)
    starts[first] = True
    starts[len(points):] = True
    last = blank.copy()  # a blank before a character of the same text that isn't blank
    last[:-1] &= ~blank[1:]
    last &= ~starts[1:len(points) + 1]
    kind[last] = np.where(points[last] == 0x20, SPACE, BLANK)
    at = np.flatnonzero(points == ord("'"))
    if len(at):
        ahead = np.append(points, [0, 0])
        one, two = np.where(starts[at + 1], 0, ahead[at + 1]), np.where(starts[at + 1] | starts[at + 2], 0, ahead[at + 2])
        kind[at[np.isin(one, [ord(x) for x in "stmd"])]] = SHORT
        kind[at[np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])]] = LONG
    kind[first[first < len(points)]] += FIRST
    return kind


def word_starts(kind: np.ndarray) -> np.ndarray:
    """Whether a word begins at each character."""
    n = -(-len(kind) // CHUNK)
    steps = np.full(n * CHUNK, PAD, np.uint8)
    steps[:len(kind)] = kind
    steps = np.ascontiguousarray(steps.reshape(n, CHUNK).T).astype(np.uint8) * 8
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], n, 1)  # by state before, then chunk
    for row in steps:
        maps = NEXT[maps + row]
    shift = 1
    while shift < n:  # prefix scan: each chunk's map after those of all chunks before it
        maps[:, shift:] = np.take_along_axis(maps[:, shift:], maps[:, :-shift].astype(np.intp), 0)
        shift *= 2
    state = np.concatenate([[NONE], maps[NONE, :-1]]).astype(np.uint8)
    out = np.empty((CHUNK, n), bool)
    for i, row in enumerate(steps):
        out[i] = BEGINS[state + row]
        state = NEXT[state + row]
    return out.T.reshape(-1)[:len(kind)]


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones as they are, others from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens of a byte-level vocabulary in the ``tokenizers`` file format."""

    def __init__(self, content: bytes):
        held = json.loads(content)
        before, model = held["pre_tokenizer"], held["model"]
        if (held["normalizer"], before["type"], before["add_prefix_space"], before["use_regex"], model["type"]) != (None, "ByteLevel", False, True, "BPE"):
            raise ValueError("only byte-level vocabularies without a normaliser are supported")
        letters = byte_letters()
        as_bytes = lambda piece: bytes(letters[c] for c in piece)
        merges = [tuple(map(as_bytes, x.split(" ") if isinstance(x, str) else x)) for x in model["merges"]]
        order = {pair: i for i, pair in enumerate(merges)}
        self.special = [x["content"].encode() for x in held["added_tokens"]]
        self.paths = PieceTransducer({a + b: i for i, (a, b) in enumerate(merges)}, lambda a, b: order.get((a, b))).paths
        self.known: dict[bytes, int] = {}

    def counts(self, part: arrays.Texts) -> np.ndarray:
        """The number of tokens of each text. A special string inside a text is one token and splits the text."""
        part = arrays.valid(part)
        if not len(part.data):
            return np.zeros(len(part.bounds) - 1, np.int64)
        whole, special = part.data.tobytes(), []
        for word in self.special:
            at = whole.find(word)
            while at >= 0:
                if np.searchsorted(part.bounds, at, "right") == np.searchsorted(part.bounds, at + len(word) - 1, "right"):
                    special.append((at, at + len(word)))
                at = whole.find(word, at + len(word))
        lead = np.flatnonzero((part.data & 0xC0) != 0x80)
        points = np.frombuffer(whole.decode().encode("utf-32-le"), np.uint32)
        firsts = np.unique(np.concatenate([part.bounds, np.array(special, np.int64).reshape(-1)]))
        firsts = np.searchsorted(lead, firsts[firsts < len(whole)])
        cuts = np.append(lead[word_starts(classes(points, firsts))], len(whole))
        codes, distinct = arrays.distinct_pieces(part.data, cuts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [x for x in distinct if x not in self.known]
        for at, path in self.paths(new):
            self.known[new[at]] = len(path)
        total = np.array([self.known[x] for x in distinct], np.int64)[codes]
        for start, end in special:
            a, b = np.searchsorted(cuts, [start, end])
            total[a:b] = 0
            total[a] = 1
        return np.diff(np.concatenate([[0], np.cumsum(total)])[np.searchsorted(cuts, part.bounds)])


@lru_cache(maxsize=2)
def compiled(content: bytes) -> TokenCounter:
    """The counter of a vocabulary file, compiled once per worker process."""
    return TokenCounter(content)


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every whole text: the key, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row.

    ``vocabulary`` is a file on the driver; its content is broadcast (its size
    is fixed). A null or empty text has no tokens.
    """
    with open(vocabulary, "rb") as file:
        held = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = compiled(held.value)
        for batch in arrays.blocks(batches, text):
            part = arrays.texts(batch.column(text))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(np.diff(part.bounds)),
                                              pa.array(counter.counts(part))], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
