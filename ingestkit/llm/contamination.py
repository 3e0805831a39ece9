"""Passages of benchmark items in training documents, found with an FM-index per shard of documents.

Each task indexes its own documents: it sorts the suffixes of their word
sequence, keeps the Burrows-Wheeler transform in a wavelet matrix, and finds all
benchmark windows together by backward search. Sampled suffix positions give
the places, which are merged into spans.

Only words that could be part of a window enter the index: a place of a window
is a run of words in which each two neighbours are also neighbours in an item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm import arrays
from ingestkit.llm.suffixes import suffix_order

#: Most bytes of benchmark text that are sent to every executor at once.
MOST_BENCHMARK_BYTES = 64 << 20
SAMPLED = 8
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class ShardIndex:
    """FM-index of a sequence of numbers from 1 up; 0 is added as its end."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        order = suffix_order(symbols)
        transformed = symbols[order - 1]
        self.levels = max(1, int(symbols.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << self.levels))])
        self.ones, row = [], transformed
        for level in reversed(range(self.levels)):
            bit = (row >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            row = np.concatenate([row[~bit], row[bit]])
        self.sampled = np.where(order % SAMPLED == 0, order, -1)
        self.size = len(symbols)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a place of the transformed sequence."""
        start, end = np.zeros_like(at), at
        for level, ones in zip(reversed(range(self.levels)), self.ones):
            set_, zeros = (symbol >> level & 1).astype(bool), self.size - ones[-1]
            start = np.where(set_, zeros + ones[start], start - ones[start])
            end = np.where(set_, zeros + ones[end], end - ones[end])
        return end - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each place of the transformed sequence."""
        out = np.zeros_like(at)
        for ones in self.ones:
            bit = ones[at + 1] - ones[at]
            out = out * 2 + bit
            at = np.where(bit, self.size - ones[-1] + ones[at], at - ones[at])
        return out

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of all phrases: the phrase's row and where it starts. Phrases stand at the right end of their row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        alive = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            alive = alive[high[alive] > low[alive]]
            now = alive[lengths[alive] >= back]
            if not len(now):
                break
            symbol = phrases[now, -back]
            known = symbol < 1 << self.levels
            high[now[~known]] = 0
            now, symbol = now[known], symbol[known]
            low[now] = self.before[symbol] + self.rank(symbol, low[now])
            high[now] = self.before[symbol] + self.rank(symbol, high[now])
        counts = np.maximum(high - low, 0)
        row, found = arrays.flat_ranges(low, counts), np.zeros(counts.sum(), np.int64)
        left, steps = np.arange(len(row)), 0
        while len(left):
            held = self.sampled[row]
            done = held >= 0
            found[left[done]] = held[done] + steps
            left, row = left[~done], row[~done]
            symbol = self.symbol(row)
            row = self.before[symbol] + self.rank(symbol, row)
            steps += 1
        return np.repeat(np.arange(len(phrases)), counts), found


class Windows:
    """The distinct windows of benchmark items, as rows of word numbers from 2 up."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.numbers: dict[bytes, int] = {}
        holders: dict[tuple, set[str]] = defaultdict(set)
        pairs = set()
        part = arrays.texts(pa.array([text for _, text in items], pa.string()))
        whole = arrays.LOWER[part.data]
        found = arrays.words(arrays.Texts(whole, part.bounds), arrays.LETTERS_AND_DIGITS)
        for i, (name, _) in enumerate(items):
            own = [self.numbers.setdefault(whole[a:b].tobytes(), len(self.numbers) + 2) for a, b in zip(
                found.starts[found.first[i]:found.first[i + 1]], found.ends[found.first[i]:found.first[i + 1]])]
            pairs.update(zip(own, own[1:]))
            for start in range(max(1, len(own) - length + 1) if own else 0):
                holders[tuple(own[start:start + length])].add(name)
        self.lengths = np.array([len(x) for x in holders], np.int64)
        self.rows = np.zeros((len(holders), length), np.int64)
        for row, window in zip(self.rows, holders):
            row[length - len(window):] = window
        self.items = [sorted(x) for x in holders.values()]
        self.base = len(self.numbers) + 2
        self.pairs = np.array(sorted(a * self.base + b for a, b in pairs), np.int64)


def _places(part: arrays.Texts, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's first word, and the window and first word of every place of a window in the texts."""
    part = arrays.Texts(arrays.LOWER[part.data], part.bounds)
    words = arrays.words(part, arrays.LETTERS_AND_DIGITS)
    none = np.empty(0, np.int64)
    if not len(words.starts) or not len(windows.rows):
        return words.first, none, none
    codes, distinct = arrays.distinct_words(part, words, arrays.LETTERS_AND_DIGITS)
    numbers = np.array([windows.numbers.get(x, 0) for x in distinct], np.int64)[codes]
    linked = np.zeros(len(numbers), bool)  # to the next word
    both = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    pair = numbers[both] * windows.base + numbers[both + 1]
    if len(windows.pairs):
        linked[both] = windows.pairs[np.minimum(np.searchsorted(windows.pairs, pair), len(windows.pairs) - 1)] == pair
    inner = words.first[1:-1]
    linked[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(~linked) + 1
    starts = np.concatenate([[0], ends[:-1]])
    kept = (ends - starts >= windows.lengths.min()) & (numbers[starts] > 0)
    starts, sizes = starts[kept], (ends - starts)[kept]
    if not len(starts):
        return words.first, none, none
    # Runs one after another, with a 1 after each: no window crosses from one to the next.
    at = arrays.flat_ranges(starts, sizes + 1)
    symbols = numbers[np.minimum(at, len(numbers) - 1)]
    symbols[np.cumsum(sizes + 1) - 1] = 1
    window, place = ShardIndex(symbols).find(windows.rows, windows.lengths)
    return words.first, window, at[place]


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when a twentieth of its words or more stand in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def _parts(items: DataFrame) -> list[DataFrame]:
    """The distinct items (id, text) in parts of at most MOST_BENCHMARK_BYTES; a larger item is a part of its own."""
    items, n = items.distinct(), 1
    while True:
        part = F.pmod(F.xxhash64("id", "text"), F.lit(n))
        sizes = items.groupBy(part.alias("part")).agg(
            F.sum(F.octet_length("text") + 16).alias("size"), F.count("*").alias("items")).collect()
        if all(x["size"] <= MOST_BENCHMARK_BYTES or x["items"] == 1 for x in sizes):
            return [items.where(part == x["part"]) for x in sizes] or [items]
        n *= 2


def _merged(found: list[DataFrame], row: str) -> DataFrame:
    """One result from those of several parts of a benchmark; equal values of ``row`` have equal results."""
    hits = F.collect_set(F.when(F.col("n_hit") > 0, F.struct("spans", "items")))
    rows = reduce(DataFrame.union, found).groupBy(row).agg(
        F.first("n_words").alias("n_words"), (F.count("*") / len(found)).cast("int").alias("times"), hits.alias("hits"))
    rows = rows.select(row, "n_words", F.lit(0).cast("long").alias("n_hit"), F.array_sort(F.flatten("hits.spans")).alias("spans"),
                       F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"), "times")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for own in batch.column("spans").to_pylist():
                spans.append([])
                for x in own:
                    if spans[-1] and x["start"] <= spans[-1][-1]["end"]:
                        spans[-1][-1]["end"] = max(spans[-1][-1]["end"], x["end"])
                    else:
                        spans[-1].append(x)
            counts = pa.array([sum(x["end"] - x["start"] for x in own) for own in spans], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(row), batch.column("n_words"), counts, pa.array(spans, SPANS),
                                              batch.column("items"), batch.column("times")], names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema).withColumn("times", F.explode(F.array_repeat(F.lit(0), F.col("times")))).drop("times")


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", length: int = 13) -> DataFrame:
    """Words of each document that stand in a benchmark window, and the items they come from.

    A window is ``length`` consecutive words of an item, or the whole item if it
    has fewer. Returns one row per input row: the key, ``n_words``, ``n_hit``
    (words in a window's place), ``spans`` (merged places, as first word and end)
    and ``items`` (sorted ids, as text). A null text has no words; an item
    without words is never found; an item without an id counts as ''.

    The benchmark is sent to every executor. One of more than MOST_BENCHMARK_BYTES
    is searched for in parts, each with a pass over the documents.
    """
    items = benchmark.selectExpr(f"coalesce(cast(`{item_key}` as string), '') AS id", f"coalesce(`{item_text}`, '') AS text")
    parts = _parts(items)
    if len(parts) == 1:
        return _find(docs, parts[0], key, text, length)
    rows = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("row"), F.col(text).alias("text"))
    found = _merged([_find(rows, part, "row", "text", length) for part in parts], "row")
    return found.select(F.col("row.key").alias(key), "n_words", "n_hit", "spans", "items")


def _find(docs: DataFrame, items: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """The result of ``find_passages`` for distinct items (id, text) that are sent to every executor."""
    held = docs.sparkSession.sparkContext.broadcast([tuple(x) for x in items.collect()])
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(held.value, length)
        for batch in arrays.blocks(batches, text, 4 * arrays.BLOCK_BYTES):
            first, window, place = _places(arrays.texts(batch.column(text)), windows)
            change = np.zeros(first[-1] + 1, np.int64)
            np.add.at(change, place, 1)
            np.add.at(change, place + windows.lengths[window], -1)
            hit = np.cumsum(change)[:-1] > 0
            counts = np.diff(np.concatenate([[0], np.cumsum(hit)])[first])
            spans, items = [[] for _ in counts], [set() for _ in counts]
            for doc, w in set(zip((np.searchsorted(first, place, "right") - 1).tolist(), window.tolist())):
                items[doc].update(windows.items[w])
            for doc in np.flatnonzero(counts):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first[doc]:first[doc + 1]], [0]]).astype(np.int8)))
                spans[doc] = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(np.diff(first), pa.int64()), pa.array(counts, pa.int64()),
                pa.array(spans, SPANS), pa.array([sorted(x) for x in items], pa.list_(pa.string()))], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
