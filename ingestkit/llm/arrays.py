"""Texts of an Arrow batch as flat byte arrays, and their words as numpy arrays.

Operators that need positions work on the UTF-8 bytes of many texts at once.
``blocks`` cuts a batch into pieces of bounded size, so a worker's memory does
not depend on the batch size; a single longer text is one block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 8192

#: Bytes that belong to a word, for the two ways to cut texts into words.
#: Every byte of a non-ASCII character is part of a word in both.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Texts(NamedTuple):
    """The bytes of several texts, one after another; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of several texts; those of text i are first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts(column: pa.Array) -> Texts:
    """The column's texts as bytes; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held and held.size else np.empty(0, np.uint8)
    return Texts(data, bounds - bounds[0])


def valid(part: Texts) -> Texts:
    """The same texts with every malformed UTF-8 sequence replaced by U+FFFD."""
    try:
        part.data.tobytes().decode()
        return part
    except UnicodeDecodeError:
        own = [part.data[a:b].tobytes().decode(errors="replace").encode() for a, b in zip(part.bounds, part.bounds[1:])]
        return Texts(np.frombuffer(b"".join(own), np.uint8), np.cumsum([0, *map(len, own)]))


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """For each piece data[cuts[i]:cuts[i + 1]] its place in the list of distinct pieces, and that list."""
    column = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``column``, or of one row, and of BLOCK_ROWS rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = texts(batch.column(column)).bounds
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            end = min(end, start + BLOCK_ROWS, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def words(part: Texts, inside: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``inside`` holds; no run crosses from one text to the next."""
    kept = inside[part.data]
    before = np.empty_like(kept)
    before[1:] = kept[:-1]
    after = np.empty_like(kept)
    after[:-1] = kept[1:]
    if len(kept):
        before[part.bounds[:-1][part.bounds[:-1] < len(kept)]] = False
        after[part.bounds[1:][part.bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(kept & ~before)
    return Words(starts, np.flatnonzero(kept & ~after) + 1, np.searchsorted(starts, part.bounds))


def distinct_words(part: Texts, found: Words, inside: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """For each word its place in the list of distinct words, and that list."""
    cuts = np.zeros(len(found.starts) + 1, np.int64)
    np.cumsum(found.ends - found.starts, out=cuts[1:])
    return distinct_pieces(part.data[inside[part.data]], cuts)


def word_hashes(part: Texts, found: Words, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    codes, distinct = distinct_words(part, found, inside)
    if not len(codes):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(distinct, object), categorize=False)[codes]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(values: np.ndarray, length: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive values, modulo 2**64.

    Runs of 1, 2, 4, ... values are joined by doubling, so the work is
    proportional to the logarithm of the length. Empty when there are fewer values.
    """
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, run, done, total = base, values.astype(np.uint64, copy=False), 0, None
    size = 1
    while size <= length:
        if length & size:
            part = run[done:done + n]
            total = part.copy() if total is None else total * np.uint64(power) + part
            done += size
        if size * 2 <= length:
            run = run[:-size] * np.uint64(power) + run[size:]
            power = power * power % 2**64
        else:
            break
        size *= 2
    return mixed(total)


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
