"""Removal of long byte strings that stand in more than one place of a corpus.

A string of ``length`` bytes is found through its anchor, the smallest hash of a
shorter string inside it. Neighbouring strings mostly share their anchor and
form a region. Regions that are equal as a whole are settled by counting. Where
one anchor has different regions, their bytes meet in one task, whose enhanced
suffix array gives every maximal repeat with all of its places.

An anchor with very many different regions isn't gathered: its strings are
hashed one by one and counted in Spark instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm import arrays
from ingestkit.llm.passages import cut_spans, smallest_ahead
from ingestkit.llm.suffixes import maximal_repeats
from ingestkit.session import scratch_path

ANCHOR_BYTES = 64
#: Random 64-bit values for the bytes, and an odd base with its inverse modulo 2**64.
BYTE_VALUES = arrays.mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 2**64)
#: Bytes of regions whose suffixes are sorted together, unless one anchor has more; few enough for a processor's cache.
SORTED_BYTES = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def _holds_anchor_twice(hashes: np.ndarray, anchor: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each range of hashes holds its smallest value, the anchor, more than once.

    Most anchors are small, so most ranges are searched among small hashes only.
    """
    limit = np.uint64(2**64 // 32)
    out = np.zeros(len(starts), bool)
    small = np.flatnonzero(hashes < limit)
    for ranges, held in ((np.flatnonzero(anchor < limit), small), (np.flatnonzero(anchor >= limit), None)):
        a, b = starts[ranges], ends[ranges]
        if held is not None:
            a, b = np.searchsorted(held, a), np.searchsorted(held, b)
        at = arrays.flat_ranges(a, b - a)
        owner = np.repeat(np.arange(len(ranges)), b - a)
        equal = hashes[at if held is None else held[at]] == anchor[ranges][owner]
        out[ranges] = np.bincount(owner[equal], minlength=len(ranges)) > 1
    return out


def _regions(docs: DataFrame, length: int) -> DataFrame:
    """Rows (anchor, region, key, start, end, twice): strings that start at start..end, and a hash of all their bytes.

    Only where ``twice`` is true can strings of one region be equal to each other.
    """
    schema = T.StructType([*(T.StructField(x, T.LongType()) for x in ("anchor", "region", "key", "start", "end")),
                           T.StructField("twice", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.blocks(batches, "text"):
            part = arrays.texts(batch.column("text"))
            if len(part.data) < length:
                continue
            values = BYTE_VALUES[part.data]
            short, width = arrays.rolling_hashes(values, ANCHOR_BYTES), length - ANCHOR_BYTES + 1
            anchor = smallest_ahead(short, width)
            starts = np.append(True, anchor[1:] != anchor[:-1])
            sizes = np.diff(part.bounds)
            starts[part.bounds[:-1][part.bounds[:-1] < len(anchor)]] = True
            starts = np.flatnonzero(starts)
            doc = np.searchsorted(part.bounds, starts, "right") - 1
            # A region ends with the last string of its text.
            ends = np.minimum(np.append(starts[1:], len(anchor)), part.bounds[doc + 1] - length + 1)
            kept = ends > starts
            starts, ends, doc = starts[kept], ends[kept], doc[kept]
            sums = np.append(np.uint64(0), np.cumsum(values * _powers(BASE, len(values) - 1), dtype=np.uint64))
            region = arrays.mixed((sums[ends + length - 1] - sums[starts]) * _powers(INVERSE, len(values))[starts]
                                  + (ends - starts).astype(np.uint64))
            key = batch.column("key").to_numpy(zero_copy_only=False)[doc]
            first, twice = part.bounds[doc], _holds_anchor_twice(short, anchor[starts], starts, ends + width - 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                anchor[starts].view(np.int64), region.view(np.int64), key, starts - first, ends - first, twice)], names=schema.names)

    return docs.mapInArrow(run, schema)


def _with_bytes(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Adds their bytes to regions (key, anchor, start, end, known, hot)."""
    fields = ["anchor", "start", "end", "known", "hot"]
    held = places.groupBy("key").agg(F.collect_list(F.struct(*fields)).alias("places"))
    schema = T.StructType([T.StructField("key", T.LongType()), *(places.schema[x] for x in fields), T.StructField("bytes", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.blocks(batches, "text"):
            part = arrays.texts(batch.column("text"))
            lists = batch.column("places")
            own = lists.flatten()
            counts = lists.value_lengths().to_numpy(zero_copy_only=False)
            columns = [own.field(i) for i in range(len(fields))]
            base = np.repeat(part.bounds[:-1], counts)
            whole = part.data.tobytes()
            cut = [whole[a:b] for a, b in zip((base + columns[1].to_numpy()).tolist(), (base + columns[2].to_numpy() + length - 1).tolist())]
            key = np.repeat(batch.column("key").to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([pa.array(key), *columns, pa.array(cut, pa.binary())], names=schema.names)

    return docs.join(held, "key").select("key", "text", "places").mapInArrow(run, schema)


SPANS = T.StructType([T.StructField(x, T.LongType()) for x in ("key", "start", "end")])


def _by_suffixes(regions: DataFrame, length: int) -> DataFrame:
    """Spans of the repeats among regions of equal anchors, for regions that aren't known to be repeated."""

    def repeats(rows: list[tuple]) -> pa.RecordBatch:
        parts = [row[4] for row in rows]
        begins = np.cumsum([0, *(len(x) + 1 for x in parts)])
        change = np.zeros(begins[-1] + 1, np.int64)
        for size, places in maximal_repeats(parts, length):
            np.add.at(change, places, 1)
            np.add.at(change, places + size, -1)
        covered = np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8)
        starts, ends = np.flatnonzero(np.diff(covered)).reshape(-1, 2).T
        at = np.searchsorted(begins, starts, "right") - 1
        wanted = ~np.array([row[3] for row in rows])[at]
        at, starts, ends = at[wanted], starts[wanted], ends[wanted]
        offset = np.array([row[2] for row in rows], np.int64)[at] - begins[at]
        return pa.RecordBatch.from_arrays([pa.array(np.array([row[1] for row in rows], np.int64)[at]),
                                           pa.array(starts + offset), pa.array(ends + offset)], names=SPANS.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(x).to_pylist() for x in ("anchor", "key", "start", "known", "bytes"))):
                if size > SORTED_BYTES and row[0] != rows[-1][0]:
                    yield repeats(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield repeats(rows)

    return regions.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, SPANS)


def _by_counting(regions: DataFrame, length: int) -> DataFrame:
    """The same spans, by a hash of every string, counted over all regions."""
    schema = T.StructType([T.StructField(x, T.LongType()) for x in ("string", "key", "start")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, text in zip(*(batch.column(x).to_pylist() for x in ("key", "start", "bytes"))):
                found = arrays.rolling_hashes(BYTE_VALUES[np.frombuffer(text, np.uint8)], length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), key)),
                                                  pa.array(start + np.arange(len(found)))], names=schema.names)

    strings = regions.mapInArrow(run, schema)
    place = F.struct("key", "start")
    often = strings.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("string")
    return strings.join(often, "string").select("key", "start", (F.col("start") + length).alias("end"))


def copied_spans(docs: DataFrame, length: int, most_regions: int) -> DataFrame:
    """Byte spans (key, start, end) of strings that also start elsewhere, for documents (key, text)."""
    spark = docs.sparkSession

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = scratch_path(spark, f"copied-bytes-{name}")
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    regions = stored("regions", _regions(docs, length))
    place = F.struct("key", "start", "end")
    distinct = stored("distinct", regions.groupBy("anchor", "region").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("twice").alias("twice"))
                      .select("anchor", "region", "first.*", "twice", (F.col("first") != F.col("last")).alias("known")))
    equal = regions.join(distinct.where("known").select("anchor", "region"), ["anchor", "region"])
    several = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.min("known").alias("all"), F.max("twice").alias("any"))
    several = several.where("(n > 1 OR any) AND NOT all")
    unsure = distinct.join(several, "anchor").select("key", "anchor", "start", "end", "known", (F.col("n") > most_regions).alias("hot"))
    unsure = stored("unsure", _with_bytes(docs, unsure, length))
    return (equal.select("key", "start", (F.col("end") + length - 1).alias("end"))
            .union(_by_suffixes(unsure.where("NOT hot"), length))
            .union(_by_counting(unsure.where("hot"), length)))


def without_copied_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400,
                         most_regions: int = 2000) -> DataFrame:
    """The documents without bytes that a string of ``length`` bytes covers which also starts elsewhere.

    Elsewhere is any other place, in the same document too; places may overlap,
    and strings are judged on the input. ``text`` becomes binary, as a cut may
    split a character; the column ``cut`` is described in ``cut_spans``. Keys are
    whole numbers; rows that share a key are one document, and a row without a
    key keeps its text and is compared with none. ``most_regions`` only chooses
    how an anchor's regions are compared, not the result.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"a string needs at least {2 * ANCHOR_BYTES} bytes")
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return cut_spans(docs, copied_spans(rows, length, most_regions), key, text, None)
