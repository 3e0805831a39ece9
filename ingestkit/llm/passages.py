"""Removal of word passages that repeat across documents.

A passage repeats when a window of consecutive words also starts earlier in the
corpus. Every window gets a Rabin-Karp hash. Windows meet by their anchor, the
smallest hash among the shorter runs inside them: equal windows have equal
anchors, and neighbouring windows mostly share one, so that one row carries
several windows. The first place of each window stays; the places of all others
merge into maximal intervals, which are cut out.

A task settles windows that repeat within its own block of documents by itself
and sends on only their first place, so even a passage that a third of all
documents share reaches the others once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm import arrays
from ingestkit.llm.columns import plainly_named

#: Words in the runs whose smallest hash is the anchor of a window.
ANCHOR_WORDS = 8
#: Bytes of a window's hash that travel with its anchor, whose 8 bytes match as well.
HASH_BYTES = 5


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` consecutive values, from each place where as many follow."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _first_places(group: np.ndarray, key: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each entry, whether an entry of the same group is at an earlier place (key, then at)."""
    if not len(group):
        return np.empty(0, bool)
    order = np.lexsort((at, key, group))
    group, key, at = group[order], key[order], at[order]
    new = np.append(True, group[1:] != group[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    out = np.empty(len(order), bool)
    out[order] = (key != key[first]) | (at != at[first])
    return out


def _runs(*breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of maximal runs of places without a break between them."""
    n = len(breaks[0]) + 1
    starts = np.concatenate([[0], np.flatnonzero(np.logical_or.reduce(breaks)) + 1])
    return starts, np.append(starts[1:], n)


def _rows(anchor, key, start, end, hashes, schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(key), pa.array(start, pa.int64()),
                                       pa.array(end, pa.int64()), hashes], names=schema.names)


def _windows(docs: DataFrame, length: int) -> DataFrame:
    """Rows (anchor, key, start, end, hashes): windows start..end of a document, whose hashes are to be compared.

    Where ``hashes`` is null, all these windows also start earlier in the same block.
    """
    schema = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("key", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType()), T.StructField("hashes", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.blocks(batches, "text"):
            part = arrays.texts(batch.column("text"))
            words = arrays.words(part, arrays.NOT_SPACE)
            counts = np.diff(words.first)
            hashes = arrays.word_hashes(part, words, arrays.NOT_SPACE)
            window = arrays.rolling_hashes(hashes, length)
            if not len(window):
                continue
            anchor = smallest_ahead(arrays.rolling_hashes(hashes, ANCHOR_WORDS), length - ANCHOR_WORDS + 1)
            doc = np.repeat(np.arange(len(counts)), counts)[:len(window)]
            at = np.arange(len(window)) - words.first[doc]
            inside = at + length <= counts[doc]
            window, anchor, doc, at = window[inside], anchor[inside], doc[inside], at[inside]
            if not len(window):
                continue
            key = batch.column("key").to_numpy(zero_copy_only=False)[doc]
            settled = np.zeros(len(window), bool)
            order = np.argsort(window)
            equal = window[order[1:]] == window[order[:-1]]
            often = np.flatnonzero(np.append(equal, False) | np.append(False, equal))
            often = order[often]
            settled[often] = _first_places(window[often], key[often], at[often])
            starts, ends = _runs(doc[1:] != doc[:-1], settled[1:] != settled[:-1], ~settled[1:] & (anchor[1:] != anchor[:-1]))
            done = settled[starts]
            a, b = starts[done], ends[done]
            # Settled runs only pass through, so they may go anywhere.
            yield _rows(arrays.mixed(key[a].astype(np.uint64) + at[a].astype(np.uint64)), key[a], at[a], at[b - 1] + 1,
                        pa.nulls(len(a), pa.binary()), schema)
            a, b = starts[~done], ends[~done]
            sent = np.ascontiguousarray(window[~settled].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            offsets = np.concatenate([[0], np.cumsum(b - a)]) * HASH_BYTES
            yield _rows(anchor[a], key[a], at[a], at[b - 1] + 1, pa.BinaryArray.from_buffers(
                pa.binary(), len(a), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(sent)]), schema)

    return docs.mapInArrow(run, schema)


def _repeated(windows: DataFrame, length: int) -> DataFrame:
    """Word intervals (key, start, end) of windows that also start earlier."""
    schema = T.StructType([T.StructField(x, T.LongType()) for x in ("key", "start", "end")])

    def intervals(key, start, end) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (key, start, end + length - 1)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by anchor. The first places of the last anchor's windows go on to the next batch.
        held = [np.empty(0, np.int64) for _ in range(4)]
        for batch in batches:
            anchor, key, start, end = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            done = batch.column(4).is_null().to_numpy(zero_copy_only=False)
            if done.any():
                yield intervals(key[done], start[done], end[done])
            if done.all():
                continue
            sent = np.frombuffer(b"".join(x for x in batch.column(4).to_pylist() if x is not None), np.uint8)
            anchor, key, start, end = (x[~done] for x in (anchor, key, start, end))
            sizes = end - start
            wide = np.zeros((len(sent) // HASH_BYTES, 8), np.uint8)
            wide[:, :HASH_BYTES] = sent.reshape(-1, HASH_BYTES)
            value = wide.view(np.int64).reshape(-1)
            alone = np.append(True, anchor[1:] != anchor[:-1]) & np.append(anchor[1:] != anchor[:-1], True)
            alone[[0, -1]] = False
            shared = np.repeat(~alone, sizes)
            new = [np.repeat(anchor, sizes)[shared], value[shared], np.repeat(key, sizes)[shared],
                   arrays.flat_ranges(start, sizes)[shared]]
            before = len(held[0])
            a, v, k, s = (np.concatenate([x, y]) for x, y in zip(held, new))
            group = (np.cumsum(np.append(False, a[1:] != a[:-1])) << (8 * HASH_BYTES)) | v
            later = _first_places(group, k, s)
            last = (a == anchor[-1]) & ~later
            held = [x[last] for x in (a, v, k, s)]
            k, s = k[before:][later[before:]], s[before:][later[before:]]
            if len(k):
                starts, ends = _runs((k[1:] != k[:-1]) | (s[1:] != s[:-1] + 1))
                yield intervals(k[starts], s[starts], s[ends - 1] + 1)

    return (windows.repartition("anchor").sortWithinPartitions("anchor", "key", "start").mapInArrow(run, schema))


def cut_spans(docs: DataFrame, spans: DataFrame, key: str, text: str, inside: np.ndarray | None) -> DataFrame:
    """The documents with the union of their spans (key, start, end) cut out, and one more column, ``cut``.

    Spans count words, or bytes where ``inside`` is None. ``cut`` holds
    ``n_units`` (words or bytes before), ``n_removed`` and ``n_spans`` (maximal
    removed runs). A word goes with the blanks after it; texts without spans
    stay as they are, and so does a null text. Bytes are returned as binary. A
    column that is already named ``cut`` is replaced; other names can't clash.
    """
    given = docs.drop("cut").columns
    docs, (key, text) = plainly_named(docs.drop("cut"), key, text)
    kind = T.StringType() if inside is not None else T.BinaryType()
    counts = T.StructType([T.StructField(x, T.LongType()) for x in ("n_units", "n_removed", "n_spans")])
    names = [*docs.columns, "cut"]
    schema = T.StructType([T.StructField(f.name, kind if f.name == text else f.dataType) for f in docs.schema] + [T.StructField("cut", counts)])
    held = spans.groupBy(F.col("key").alias("_key")).agg(F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.blocks(batches, text):
            part = arrays.texts(batch.column(text))
            if inside is not None:
                words = arrays.words(part, inside)
                first, begins = words.first, words.starts
            else:
                first, begins = part.bounds, None
            out, totals, texts = [], np.diff(first), batch.column(text)
            whole = part.data.tobytes()
            for i, (starts, ends) in enumerate(zip(batch.column("_starts"), batch.column("_ends"))):
                own = None if not texts[i].is_valid else whole[part.bounds[i]:part.bounds[i + 1]]
                removed = runs = 0
                if starts.is_valid and totals[i]:
                    change = np.zeros(totals[i] + 1, np.int64)
                    np.add.at(change, np.minimum(starts.values.to_numpy(), totals[i]), 1)
                    np.add.at(change, np.minimum(ends.values.to_numpy(), totals[i]), -1)
                    gone = np.cumsum(change)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8)))
                    removed, runs = int(gone.sum()), len(edges) // 2
                    places = edges if begins is None else np.append(begins[first[i]:first[i + 1]] - part.bounds[i], len(own))[edges]
                    kept = np.concatenate([[0], places, [len(own)]]).tolist()
                    own = b"".join(own[a:b] for a, b in zip(kept[::2], kept[1::2]))
                out.append((own, {"n_units": int(totals[i]), "n_removed": removed, "n_spans": runs}))
            new = pa.array([x for x, _ in out], pa.binary())
            columns = {name: batch.column(name) for name in names[:-1]}
            columns[text] = new.cast(pa.string()) if inside is not None else new
            columns["cut"] = pa.array([x for _, x in out], pa.struct([(x, pa.int64()) for x in counts.names]))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    return docs.join(held, F.col(key) == F.col("_key"), "left").drop("_key").mapInArrow(run, schema).toDF(*given, "cut")


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """The documents without words that a window which also starts earlier covers, and the column ``cut``.

    A window is ``length`` words (runs without white space, at least 8) of one
    document; earlier means a smaller key, or an earlier place of the same
    document. Windows are judged on the input. See ``cut_spans`` for ``cut``.
    Keys are whole numbers; rows that share a key are one document, and a row
    without a key keeps its text and is compared with none.
    """
    if length < ANCHOR_WORDS:
        raise ValueError(f"a window needs at least {ANCHOR_WORDS} words")
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return cut_spans(docs, _repeated(_windows(rows, length), length), key, text, arrays.NOT_SPACE)
