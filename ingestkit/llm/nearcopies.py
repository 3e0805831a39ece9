"""Near copies among documents: MinHash candidates, Bayesian pruning, exact confirmation.

Documents are compared by their sets of word sequences (shingles). Equal sets become one class
first, so copies cost nothing further. Classes whose signatures agree in a whole
band are candidates. Their signatures are compared in batches, and a pair is
dropped as soon as the posterior probability that it is similar enough falls
below a chosen miss probability (Satuluri and Parthasarathy, "Bayesian Locality
Sensitive Hashing for Fast Similarity Search"). What survives is confirmed on
the full sets.

A bucket of a band never turns into all of its pairs. First each class is
confirmed against the most similar "hub", the most central class of a shared
bucket. Pairs within one component then need no check. Only where buckets still
hold several components are the rest compared, in blocks, across components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm import arrays
from ingestkit.llm.components import components
from ingestkit.session import ScratchTables, bounded_broadcast, snapshot

BANDS, ROWS = 25, 5
#: Sets on each side of one comparison task.
COMPARED = 2000
#: Keys of candidates that are broadcast at most, about 40 MB; with more, texts are shuffled to them.
SENT_KEYS = 1_000_000
HASHES = BANDS * ROWS
#: Odd multipliers and shifts of the hash functions, from a fixed sequence.
_SEEDS = arrays.mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
TIMES, PLUS = (_SEEDS[:HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (_SEEDS[HASHES:] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(part: arrays.Texts, words: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct sequences of ``words`` words, sorted, and where each text's begin.

    Words are lower-cased (A-Z) runs without white space. A text of fewer words
    has all of them together as its only member. Each text's hashes are its own
    50-bit values.
    """
    part = arrays.Texts(arrays.LOWER[part.data], part.bounds)
    found = arrays.words(part, arrays.NOT_SPACE)
    hashes, counts = arrays.word_hashes(part, found, arrays.NOT_SPACE), np.diff(found.first)
    if not len(hashes):
        return np.empty(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    runs, short = hashes, []
    for n in range(1, words):
        alone = found.first[:-1][counts == n]
        short.append((alone, arrays.mixed(runs[alone])))
        runs = arrays.mixed(runs * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -n))
    # Only where enough words of the text follow does a sequence begin.
    kept = np.repeat(found.first[1:], counts) - np.arange(len(hashes)) >= words
    for alone, whole in short:
        runs[alone], kept[alone] = whole, True
    both = np.sort((runs[kept] >> np.uint64(14)) | (text[kept] << np.uint64(50)))
    both = both[np.append(True, both[1:] != both[:-1])]
    bounds = np.searchsorted(both, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(50))
    return both & np.uint64((1 << 50) - 1), bounds


def _sketches(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per document: size and digest of its set, and its signature of HASHES 16-bit values."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("size", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("signature", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.blocks(batches, text):
            members, bounds = shingle_sets(arrays.texts(batch.column(text)), words)
            sizes = np.diff(bounds)
            full, starts = np.flatnonzero(sizes), bounds[:-1][sizes > 0]
            signatures = np.zeros((len(sizes), HASHES), np.uint16)
            digests = np.zeros((len(sizes), 2), np.uint64)
            if len(full):
                digests[full, 0] = np.add.reduceat(arrays.mixed(members), starts)
                digests[full, 1] = np.add.reduceat(arrays.mixed(members ^ np.uint64(0x5851F42D4C957F2D)), starts)
                low = members.astype(np.uint32)
                for i in range(HASHES):
                    signatures[full, i] = np.minimum.reduceat(low * TIMES[i] + PLUS[i], starts) & 0xFFFF
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(sizes), pa.array([x.tobytes() for x in digests], pa.binary()),
                pa.array([x.tobytes() for x in signatures], pa.binary())], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def _sets(docs: DataFrame, nodes: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """The full sets (node, members) of some documents, as 32-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.blocks(batches, "text"):
            members, bounds = shingle_sets(arrays.texts(batch.column("text")), words)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(members.astype(np.uint32).view(np.int32)))], names=["node", "members"])

    held = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).join(nodes, "node")
    return held.mapInArrow(run, T.StructType([T.StructField("node", docs.schema[key].dataType),
                                              T.StructField("members", T.ArrayType(T.IntegerType()))]))


def least_agreement(share: float, miss: float, step: int) -> list[tuple[int, int]]:
    """(values compared, agreeing values needed) after each batch of a signature.

    With m of n values equal, the similarity has the posterior Beta(m + 1, n - m + 1);
    a pair goes on while its probability to reach ``share`` is at least ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(step, HASHES + 1, step):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= share].sum() >= miss * density.sum():
                break
        out.append((n, m))
    return out


def _likely(pairs: DataFrame, signatures: DataFrame, share: float, miss: float) -> DataFrame:
    """The pairs (a, b) that are likely similar enough, with the number of equal signature values."""
    kind = pairs.schema["a"].dataType
    limits = least_agreement(share, miss, 25)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint16).reshape(-1, HASHES) for x in ("sa", "sb"))
            alive, agree, done = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
            for n, least in limits:
                agree[alive] += (one[alive, done:n] == two[alive, done:n]).sum(1)
                alive, done = alive[agree[alive] >= least], n
            kept = batch.select(["a", "b"]).take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(agree[alive])], names=["a", "b", "agree"])

    held = (pairs.join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("sa")), "a")
            .join(signatures.select(F.col("node").alias("b"), F.col("signature").alias("sb")), "b").select("a", "b", "sa", "sb"))
    return held.mapInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("b", kind), T.StructField("agree", T.LongType())]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("members").alias("ma")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("mb")), "b"))
    common = F.size(F.array_intersect("ma", "mb"))
    return (both.select("a", "b", common.alias("common"), (F.size("ma") + F.size("mb")).alias("sizes"))
            .where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b"))


def _links_across(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different components of a cluster, confirmed on the full sets.

    Every member outside a cluster's largest component is compared with all other
    members, in squares of at most about COMPARED by COMPARED sets, so a large
    cluster is spread over many tasks. Only links leave a task.
    """
    counts = placed.groupBy("cluster", "component").count()
    clusters = counts.groupBy("cluster").agg(F.max(F.struct("count", "component")).alias("top"), F.sum("count").alias("n")).where(
        F.col("n") > F.col("top.count")).select(
        "cluster", F.col("top.component").alias("top"), F.ceil(F.col("n") / COMPARED).alias("rows"),
        F.ceil((F.col("n") - F.col("top.count")) / COMPARED).alias("columns"))
    held = placed.join(clusters, "cluster").join(sets, "node")
    spread = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    fields = ["cluster", "node", "component", "members"]
    both = (held.select(*fields, F.lit(False).alias("asks"), spread("rows").alias("row"), every("columns").alias("column"))
            .union(held.where("component <> top").select(
                *fields, F.lit(True).alias("asks"), every("rows").alias("row"), spread("columns").alias("column"))))
    kind = placed.schema["node"].dataType

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy()
        node, component = table.column("node").to_numpy(), table.column("component").to_numpy()
        lists = table.column("members").chunk(0)
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        flat, sizes = lists.flatten().to_numpy(), np.diff(bounds)
        owner = np.repeat(np.arange(len(node)), sizes)
        theirs = ~asks[owner]
        order = np.argsort(flat[theirs], kind="stable")
        values, holders = flat[theirs][order], owner[theirs][order]
        found = []
        for i in np.flatnonzero(asks):
            own = flat[bounds[i]:bounds[i + 1]]
            low, high = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            common = np.bincount(holders[arrays.flat_ranges(low, high - low)], minlength=len(node))
            near = (100 * common >= percent * (sizes + sizes[i] - common)) & (component != component[i]) & ~asks
            found += [(node[i], x) for x in node[near]]
        return pa.table({"a": pa.array([x for x, _ in found], table.schema.field("node").type),
                         "b": pa.array([x for _, x in found], table.schema.field("node").type)})

    return both.groupBy("cluster", "row", "column").applyInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, miss: float = 1e-6,
                words: int = 2) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of their sequences of ``words`` words.

    One row per input row: the key, ``n_shingles`` (size of its set),
    ``component_id`` (smallest key in its group, itself included) and ``kept``
    (it is that smallest one). A null text or one without words has an empty set
    and stands alone, as does a null key. Rows that share a key are one document
    with several texts. ``miss`` is the chance to drop a pair that is just
    similar enough when signatures are compared. Keys are whole numbers.
    """
    tables = ScratchTables(docs.sparkSession, "near-copies")
    sketches = tables.store(_sketches(docs, key, text, words))
    classes = tables.store(sketches.where("size > 0 AND key IS NOT NULL").groupBy("digest").agg(
        F.min("key").alias("node"), F.first("signature").alias("signature")))
    width = 2 * ROWS
    bands = classes.select("node", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)))).alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = tables.store(bands.join(buckets, "band"))
    # The text that others were copied from shares the most bands with them, so it is the hub of its buckets.
    central = members.groupBy("node").agg(F.sum("n").alias("score"))
    hubs = (members.join(central, "node").groupBy("band").agg(F.max(F.struct("score", "node")).alias("hub"))
            .select("band", F.col("hub.node").alias("hub")))
    signatures = classes.select("node", "signature").join(members.select("node").distinct(), "node", "left_semi")
    signatures = tables.store(signatures)
    # While the candidates' keys are few enough to send to every task, the texts need no shuffle.
    candidates = bounded_broadcast(signatures.select("node").distinct(), SENT_KEYS)
    sets = tables.store(_sets(docs, candidates, key, text, words))

    to_hubs = tables.store(members.join(hubs, "band").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    best = tables.store(_likely(to_hubs, signatures, percent / 100, miss).groupBy("a").agg(
        F.max(F.struct("agree", "b")).alias("best")).select("a", "best.b"))
    links = tables.store(_confirmed(best, sets, percent))

    # What shares buckets with each other, directly or through others, is one cluster.
    placed = components(to_hubs).withColumnRenamed("component", "cluster").join(components(links), "node", "left").select(
        "cluster", "node", F.coalesce("component", "node").alias("component"))
    groups = components(links.union(_links_across(tables.store(placed), sets, percent)))

    found = tables.store(classes.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("key"))
    out = snapshot(sketches.select("key", "size", "digest").join(found, "digest", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("key"), F.lit(True)).alias("kept")))
    tables.remove()
    return out
