"""How far the term frequencies of the sources of a language lie apart.

The counts of a source are the leaves of a segment tree over term ids. Trees are
hash-consed: equal subtrees are one node, whatever source or place they stand
in, such as the long stretches of terms that a source never uses. Two sources are
compared by walking their trees together, and each pair of nodes is priced once,
however often it comes up.

The terms of a language are dealt into blocks of bounded size with one tree per
source each, so a vocabulary of any size is split over tasks. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.llm.arrays import LOWER, Texts, blocks, distinct_words, texts, valid, words
from ingestkit.session import bounded_broadcast, snapshot

#: Bytes that belong to a term: letters a-z and all characters beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Scale of the smoothed frequencies.
UNIT = 10**9
MOST_TERMS = 1 << 14
#: Most counts, terms times sources, that one task holds.
MOST_COUNTS = 1 << 22
#: Sources that are compared with one source at a time.
AT_ONCE = 1 << 12
#: Most ids of repeated documents that are broadcast.
BROADCAST_IDS = 1_000_000


def audit_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10, id_col: str | None = None) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language in ``docs``.

    Part ``pair`` prices each other source of the language, part ``term`` lists the terms
    that the source uses more than its language does, up to ``top_terms``. A language's
    terms stand in ``least_docs`` of its documents or more. With p and q the smoothed
    frequencies of a term, its price is (p - q)**2 / (p + q). A null text, language or source
    is an empty one. The terms of repeated rows count each time; with ``id_col``, rows of the same id
    are one document when the documents with a term are counted. Other columns don't matter.
    """
    own = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")),
                      *([F.col(id_col).alias("id")] if id_col else []))
    counted = _term_counts(own, "lang", "source")
    if id_col:
        repeated = snapshot(own.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select("id"))
        if not repeated.isEmpty():
            counted = counted.unionByName(_repeats(own.join(bounded_broadcast(repeated, BROADCAST_IDS), "id", "left_semi")))
    counted = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same_term = Window.partitionBy("lang", "term")
    counted = snapshot(counted.select(
        "lang", "term", "source", "n", F.sum("n").over(same_term).alias("lang_n"),
        (F.min("source").over(same_term) == F.col("source")).alias("first"), F.sum("docs").over(same_term).alias("docs"))
        .where((F.col("docs") >= least_docs) | (F.col("term") == "")))
    # The empty term stands for the group itself.
    kept = counted.where("term != ''")
    groups = snapshot(counted.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("first") & (F.col("term") != "")).alias("terms")))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("terms").alias("terms"), F.count("*").alias("sources"))
    groups = groups.drop("terms").join(langs, "lang")
    prices = _pair_prices(kept, groups).withColumn("part", F.lit("pair"))
    return _ranked(prices).unionByName(_ranked(_term_prices(kept, groups).withColumn("part", F.lit("term"))).where(F.col("rank") <= top_terms))


def _term_counts(docs: DataFrame, *keys: str) -> DataFrame:
    types = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keys)
    return docs.select(*keys, "text").mapInArrow(_count_terms, f"{types}, term string, n long, docs long")


def _repeats(docs: DataFrame) -> DataFrame:
    """Takes back what the rows of one document count beyond one for each of its terms."""
    return (_term_counts(docs, "lang", "source", "id").where("term != ''").groupBy("lang", "id", "term")
            .agg(F.min("source").alias("source"), F.lit(0).cast("long").alias("n"), (1 - F.sum("docs")).alias("docs")).drop("id"))


def _ranked(prices: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return prices.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))


def _share(n: str, total: str) -> Column:
    """The smoothed frequency of a term with count ``n``, in billionths, plus one."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * CAST({n} + 2 AS DECIMAL(19, 0))) div CAST({total} + 2 * terms AS DECIMAL(20, 0))")


def _term_prices(kept: DataFrame, groups: DataFrame) -> DataFrame:
    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
    return shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def _pair_prices(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The price of each source for each other one of its language: the sum over all terms."""
    size = F.least(F.lit(MOST_TERMS), F.greatest(F.lit(64), F.expr(f"{MOST_COUNTS} div sources")))
    sized = groups.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / size)))
    # Every task needs all sources, also those without any of its terms.
    listed = sized.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("block"), "source",
                          F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), "total", "terms")
    dealt = kept.join(sized.select("lang", "n_blocks").distinct(), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("n_blocks")).alias("block"), "source", "term", "n",
        F.lit(None).cast("long").alias("total"), F.lit(None).cast("long").alias("terms"))
    priced = (listed.unionByName(dealt).groupBy("lang", "block").applyInArrow(_price_block, "lang string, a string, b string, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(*(F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba"))))
    return priced.select("lang", both.alias("of"), "value").select("lang", "of.source", "of.item", "value")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each term for each group of texts that agree in all other columns, and the number of its rows with it."""
    for batch in blocks(batches, "text"):
        part = valid(texts(batch.column("text")))
        part = Texts(LOWER[part.data], part.bounds)
        found = words(part, LETTERS)
        codes, terms = distinct_words(part, found, LETTERS)
        keys = [x for x in batch.schema if x.name != "text"]
        names = list(zip(*(batch.column(x.name).to_pylist() for x in keys)))
        group_of = {x: i for i, x in enumerate(dict.fromkeys(names))}
        groups, width = np.array([group_of[x] for x in names]), max(len(terms), 1)
        held, n = np.unique(np.repeat(np.arange(len(names)), np.diff(found.first)) * width + codes, return_counts=True)
        rows, at = np.unique(groups[held // width] * width + held % width, return_inverse=True)
        group_rows = np.concatenate([rows // width, np.arange(len(group_of))])
        column = lambda x: np.concatenate([x, np.zeros(len(group_of))]).astype(np.int64)
        of_group = [pa.array([x[i] for x in group_of], key.type).take(pa.array(group_rows)) for i, key in enumerate(keys)]
        yield pa.RecordBatch.from_arrays(
            [*of_group, pa.array(terms + [b""], pa.binary()).take(pa.array(np.append(rows % width, [len(terms)] * len(group_of)))).cast(pa.string()),
             pa.array(column(np.bincount(at, n, len(rows)))), pa.array(column(np.bincount(at, minlength=len(rows))))],
            [*(x.name for x in keys), "term", "n", "docs"])


def consed(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of ``counts``, with equal subtrees as one node.

    Returns the distinct counts (the leaves), the children of the nodes of each level from the
    leaves up, and the root of each row's tree.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels, below = nodes.reshape(counts.shape), [], len(leaves)
    while nodes.shape[1] > 1:
        pairs, above = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // below, pairs % below))
        nodes, below = above.reshape(len(counts), -1), len(pairs)
    return leaves, levels, nodes[:, 0]


def leaf_pairs(levels: list, root: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Walks the tree of ``root`` together with each of ``others``: (which other, leaf, its leaf, times)."""
    which, x, y, times = np.arange(len(others)), np.full(len(others), root), others, np.ones(len(others), np.int64)
    for left, right in reversed(levels):
        x, y = np.concatenate([left[x], right[x]]), np.concatenate([left[y], right[y]])
        width = int(max(x.max(), y.max())) + 1
        keys = (np.tile(which, 2) * width + x) * width + y
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        times = np.add.reduceat(np.tile(times, 2)[order], first)
        keys = keys[first]
        which, x, y = keys // width // width, keys // width % width, keys % width
    return which, x, y, times


def _price_block(group: pa.Table) -> pa.Table:
    """Sums of the prices of one block's terms for every two sources of a language."""
    listed = group.filter(pc.is_null(group["term"]))
    held = group.filter(pc.is_valid(group["term"]))
    names, n_terms = listed["source"].combine_chunks(), listed["terms"][0].as_py()
    coded = held["term"].combine_chunks().dictionary_encode()
    of_source = pc.index_in(held["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
    of_term, n = coded.indices.to_numpy(zero_copy_only=False), held["n"].to_numpy()
    # Frequent terms first: rare ones, which most sources lack, then share whole subtrees.
    place = np.empty(len(coded.dictionary), np.int64)
    place[np.argsort(-np.bincount(of_term, n, len(place)), kind="stable")] = np.arange(len(place))
    counts = np.zeros((len(names), 1 << max(len(place) - 1, 0).bit_length()), np.int64)
    counts[of_source, place[of_term]] = n
    used = len(place)
    leaves, levels, roots = consed(counts)
    spare, firsts, seconds, values = counts.shape[1] - used, [], [], []
    # Of Python's integers: a count times the unit can exceed 64 bits.
    shares = np.zeros((len(names), len(leaves)), np.int64)
    for at, total in enumerate(listed["total"].to_pylist() if used else ()):
        shares[at] = UNIT * (leaves.astype(object) + 2) // (total + 2 * n_terms) + 1
    for a in range(len(names) - 1):
        for start in range(a + 1, len(names), AT_ONCE):
            others = np.arange(start, min(start + AT_ONCE, len(names)))
            firsts.append(np.full(len(others), a))
            seconds.append(others)
            if not used:
                values.append(np.zeros(len(others), np.int64))
                continue
            which, x, y, times = leaf_pairs(levels, roots[a], roots[others])
            p, q = shares[a], shares[others]
            price = lambda p, q: (p - q) * (p - q) // (p + q)
            sums = np.zeros(len(others), np.int64)
            np.add.at(sums, which, price(p[x], q[which, y]) * times)
            # The places beyond the last term hold zeros, but no term.
            values.append(sums - spare * price(p[0], q[:, 0]) if spare else sums)
    whole = lambda parts: pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64))
    return pa.table({"lang": pa.repeat(listed["lang"][0], sum(map(len, firsts))), "a": names.take(whole(firsts)), "b": names.take(whole(seconds)),
                     "value": whole(values)})
