"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that are almost as similar.

Anchors are clustered by direction. For each cluster the candidates are sorted once by
an upper bound of their inner product with any member, from the angle between candidate
and centre less the cluster's own width. All members walk that list, and each stops as
soon as the bound proves that nothing further on can enter its result.

Anchors and candidates are dealt into blocks of bounded size, and each pair of blocks
is one group of rows, so that neither side is ever held whole. What a pair of blocks
finds is merged per anchor. Scores are exact: components are whole numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.session import snapshot

#: Most rows of a block. A task holds two blocks.
BLOCK = 1 << 16
#: Candidates that the members of a cluster look at before they check whether they can stop.
STEP = 1 << 11
MEMBERS = 256
LOWEST, HIGHEST = -(1 << 62), 1 << 62
FOUND = "anchor_id long, of long, found_id long, score long"


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, v) with each component times ``scale``, rounded down.

    Rows with a null id or label, or with a null, infinite or NaN component, are left out, as are
    empty vectors. Of rows with the same id the one with the smallest label and vector stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    once = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")))
    return once.select("vec_id", F.col("row.label").cast("long").alias("label"),
                       F.transform("row.embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   block: int = BLOCK) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` come from ``whole_vectors``. An anchor's positives are the ``positives`` other rows of
    its label with the highest inner product. Its negatives for one of them are the ``negatives`` rows of
    other labels with the highest one between ``least`` and ``most`` percent of the positive's.
    Ties go to the smaller id. Missing components of a shorter vector count as zero. Inner products
    must fit 64 bits. A pair without a negative gives no row.
    """
    rows = snapshot(rows)
    anchors = rows.where(is_anchor)
    everything = F.struct(F.lit(0).cast("long").alias("of"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    pairs = snapshot(_search(anchors.withColumn("windows", F.array(everything)), rows, positives, True, block))
    # Nothing lies between two shares of a negative score.
    window = F.struct(F.col("found_id").alias("of"), F.expr(f"(score * {least} + 99) div 100").alias("low"), F.expr(f"score * {most} div 100").alias("high"))
    windows = pairs.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = _search(anchors.join(windows, "vec_id"), rows, negatives, False, block)
    scores = pairs.select("anchor_id", F.col("found_id").alias("of"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "of"]).select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _search(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, block: int) -> DataFrame:
    """The first ``k`` rows for every window (of, low, high) of every anchor, with their rank from 1."""
    across = max(1, math.ceil(anchors.count() / block))
    # Small tables are cut finer, so that all cores have work.
    down = max(math.ceil(rows.count() / block), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Columns of a cogroup's two sides must not be the same ones, hence the aliases.
    left = anchors.select(own(across).alias("across"), every(down).alias("down"), *(F.col(c).alias(c) for c in ("vec_id", "label", "v", "windows")))
    right = rows.select(every(across).alias("across"), own(down).alias("down"), "vec_id", "label", "v")
    found = left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(
        lambda a, b: _search_block(a, b, k, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def _directions(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector has no direction."""
    size = np.sqrt((v.astype(float)**2).sum(1))
    return v / np.where(size, size, 1)[:, None], size


def clusters(units: np.ndarray, members: int = MEMBERS, rounds: int = 3) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of rows of similar direction, as (places, centre), by a few rounds of spherical k-means."""
    centres = units[np.linspace(0, len(units) - 1, math.ceil(len(units) / members)).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _directions(sums)[0]
    return [(np.flatnonzero(nearest == i), centres[i]) for i in np.unique(nearest)]


def bounds(units: np.ndarray, sizes: np.ndarray, centre: np.ndarray, width: float) -> np.ndarray:
    """For each candidate the highest inner product with any unit vector within ``width`` of the centre."""
    return sizes * np.cos(np.maximum(np.arccos(np.clip(units @ centre, -1, 1)) - width, 0))


def _search_block(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The first ``k`` of ``rows`` for every window of ``anchors``; all in one block each."""
    out = []
    if len(anchors) and len(rows):
        width = max(pc.max(pc.list_value_length(x["v"])).as_py() for x in (anchors, rows))
        a, b = (_matrix(x["v"], width) for x in (anchors, rows))
        exact = np.float64 if float(np.abs(a).max()) * float(np.abs(b).max()) * width < 2**53 else np.int64
        (a_units, a_sizes), (b_units, b_sizes) = _directions(a), _directions(b)
        a, b = a.astype(exact), b.astype(exact)
        a_ids, b_ids, a_labels, b_labels = (x[c].to_numpy() for c in ("vec_id", "label") for x in (anchors, rows))
        windows = anchors["windows"].to_pylist()
        for members, centre in clusters(a_units):
            angles = np.arccos(np.clip(a_units[members] @ centre, -1, 1))
            highest = bounds(b_units, b_sizes, centre, angles.max())
            order = np.argsort(-highest, kind="stable")
            usable = lambda m, c: (b_ids[c] != a_ids[m][:, None]) & ((b_labels[c] == a_labels[m][:, None]) == same_label)
            out += _walk(members, [windows[m] for m in members], a_sizes[members], order, highest[order], lambda m, c: a[m] @ b[c].T, usable, b_ids, k)
    whole = lambda i: pa.array(np.concatenate([x[i] for x in out]).astype(np.int64) if out else np.empty(0, np.int64))
    at = whole(0)
    return pa.table({"anchor_id": anchors["vec_id"].take(at), "of": whole(1), "found_id": whole(2), "score": whole(3)})


def _walk(members, windows, sizes, order, highest, score, usable, ids, k) -> list[tuple[np.ndarray, ...]]:
    """Walks one cluster's sorted list; gives (member, window's name, row's id, score) of what each window keeps."""
    most = max(map(len, windows))
    pad = [(0, HIGHEST, LOWEST)]
    own = np.array([[(x["of"], x["low"], x["high"]) for x in w] + pad * (most - len(w)) for w in windows], np.int64)
    names, needed, high = own[..., 0], own[..., 1].copy(), own[..., 2]
    kept = [tuple(np.empty(0, np.int64) for _ in range(3)) for _ in range(most)]
    for start in range(0, len(order), STEP):
        # The slack covers rounding; an equal score can still win by its id.
        reach = sizes * highest[start] + 1 + 1e-7 * sizes * abs(highest[0])
        active = np.flatnonzero(reach >= needed.min(1))
        if not len(active):
            break
        seen = order[start:start + STEP]
        scores = score(members[active], seen).astype(np.int64)
        scores[~usable(members[active], seen)] = LOWEST - 1
        for w in range(most):
            fits = (scores >= needed[active, w][:, None]) & (scores <= high[active, w][:, None])
            if fits.sum() > 4 * k * len(active) and len(seen) > k:
                best = np.partition(np.where(fits, scores, LOWEST - 1), -k, 1)[:, -k]
                fits &= scores >= best[:, None]
            at, column = np.nonzero(fits)
            if not len(at):
                continue
            new = active[at], ids[seen[column]], scores[at, column]
            member, found, value = (np.concatenate(x) for x in zip(kept[w], new))
            sort = np.lexsort((found, -value, member))
            member, found, value = member[sort], found[sort], value[sort]
            rank = np.arange(len(member)) - np.searchsorted(member, member)
            full = rank == k - 1
            needed[member[full], w] = value[full]
            kept[w] = tuple(x[rank < k] for x in (member, found, value))
    return [(members[member], names[member, w], found, value) for w, (member, found, value) in enumerate(kept)]
