import math
import random

import numpy as np
from pyspark.sql import functions as F

from ingestkit.llm import negatives


def expected(rows, anchors_every):
    """Every inner product, by plain loops."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in rows if i % anchors_every == 0):
        score = lambda i: sum(x * y for x, y in zip(rows[a][1], rows[i][1]))
        first = lambda found: sorted(found, key=lambda i: (-score(i), i))
        for p in first(i for i in rows if i != a and rows[i][0] == rows[a][0])[:5]:
            hard = first(i for i in rows if rows[i][0] != rows[a][0] and 50 * score(p) <= 100 * score(i) <= 95 * score(p))
            out |= {(a, p, rank, n, score(p), score(n)) for rank, n in enumerate(hard[:3], 1)}
    return out


def test_negatives_equal_those_of_all_inner_products(spark, monkeypatch):
    rnd = random.Random(5)
    unit = lambda spread: [rnd.gauss(0, spread) + (i == 0) for i in range(6)]
    rows = [(i, unit(rnd.choice([0.1, 0.5, 3])), rnd.choice([0, 0, 0, 1, 2, 7])) for i in range(500)]
    rows += [(i, [0.5] * 6, i % 2) for i in range(500, 620)]  # many equal vectors
    rows += [(620, [0.0] * 6, 0), (621, [1.0], 1), (622, [], 1), (623, None, 1), (624, [1.0] * 6, None), (625, [None] * 6, 2),
             (626, [float("nan")] * 6, 2), (630, [float("inf")] * 6, 2), (640, [1.0] * 6, 99), (650, [-9.0] * 6, 1), (660, [50.0, 1.0], 2)]
    frame = spark.createDataFrame([(*r, "x") for r in rows * 2], "vec_id long, embedding array<float>, label int, windows string")
    vectors = negatives.whole_vectors(frame)
    monkeypatch.setattr(negatives, "STEP", 16)
    for block in (1 << 16, 30):
        got = [tuple(r) for r in negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0, block=block).collect()]
        floats = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
        assert len(got) == len(set(got)) and set(got) == expected(floats, 10)
    assert negatives.mine_negatives(vectors.limit(0), F.lit(True)).collect() == []


def test_bounds_hold_for_every_member():
    rnd = np.random.default_rng(1)
    units, sizes = negatives._directions(rnd.normal(size=(300, 8)))
    members = negatives._directions(rnd.normal(size=(400, 8)) + 2)[0]
    for places, centre in negatives.clusters(members, 50):
        width = np.arccos(members[places] @ centre).max()
        assert ((units * sizes[:, None]) @ members[places].T <= negatives.bounds(units, sizes, centre, width)[:, None] + 1e-9).all()
