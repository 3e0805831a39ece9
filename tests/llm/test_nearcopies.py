import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from samples import SPACED, corpus, frame, lowered

from ingestkit.llm import arrays, components, nearcopies
from ingestkit.llm.queries import without_near_copies


def shingles(text, size=2):
    words = SPACED.findall(lowered(text))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(nodes, links):
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rnd, rows = random.Random(seed), corpus(seed, 150)
    base = [f"w{i}" for i in range(60)]
    for i in range(60):  # a chain and a cloud of near copies around the threshold
        own = list(base)
        for _ in range(rnd.randint(0, 6)):
            own[rnd.randrange(60)] = f"x{rnd.random()}"
        rows.append((2000 + i, " ".join(own), None))
        base[rnd.randrange(60)] = f"y{i}"
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
             and sets[b]]
    want = smallest_reachable(sets, links)
    got = nearcopies.near_copies(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_groups_are_the_same_when_texts_are_shuffled(spark, monkeypatch):
    docs = frame(spark, corpus(4, 80))
    sent = sorted(nearcopies.near_copies(docs).collect())
    monkeypatch.setattr(nearcopies, "SENT_KEYS", 0)
    assert sorted(nearcopies.near_copies(docs).collect()) == sent


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_set_sizes_for_other_sequence_lengths(size):
    texts = [t for _, t, _ in corpus(6, 150)] + ["a b c", "a b c d", "a b c d e"]
    _, bounds = nearcopies.shingle_sets(arrays.texts(pa.array(texts)), size)
    assert (bounds[1:] - bounds[:-1]).tolist() == [len(shingles(t, size)) for t in texts]


def test_texts_that_only_share_word_pairs_both_stay(spark):
    one = [f"w{i}" for i in range(200)]
    other = [f"x{i}" if i % 20 == 10 else w for i, w in enumerate(one)]
    copy = [*one[:100], "new", *one[101:]]
    one, other, copy = map(" ".join, (one, other, copy))
    alike = lambda size: len(shingles(one, size) & shingles(other, size)) / len(shingles(one, size) | shingles(other, size))
    assert alike(2) > 0.8 > alike(5)
    docs = frame(spark, [(1, one, "a"), (2, other, "a"), (3, copy, "a")]).withColumn("n_chars", F.length("text"))
    assert {r.doc_id for r in without_near_copies(docs).collect()} == {1, 2}


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    links += [(rnd.randrange(200, 400), rnd.randrange(200, 400)) for _ in range(150)]
    nodes = {x for a, b in links for x in (a, b) if a != b}
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == smallest_reachable(nodes, links) and len(got) == len(nodes)


def test_empty_table(spark):
    assert nearcopies.near_copies(frame(spark, corpus(1)).limit(0)).count() == 0
