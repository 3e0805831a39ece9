import random
import re
from collections import Counter

import numpy as np
from samples import lowered

from ingestkit.llm import divergence


def expected(rows, least, top, ids=None):
    """All prices by counting every term of every group; rows with the same id are one document."""
    rows = [tuple(x or "" for x in row) for row in rows]
    ids = ids or range(len(rows))
    out = set()
    for lang in {r[0] for r in rows}:
        terms = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(t))) for x, s, t in rows if x == lang]
        own_ids = [i for i, r in zip(ids, rows) if r[0] == lang]
        docs = Counter(w for w, _ in {(w, i) for i, (_, own) in zip(own_ids, terms) for w in own})
        kept = sorted(w for w, n in docs.items() if n >= least)
        counts = {s: Counter() for s, _ in terms}
        for s, own in terms:
            counts[s].update(w for w in own if docs[w] >= least)
        share = lambda c, w: 1 + 10**9 * (c[w] + 2) // (c.total() + 2 * len(kept))
        price = lambda p, q: (p - q)**2 // (p + q)
        everything = sum(counts.values(), Counter())
        for s, own in counts.items():
            pairs = [(-sum(price(share(own, w), share(c, w)) for w in kept), o) for o, c in counts.items() if o != s]
            most = [(-price(share(own, w), share(everything, w)), w) for w in kept if own[w] and share(own, w) > share(everything, w)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(most)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_prices_equal_those_of_counting_everything(spark, monkeypatch):
    rnd = random.Random(3)
    words = ["".join(rnd.choices("abÄßé日", k=rnd.randint(1, 4))) for _ in range(300)]
    rows = [("a b'", "s"[:i % 2] + str(i % 7), " ".join(rnd.choices(words[i % 40:], range(len(words) - i % 40, 0, -1), k=40))) for i in range(150)]
    rows += [("few", "x", "never often"), ("few", "y", None), ("few", None, "1 2 3"), ("one", "only", "Word wORD word_word")] * 2
    rows += [(None, None, None), ("a b'", "quiet", ""), ("long", "x", "ab cd " * 50_000), ("long", "y", "ab\x00CD"), ("long", "z", "ab " * 3)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, n long").repartition(5)
    for size in (1 << 22, 64 * 16):
        monkeypatch.setattr(divergence, "MOST_COUNTS", size)
        got = [tuple(r) for r in divergence.audit_sources(docs, least_docs=3, top_terms=4).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, 3, 4)
    assert divergence.audit_sources(docs.limit(0)).collect() == []


def test_a_repeated_document_counts_once_towards_the_least_number(spark):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices("abcdefghijklmnopqrst", range(1, 21), k=6)) for _ in range(30)]
    rows = [(i, "xy"[i % 2], f"s{i % 3}", text) for i, text in enumerate(texts)]
    rows += rows[:12] + rows[:5] + [(3, "y", "s1", "a b"), (3, "x", "s2", "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").repartition(4)
    plain, ids = [r[1:] for r in rows], [r[0] for r in rows]
    assert expected(plain, 5, 4, ids) != expected(plain, 5, 4)
    got = [tuple(r) for r in divergence.audit_sources(docs, 5, 4, "doc_id").collect()]
    assert len(got) == len(set(got)) and set(got) == expected(plain, 5, 4, ids)


def test_equal_subtrees_are_one_node():
    counts = np.zeros((3, 64), np.int64)
    counts[1, 5] = counts[2, 5] = 7
    leaves, levels, roots = divergence.consed(counts)
    assert list(leaves) == [0, 7] and roots[1] == roots[2] != roots[0]
    assert [len(left) for left, _ in levels] == [2] * 6
    which, x, y, times = divergence.leaf_pairs(levels, roots[0], roots[1:])
    assert sorted(zip(which, x, y, times)) == [(0, 0, 0, 63), (0, 0, 1, 1), (1, 0, 0, 63), (1, 0, 1, 1)]
