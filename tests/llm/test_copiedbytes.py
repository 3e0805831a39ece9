import random
from collections import defaultdict

import numpy as np
import pytest
from samples import corpus, frame

from ingestkit.llm import copiedbytes
from ingestkit.llm.suffixes import maximal_repeats, suffix_order


def brute(texts, length):
    places = defaultdict(list)
    for i, t in texts.items():
        for at in range(len(t) - length + 1):
            places[t[at:at + length]].append((i, at))
    gone = {i: bytearray(len(t)) for i, t in texts.items()}
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i][at:at + length] = b"\1" * length
    return {i: (len(t), sum(gone[i]), len(bytes(gone[i]).replace(b"\0", b" ").split()),
                bytes(c for c, g in zip(t, gone[i]) if not g)) for i, t in texts.items()}


@pytest.mark.parametrize("seed,most_regions", [(1, 2000), (2, 2000), (3, 2)])
def test_removed_bytes_match_a_plain_search(spark, seed, most_regions):
    rows = corpus(seed, 200)
    want = brute({i: (t or "").encode() for i, t, _ in rows}, 150)
    got = copiedbytes.without_copied_bytes(frame(spark, rows), length=150, most_regions=most_regions).collect()
    assert {r.doc_id: (r.cut.n_units, r.cut.n_removed, r.cut.n_spans, bytes(r.text or b"")) for r in got} == want
    assert len(got) == len(rows) and sum(x[1] for x in want.values()) > 5000


def test_maximal_repeats_match_their_definition():
    rnd = random.Random(1)
    for _ in range(200):
        parts = [bytes(rnd.choices(b"ab", k=rnd.randint(0, 12))) for _ in range(rnd.randint(1, 4))]
        joined = b"\0".join(parts) + b"\0"
        strings = {p[a:b] for p in parts for a in range(len(p)) for b in range(a + 2, len(p) + 1)}
        want = set()
        for s in strings:
            at = [i for i in range(len(joined)) if joined.startswith(s, i)]
            edge = lambda i, side: i if not 0 <= i < len(joined) or joined[i] == 0 else -joined[i]
            left, right = {edge(i - 1, 0) for i in at}, {edge(i + len(s), 1) for i in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                want.add((len(s), tuple(at)))
        assert {(n, tuple(sorted(x.tolist()))) for n, x in maximal_repeats(parts, 2)} == want


def test_empty_table(spark):
    assert copiedbytes.without_copied_bytes(frame(spark, corpus(1)).limit(0)).count() == 0


def test_suffixes_are_sorted_again_only_while_they_are_tied(monkeypatch):
    rnd = random.Random(2)
    symbols = np.array([*rnd.choices(range(1, 250), k=5000), *[7] * 100, 0])
    want = sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
    sizes, sort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda x, *rest, **named: sizes.append(len(x)) or sort(x, *rest, **named))
    assert suffix_order(symbols).tolist() == want
    assert sum(sizes) < 3 * len(symbols)
