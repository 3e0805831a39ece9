import random

import pytest
from samples import PLAIN, corpus, frame, lowered

from ingestkit.llm import contamination


def brute(text, items, length):
    words, hit, found = PLAIN.findall(lowered(text)), set(), set()
    for name, item in items:
        own = PLAIN.findall(lowered(item))
        for k in range(max(1, len(own) - length + 1) if own else 0):
            window = own[k:k + length]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("most_bytes", [contamination.MOST_BENCHMARK_BYTES, 1500])
def test_hits_match_a_plain_search(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(contamination, "MOST_BENCHMARK_BYTES", most_bytes)
    rnd, rows = random.Random(5), corpus(4, vocabulary=60)
    texts = [t for _, t, _ in rows if t and len(t) > 100]
    items = [(i, " ".join(rnd.choice(texts).upper().split()[3:rnd.randint(5, 50)])) for i in range(15)]
    items += [(20, "ONE"), (21, None), (22, " . "), (23, "x x x"), (9, "one two")]
    got = contamination.find_passages(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {i: brute(t, items, 13) for i, t, _ in rows}
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert len(got) == len(rows) and sum(w[1] for w in want.values()) > 100
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)


def test_nothing_to_find(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in contamination.find_passages(frame(spark, corpus(4, 30)), none).collect()} == {0}
