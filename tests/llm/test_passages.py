import hashlib

import pytest
from samples import SPACED, corpus, frame

from ingestkit.llm import passages
from ingestkit.llm.queries import cut_repeated_passages


def brute(rows, length):
    texts = {i: SPACED.findall(t or "") for i, t, _ in rows}
    seen, out = set(), {}
    for i in sorted(texts):
        words, gone = texts[i], set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        out[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_words_match_a_plain_search(spark, tmp_path, seed):
    rows = corpus(seed, 200)
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in brute(rows, 20).items()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in cut_repeated_passages(spark, str(tmp_path)).collect()}
    assert got == want and sum(x[1] for x in want.values()) > 1000


def test_untouched_texts_keep_their_spacing(spark):
    rows = corpus(5, 100)
    cut = passages.without_repeated_passages(frame(spark, rows))
    assert cut.columns == [*frame(spark, rows).columns, "cut"]
    texts = {i: t for i, t, _ in rows}
    for r in cut.collect():
        assert r.cut.n_removed or r.text == texts[r.doc_id]


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, None), (1, text, None), (2, text, None), (None, text, None)]
    got = passages.without_repeated_passages(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.cut.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 30)]


def test_empty_table(spark):
    assert passages.without_repeated_passages(frame(spark, corpus(1)).limit(0)).count() == 0


def test_columns_with_the_names_of_helpers_stay(spark):
    words = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, words, 5, 6, 7), (2, words, 5, 6, 7)], "doc_id long, text string, _starts long, _ends long, _key long")
    cut = passages.without_repeated_passages(docs)
    assert cut.columns == [*docs.columns, "cut"]
    assert sorted((r.doc_id, r.text, r._starts, r._ends, r._key, r.cut.n_removed) for r in cut.collect()) == [(1, words, 5, 6, 7, 0), (2, "", 5, 6, 7, 30)]
