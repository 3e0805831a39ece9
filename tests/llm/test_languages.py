import os
import zlib

from samples import corpus, frame

from ingestkit.llm import languages
from ingestkit.llm.queries import identify_languages


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = identify_languages(spark, folder).collect()
    assert len(got) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and truth[r.doc_id].lang]
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in held) >= 0.97 * len(held)


def test_texts_without_letters_and_unlabelled_corpora(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 !?", "b"), (4, "hello there", "a"), (5, "guten tag", "b"), (None, "hello", None)]
    docs = frame(spark, rows)
    model = languages.fit_languages(docs, language="source")
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_languages(docs, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == got[None][0] == "a" and got[5][0] == "b"
    nothing = languages.fit_languages(docs.limit(0), language="source")
    assert {r.lang_pred for r in languages.predict_languages(frame(spark, corpus(1, 20)), nothing).collect()} == {"und"}
