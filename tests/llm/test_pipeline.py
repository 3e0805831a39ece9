import os

from samples import SPACED

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts, now = {r.doc_id: r.text for r in docs.collect()}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder).persist()
        assert now.columns == docs.columns and 0 < now.count() < len(texts) or name in ("repeated passages", "benchmark passages")
    ids = corpus_pipeline.STAGES[-1][1](spark, now, folder).collect()
    assert {r.doc_id for r in ids} == {r.doc_id for r in now.collect()} and all(r.round_trip for r in ids)
    assert all(len(SPACED.findall(texts[r.doc_id])) >= 20 for r in ids)


def test_run_on_rows_with_nulls_and_repeats(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "odd")).count() > 0
