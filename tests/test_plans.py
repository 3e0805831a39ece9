"""Plan checks: the batch jobs stay on built-in expressions and equi-joins."""

import pytest

from ingestkit.jobs import batch, validation
from ingestkit.operators import quality as q
from ingestkit.operators import screen as s
from ingestkit.session import stored
from ingestkit.spec import STATEMENT_SPEC


def test_rows_are_not_shuffled_to_meet_small_stored_tables(spark, sf):
    matched = stored(validation.matched_rows(spark, sf), "test-rows")
    readable = s.drop_unreadable_files(matched, stored(s.unreadable_files(matched), "test-unreadable"))
    hashes = stored(q.repeated_hashes(readable, STATEMENT_SPEC), "test-hashes")
    duplicates = stored(q.duplicate_codes(readable, STATEMENT_SPEC, hashes), "test-duplicates")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "200KB")  # less than the rows take
    try:
        lean = q.validate_rows(readable, STATEMENT_SPEC, duplicates)
        assert "Exchange hashpartitioning" not in lean._jdf.queryExecution().executedPlan().toString()
        plain = q.validate_rows(s.drop_unreadable_files(matched), STATEMENT_SPEC)
        rows = lambda df: sorted((r.meta_info_seq_id, r.line_no, r.codes) for r in df.select("meta_info_seq_id", "line_no", "codes").collect())
        assert rows(lean) == rows(plain) and duplicates.count() > 0
    finally:
        spark.conf.set(threshold, before)
