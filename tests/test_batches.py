"""Work that batches have in common is done once for all of them."""

from pyspark.sql import functions as F

from ingestkit.plans.feeds import table_reader
from ingestkit.operators.conform import known_keys
from ingestkit.plans.statements import plan_batches


def test_batches_without_common_families_form_a_group(spark):
    files = [(n, n, None, "NB") for n in range(1, 6)] + [(11, 11, 1, "CB"), (12, 12, 1, "CB"), (13, 13, 2, "CB")]
    pending = (spark.createDataFrame(files, "meta_info_seq_id long, stmnt_id long, orgnl_stmnt_id long, stmnt_type string")
               .withColumn("update_date", F.lit(None).cast("timestamp_ntz")))
    plan, groups = plan_batches(pending, ["NB", "CB"], 2, start=3)
    assert groups == [(range(4, 7), "NB"), (range(7, 8), "CB"), (range(8, 9), "CB")]
    assert {r.meta_info_seq_id: (r.batch, r.group) for r in plan.collect()} == {
        1: (4, 4), 2: (4, 4), 3: (5, 4), 4: (5, 4), 5: (6, 4), 11: (7, 7), 13: (7, 7), 12: (8, 8)}


def test_a_feed_batch_reads_no_rows_of_other_files(spark):
    raw = spark.createDataFrame([("file:/in/a b", "1"), ("file:/in/a%20b", "1"), ("file:/in/c", "2"), ("file:/in/d", "3")], "source_file string, gstin string")
    plan = spark.createDataFrame([(1, "X", "/in/a b", 1), (2, "X", "/in/c", 2)], "gstn_l2_seq_id long, return_type string, file_path string, batch_no int")
    reader = table_reader({"X": raw}).by_batch(plan, ["X"])
    assert [sorted(map(tuple, reader(n)("X", plan).collect())) for n in (1, 2, 3)] == [
        [("file:/in/a b", "1"), ("file:/in/a%20b", "1")], [("file:/in/c", "2")], []]


def test_small_stored_lists_have_few_partitions(spark):
    pending = spark.range(50).selectExpr("id AS meta_info_seq_id", "id AS stmnt_id", "CAST(NULL AS bigint) AS orgnl_stmnt_id", "'NB' AS stmnt_type",
                                         "CAST(NULL AS timestamp_ntz) AS update_date")
    assert plan_batches(pending, ["NB"], 10)[0].rdd.getNumPartitions() < 8
    assert known_keys(spark.range(50).selectExpr("CAST(id AS string) AS pan")).rdd.getNumPartitions() < 8
