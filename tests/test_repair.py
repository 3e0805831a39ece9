from collections import Counter

from pyspark.sql import functions as F

from ingestkit.operators.repair import COPY, NOT_ACCEPTED, repair_ledger, with_new_totals


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_rows_are_removed_with_a_reason_and_totals_follow(spark):
    # (file, rsn, pan, amount, flag, status, created)
    ledger = spark.createDataFrame([
        (1, 1, "A", 10, "Y", "A", 2), (1, 1, "A", 10, "N", "A", 1), (1, 1, "A", 11, "Y", "A", 3),  # two copies, one differs
        (1, 2, None, 5, "Y", "I", 1), (2, 1, "A", 7, "Y", "A", 1), (3, 1, "a", 9, "N", "A", 1), (4, 1, "A", 3, "Y", "A", 1)],
        "meta_info_seq_id long, rsn long, pan string, intrst_amount long, valid_pan_flag string, status_flag string, create_date long")
    ledger = ledger.withColumn("update_date", F.col("create_date"))
    manifest = spark.createDataFrame([(1, "A"), (2, "U"), (4, "A")], "meta_info_seq_id long, prcsng_status string")
    master = spark.createDataFrame([("A",), ("A",), (None,)], "pan string")
    done = repair_ledger(ledger, manifest, master)
    columns = ("meta_info_seq_id", "rsn", "intrst_amount", "valid_pan_flag", "create_date")
    assert _rows(done.ledger, *columns) == Counter([(1, 1, 10, "Y", 1), (1, 1, 11, "Y", 3), (1, 2, 5, "N", 1), (3, 1, 9, "N", 1), (4, 1, 3, "Y", 1)])
    assert _rows(done.removed, *columns, "reason") == Counter([(1, 1, 10, "Y", 2, COPY), (2, 1, 7, "Y", 1, NOT_ACCEPTED)])
    assert _rows(done.reflagged, "rsn", "old_flag", "valid_pan_flag") == Counter([(1, "N", "Y"), (2, "Y", "N")])
    after = with_new_totals(manifest, done.totals)
    assert _rows(after, "meta_info_seq_id", "total_rec_count", "total_vld_pan_amount", "upd_total_amount") == Counter(
        [(1, 3, 21, 21), (2, None, None, None), (4, None, None, None)])

    again = repair_ledger(done.ledger, after, master)
    assert _rows(again.ledger, *ledger.columns) == _rows(done.ledger, *ledger.columns)
    assert not again.removed.count() and not again.reflagged.count() and _rows(with_new_totals(after, again.totals), *after.columns) == _rows(after, *after.columns)


def test_rows_of_one_placeholder_id_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ledger = spark.createDataFrame([(i, i, "NONE", 1, "N", "A", 1, 1) for i in range(200)], "meta_info_seq_id long, rsn long, pan string, "
                                       "intrst_amount long, valid_pan_flag string, status_flag string, create_date long, update_date long")
        manifest = spark.createDataFrame([(i, "A") for i in range(200)], "meta_info_seq_id long, prcsng_status string")
        done = repair_ledger(ledger, F.broadcast(manifest), spark.createDataFrame([("A",), ("B",)], "pan string"))
        held = done.ledger.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(r["count"] for r in held) == 200 and len(held) > 1
