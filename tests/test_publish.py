"""Published tables serve the next run, and batches of any size give the same ledger."""

from collections import Counter

from pyspark.sql import functions as F

from ingestkit.jobs.runs import run_statements
from ingestkit.jobs.tables import BATCH_RUN, STATEMENT_INBOX, table
from ingestkit.jobs.validation import ROW_COLUMNS
from ingestkit.operators.manifest import numbered, pending_files
from ingestkit.plans.publish import PublishedBuckets, PublishedTables
from ingestkit.plans.statements import LEDGER_COLUMNS, RunFolder, current_manifest, load_statements

KINDS = ("NB", "CB", "DB")


def _rows(df):
    return Counter(map(tuple, df.select(*LEDGER_COLUMNS).collect()))


def test_a_second_run_on_published_tables_changes_nothing(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    state, run = run_statements(spark, small, KINDS, batch_size=500)
    tables = PublishedTables(spark, f"{tmp_path}/published", buckets=4)
    assert tables.latest() == 0
    assert tables.publish(state.view(), current_manifest(table(spark, small, "stmt_files"), run)) == 1
    first = _rows(tables.ledger())
    assert first == _rows(state.view()) and first
    split = tables.ledger().where("root_stmnt_id IS NOT NULL").groupBy("root_stmnt_id").agg(F.count_distinct("bucket").alias("n"))
    assert split.where("n > 1").count() == 0
    assert pending_files(tables.manifest()).count() == 0

    again = RunFolder(spark, f"{tmp_path}/again")
    state = load_statements(KINDS, tables.manifest(), table(spark, small, "stmt_rows").select(*ROW_COLUMNS), tables.ledger(),
                            table(spark, small, "pan_master"), BATCH_RUN, STATEMENT_INBOX, again, 500)
    assert tables.publish(state.view(), current_manifest(tables.manifest(), again)) == 2
    assert _rows(tables.ledger()) == first


def test_places_go_on_across_tasks(spark):
    files = spark.range(1, 1001).select(
        F.when(F.col("id") % 10 == 0, "CB").otherwise("NB").alias("stmnt_type"), F.col("id").alias("meta_info_seq_id"),
        F.when(F.col("id") % 7 != 0, F.timestamp_seconds(F.col("id") % 13)).alias("update_date"))
    got = {(r.stmnt_type, r.meta_info_seq_id): r.place for r in numbered(files, ["stmnt_type"], "place").collect()}
    want = {}
    for kind in ("NB", "CB"):
        ids = [i for i in range(1, 1001) if (i % 10 == 0) == (kind == "CB")]
        for place, i in enumerate(sorted(ids, key=lambda i: (i % 7 == 0, i % 13 if i % 7 else 0, i)), 1):
            want[kind, i] = place
    assert got == want


def test_only_changed_buckets_get_new_files(spark, tmp_path):
    files = spark.createDataFrame([(1, 10, None, "NB"), (2, 11, None, "NB"), (3, 12, 10, "DB"), (4, 14, None, "NB")],
                                  "meta_info_seq_id long, stmnt_id long, orgnl_stmnt_id long, stmnt_type string")
    table = lambda rows: spark.createDataFrame(rows, "meta_info_seq_id long, rsn long, status_flag string")
    tables = PublishedBuckets(spark, f"{tmp_path}/buckets", buckets=4)
    content = lambda: Counter((r.bucket, r.version, r.meta_info_seq_id, r.status_flag) for r in tables.ledger().collect())
    written = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "buckets" / "ledger").rglob("*.parquet")}
    given = [(1, 1, "A"), (2, 1, "A"), (2, 1, "A"), (4, 1, "A"), (9, None, None)]
    assert tables.latest() == 0 and tables.publish(table(given), files) == 1
    first, before = content(), written()
    assert first == {(2, 1, 1, "A"): 1, (3, 1, 2, "A"): 2, (2, 1, 4, "A"): 1, (-1, 1, 9, None): 1}
    family = files.where("meta_info_seq_id IN (1, 2, 3)").select("meta_info_seq_id")
    assert tables.publish(table([(1, 1, "I"), (3, 1, "I"), (2, 1, "A"), (2, 1, "A")]), files, family) == 2
    assert content() == {(2, 2, 1, "I"): 1, (2, 2, 3, "I"): 1, (2, 2, 4, "A"): 1, (3, 1, 2, "A"): 2, (-1, 1, 9, None): 1}
    assert before.items() <= written().items()
    # The same rows again, and one copy fewer.
    assert tables.publish(table([(2, 1, "A"), (2, 1, "A")]), files, files.where("meta_info_seq_id = 2")) == 0
    assert tables.publish(table([(2, 1, "A")]), files, files.where("meta_info_seq_id = 2")) == 3
    assert content()[3, 3, 2, "A"] == 1
    # A bucket without rows any more.
    assert tables.publish(table([]), files, files.where("meta_info_seq_id = 2")) == 4 and not [k for k in content() if k[0] == 3]
