"""Each batch works on the ledger rows of its own families only, and leaves their totals current."""

from collections import Counter

from pyspark.sql import functions as F

from ingestkit.jobs.runs import family_totals, run_statements
from ingestkit.jobs.tables import table
from ingestkit.operators.amend import file_roots
from ingestkit.operators.manifest import pending_files
from ingestkit.operators.totals import TOTAL_COLUMNS, control_totals
from ingestkit.plans.statements import LEDGER_SCHEMA, FamilyLedger, RunFolder, current_manifest


def test_totals_of_pending_families(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    state, run = run_statements(spark, small, ("NB", "CB", "DB"), batch_size=15, run=RunFolder(spark, f"{tmp_path}/run"))
    manifest, given = table(spark, small, "stmt_files"), table(spark, small, "stmt_ledger")
    roots = {r[0] for r in pending_files(manifest).select(F.coalesce("orgnl_stmnt_id", "stmnt_id")).collect()}
    family = {r.meta_info_seq_id for r in file_roots(manifest).collect() if r.root_stmnt_id in roots}
    after = {r.meta_info_seq_id: r for r in control_totals(state.view()).collect()}
    before = {r.meta_info_seq_id: r for r in control_totals(given).collect()}
    got = {r.meta_info_seq_id: r for r in family_totals(state).collect()}
    assert set(got) == family & set(after) and set(got) & set(before)
    for file, r in got.items():
        assert tuple(r[c] for c in TOTAL_COLUMNS) == tuple(after[file][c] for c in TOTAL_COLUMNS)
        old = before.get(file)
        assert (r.prev_upd_total_rec_count, r.prev_upd_total_amount) == ((old.upd_total_rec_count, old.upd_total_amount) if old else (0, 0))
    assert all(after[file] == r for file, r in before.items() if file not in family)
    # The manifest has the totals as well, those of earlier files included.
    stored = current_manifest(manifest.withColumns({c: F.lit(None).cast("bigint") for c in TOTAL_COLUMNS}), run).where("total_rec_count IS NOT NULL").collect()
    assert {r.meta_info_seq_id for r in stored} & set(before)
    assert all(r[c] == after[r.meta_info_seq_id][c] for r in stored for c in TOTAL_COLUMNS)


def test_a_family_goes_from_batch_to_batch(spark):
    plan = spark.createDataFrame([(10, 1), (20, 1), (10, 3), (30, 2)], "root_stmnt_id long, batch int")
    files = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 10)], "meta_info_seq_id long, root_stmnt_id long")
    ledger = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (3, "A"), (9, "A")], "meta_info_seq_id long, status_flag string")
    rows = lambda df: Counter((r.meta_info_seq_id, r.status_flag) for r in df.collect())
    families, types = FamilyLedger(plan, files), spark.createDataFrame([], LEDGER_SCHEMA).dtypes
    full = lambda df: df.select(*((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types))
    families.start(full(ledger))
    assert [rows(families.needed_by(n)) for n in (1, 2, 3)] == [{(1, "A"): 2, (2, "A"): 1}, {(3, "A"): 1}, {}]
    changed = families.needed_by(1).withColumn("status_flag", F.lit("I"))
    assert rows(families.hand_on(1, changed)) == {(1, "I"): 2, (2, "I"): 1}
    assert rows(families.needed_by(3)) == {(1, "I"): 2} and rows(families.finished()) == {(2, "I"): 1}
