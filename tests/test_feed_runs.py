"""Feed runs by date and in batches, from tables and from files, also when they stop or fail half-way."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ingestkit.jobs import feeds as jobs
from ingestkit.jobs.tables import BATCH_RUN, table
from ingestkit.operators.manifest import pending_feed_files
from ingestkit.plans.feeds import FeedTables, load_feeds, load_feeds_by_date, table_reader


class Stopped(Exception):
    pass


class StoppingTables(FeedTables):
    """Fails at one write: ``table`` of the second batch."""

    def __init__(self, spark, path, table):
        super().__init__(spark, path)
        self.table = table

    def write(self, name, run, batch, df):
        if name == self.table and batch == 2:
            raise Stopped("no space left")
        super().write(name, run, batch, df)

    def write_batches(self, name, places, df):
        if name == self.table:
            super().write_batches(name, places.where("run < '1743465600000-2025'"), df)
            raise Stopped("no space left")
        super().write_batches(name, places, df)


@pytest.fixture
def inputs(spark, sf):
    raw = {t: table(spark, sf, name).persist() for t, name in jobs.RAW_TABLES.items()}
    return table(spark, sf, "feed_requests"), table(spark, sf, "feed_files"), raw


def _content(tables, files):
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    return [rows(tables.rows(t)) for t in jobs.RAW_TABLES] + [rows(tables.events()), rows(tables.files(files))]


def test_batches_and_stops_do_not_change_the_result(spark, inputs, tmp_path):
    requests, files, raw = inputs
    load = lambda tables, size: load_feeds(requests, files, table_reader(raw), BATCH_RUN, tables, tuple(raw), batch_size=size)
    whole, stopped = FeedTables(spark, f"{tmp_path}/whole"), f"{tmp_path}/stopped"
    load(whole, 1000)
    want = _content(whole, files)
    with pytest.raises(Stopped):
        load(StoppingTables(spark, stopped, "feed_updates"), 6)
    half = _content(FeedTables(spark, stopped), files)
    assert all(sum(x.values()) < sum(y.values()) and not x - y for x, y in zip(half[:4], want[:4]))
    load(FeedTables(spark, stopped), 6)
    load(FeedTables(spark, stopped), 6)
    assert _content(FeedTables(spark, stopped), files) == want and all(want)
    # One status per pending file, found by counting the raw rows.
    pending = pending_feed_files(requests, files, tuple(raw)).collect()
    seen = {t: {} for t in raw}
    for t, df in raw.items():
        for r in df.select("source_file", "bad_line").collect():
            seen[t].setdefault(r.source_file[5:].replace("%20", " "), []).append(r.bad_line is not None)
    status = lambda marks: (2005, 0) if marks is None else (2008, 0) if any(marks) else (0, len(marks))
    assert {r.gstn_l2_seq_id: (r.process_status, r.td_counts) for r in whole.updates().collect()} == {
        p.gstn_l2_seq_id: status(seen[p.return_type].get(p.file_path)) for p in pending}


def test_runs_by_date_share_their_steps(spark, inputs, tmp_path):
    requests, files, raw = inputs
    reads, read = [], table_reader(raw)
    counted = lambda return_type, own: reads.append(return_type) or read(return_type, own)
    whole, path = FeedTables(spark, f"{tmp_path}/whole"), f"{tmp_path}/dated"
    load_feeds(requests, files, read, BATCH_RUN, whole, tuple(raw))
    with pytest.raises(Stopped):
        load_feeds_by_date(requests, files, counted, BATCH_RUN, StoppingTables(spark, path, "feed_updates"), tuple(raw), 1)
    assert sorted(reads) == sorted(raw)
    tables = FeedTables(spark, path)
    half = tables.updates().count()
    for _ in range(2):
        load_feeds_by_date(requests, files, counted, BATCH_RUN, tables, tuple(raw), 1)
    assert len(reads) <= 2 * len(raw) and 0 < half < tables.updates().count()
    assert _content(tables, files) == _content(whole, files)
    dates = {r.gstn_l1_seq_id: r.req_date for r in requests.collect()}
    day = {r.gstn_l2_seq_id: dates.get(r.gstn_l1_seq_id) for r in files.collect()}
    placed = tables.updates().collect()
    assert all(r.run == f"{BATCH_RUN.job_id}-{day[r.gstn_l2_seq_id] or 'undated'}" for r in placed)
    assert len({(r.run, r.batch) for r in placed}) > len({r.run for r in placed}) > 1


def test_a_failed_write_is_recorded_and_loads_nothing(spark, inputs, tmp_path):
    requests, files, raw = inputs
    tables = StoppingTables(spark, str(tmp_path), "GSTNMBR")
    with pytest.raises(Stopped):
        load_feeds(requests, files, table_reader(raw), BATCH_RUN, tables, ("GSTNDT", "GSTNMBR"), batch_size=5)
    failed = tables.events().where("process_status = 1003")
    assert {r.status_desc for r in failed.collect()} == {"no space left"} and {r.file_type for r in failed.collect()} == {"GSTNDT", "GSTNMBR"}
    ids = {r.gstn_l2_seq_id for r in failed.collect()}
    assert ids == {r.gstn_l2_seq_id for r in tables.files(files).where("process_status = 1003").collect()} - {
        r.gstn_l2_seq_id for r in files.where("process_status = 1003").collect()}
    assert not ids & {r.gstn_l2_seq_id for r in tables.rows("GSTNDT").collect()}


def test_one_date_in_small_batches(spark, inputs, sf):
    requests, files, raw = inputs
    got = jobs.feed_batches_by_request_date(spark, sf).collect()
    dates = {r.gstn_l1_seq_id: r.req_date for r in requests.collect()}
    by_date = {}
    for r in pending_feed_files(requests, files, tuple(raw)).collect():
        by_date.setdefault(dates[r.gstn_l1_seq_id], []).append(r)
    most = min((d for d in by_date if d), key=lambda d: (-len(by_date[d]), d))
    want = {}
    for t in raw:
        queue = sorted((r for r in by_date[most] if r.return_type == t), key=lambda r: (r.updated_date is None, r.updated_date, r.gstn_l2_seq_id))
        want |= {r.gstn_l2_seq_id: (t, i // 2 + 1) for i, r in enumerate(queue)}
    assert {r.gstn_l2_seq_id: (r.return_type, r.batch_no) for r in got} == want and len(got) == len(want)


def test_files_give_the_rows_of_the_tables(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    requests, files = table(spark, small, "feed_requests"), table(spark, small, "feed_files")
    raw = {t: table(spark, small, name) for t, name in jobs.RAW_TABLES.items()}
    field = lambda x: r"\N" if x is None else '"' + x.replace('"', '""') + '"' if any(c in x for c in '|"\n\r') else x
    for df in raw.values():
        texts = {}
        for r in df.collect():
            texts.setdefault(r.source_file[5:].replace("%20", " "), []).append(
                "|".join(map(field, r[1:-1])) if r.bad_line is None else r.bad_line.replace("\n", " ").replace("\r", " "))
        for name, lines in texts.items():
            path = tmp_path / name.lstrip("/")
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join(lines) + "\n", newline="")
    got = jobs.load_feed_inbox(spark, small, str(tmp_path), batch_size=1)
    tables = FeedTables(spark, f"{tmp_path}/tables")
    load_feeds(requests, files, table_reader(raw), BATCH_RUN, tables, tuple(raw))
    ids = lambda df: Counter(r.gstn_l2_seq_id for r in df.select("gstn_l2_seq_id").collect())
    assert ids(got) == sum((ids(tables.rows(t)) for t in raw), Counter()) and got.count()
    own = lambda df, *names: Counter(tuple(r) for r in df.select("gstn_l2_seq_id", *names).collect())
    for t, names, given in (("GSTNDT", ("trade_nam", "reg_start_dt"), ("trade_nam", "reg_start_dt")), ("GSTNMBR", ("gstin", "mbr_pan_num"), ("gstin_id", "mbr_pan_num")),
                            ("FILDTLR1", ("gstin", "filing_dt", "tot_tover"), ("gstin", "filing_dt", "tot_tover"))):
        plain = tables.rows(t).select("gstn_l2_seq_id", *(F.nullif(F.col(c), F.lit("")).alias(c) if "_dt" not in c and "tot" not in c else F.col(c) for c in given))
        assert own(got.where(F.col("return_type") == t), *names) == own(plain, *given)
