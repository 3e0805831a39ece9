"""Runs that stop or fail half-way, and the values and file names that used to be misread."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ingestkit.functions.casts import parse_decimal
from ingestkit.jobs.runs import run_statements
from ingestkit.plans.statements import LEDGER_SCHEMA, RunFolder


class Stopped(Exception):
    pass


class StoppingFolder(RunFolder):
    """Stops as a killed process would, just before the second batch updates the manifest."""

    def append(self, name, df):
        if name == "manifest_updates" and self.batch == 2:
            raise Stopped
        super().append(name, df)


def _ledger(run):
    return Counter(tuple(r) for r in run.read("ledger_appends", LEDGER_SCHEMA).drop("create_date", "update_date").collect())


def test_a_stopped_run_goes_on_without_double_rows(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    _, whole = run_statements(spark, small, ("NB",), batch_size=10, run=RunFolder(spark, f"{tmp_path}/whole"))
    with pytest.raises(Stopped):
        run_statements(spark, small, ("NB",), batch_size=10, run=StoppingFolder(spark, f"{tmp_path}/stopped"))
    _, again = run_statements(spark, small, ("NB",), batch_size=10, run=RunFolder(spark, f"{tmp_path}/stopped"))
    assert _ledger(again) == _ledger(whole) and _ledger(whole)


def test_amounts_are_rounded_once(spark):
    texts = ["9999999999999999.5", "0.0049999999999999999999", "0.005", "-1.005", "99999999999999999", "1e3", "1,000"]
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select(parse_decimal(F.col("t")).cast("string"))
    assert [r[0] for r in rows.collect()] == ["9999999999999999.50", "0.00", "0.01", "-1.01", None, "1000.00", None]
