"""Field rules and duplicate checks on hand-built statement rows."""

import pytest
from pyspark.sql import functions as F

from ingestkit.functions import casts
from ingestkit.operators import quality as q
from ingestkit.spec import STATEMENT_COLUMNS, STATEMENT_SPEC

# A made-up valid statement row (not a real taxpayer) for a file whose year is 2023.
VALID = dict(rsn="1", fy="2023", name="Asha Rao", pan="ABCDE1234F", aadhaar="123412341234", mobile="9876543210",
             email="a@example.com", account_number="AC1", account_type="S", interest="100")

CASES = [
    ("rsn", None, [21]), ("rsn", "12345678901", [22]), ("rsn", "1E5", [23, 24]),
    ("fy", None, [26, 102]), ("fy", "20233", [26, 28]), ("fy", "20x3", [27, 28]),
    ("name", None, [29]), ("name", "a" * 151, [30]),
    ("pan", None, [31, 103]), ("pan", "A" * 11, [31]),
    ("aadhaar", "1" * 16, [38]), ("aadhaar", "9.1E+11", [39]),
    ("mobile", "1" * 21, [41]), ("mobile", "9e9", [42]),
    ("email", "a" * 101, [40]),
    ("account_number", None, [32]), ("account_number", "1" * 21, [33]), ("account_number", "12E34", [34]),
    ("account_type", None, [35, 37]), ("account_type", "SS", [36, 37]),
    ("interest", None, [43]), ("interest", "-5", [44]), ("interest", "1" * 16, [45]), ("interest", "1.5e3", [44, 46]),
    ("interest", "1@2", [44]), ("account_type", " s ", [36]), ("fy", " 2023", [26]),
]


def _frame(spark, rows):
    data = [(10, i + 2, 2023, *[r.get(c) for c in STATEMENT_COLUMNS]) for i, r in enumerate(rows)]
    schema = "meta_info_seq_id bigint, line_no int, fin_year_id int, " + ", ".join(f"{c} string" for c in STATEMENT_COLUMNS)
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("field,value,codes", CASES)
def test_field_rule_codes(spark, field, value, codes):
    row = {**VALID, field: value}
    out = q.validate_rows(_frame(spark, [row]), STATEMENT_SPEC).collect()[0]
    assert list(out["codes"]) == codes
    assert out["invalid"] == bool(codes)


def test_duplicate_checks_flag_all_but_first(spark):
    rows = [dict(VALID), {**VALID, "rsn": "01"}, {**VALID, "rsn": "1", "interest": "7"},
            {**VALID, "rsn": "2", "pan": None}, {**VALID, "rsn": "3", "pan": None}]
    flags = {(r["line_no"], r["vldtn_id"]) for r in q.flag_duplicates(_frame(spark, rows), STATEMENT_SPEC).collect()}
    # lines 3 and 4 repeat line 2's serial ('01' equals '1') and its account;
    # line 3 repeats every non-serial field of line 2; lines 5 and 6 share a NULL pan account.
    assert (3, 25) in flags and (4, 25) in flags and (2, 25) not in flags
    assert (3, 47) in flags and (4, 47) in flags and (5, 47) not in flags and (6, 47) in flags
    assert (3, 48) in flags and (4, 48) not in flags


def test_whole_number_and_decimal_casts(spark):
    df = spark.createDataFrame([(" 007 ",), ("1.5",), ("-12",), ("99999999999999999999",), (None,)], "v string")
    got = [r[0] for r in df.select(casts.parse_whole_number(F.col("v"))).collect()]
    assert got == [7, None, -12, None, None]
    amounts = spark.createDataFrame([("1.2345E+7",), ("1,000",), ("0.125",), ("-0.125",), ("1" * 17,), ("NA",)], "v string")
    got = [r[0] for r in amounts.select(casts.parse_decimal(F.col("v")).cast("string")).collect()]
    assert got == ["12345000.00", None, "0.13", "-0.13", None, None]
    dates = spark.createDataFrame([("2023-02-28",), ("2023-02-30",), ("28/02/2023",), ("072023",)], "v string")
    got = [r[0] for r in dates.select(casts.parse_iso_date(F.col("v")).cast("string")).collect()]
    assert got == ["2023-02-28", None, None, None]


def test_rows_with_one_line_number_are_told_apart(spark):
    from ingestkit.operators.quality import FILE, LINE, _compared, flag_duplicates
    from ingestkit.spec import STATEMENT_SPEC
    names = _compared(STATEMENT_SPEC)
    row = lambda file, line, value: (file, line, *[value] * len(names))
    rows = spark.createDataFrame([row(1, 1, "7"), row(1, 2, "7"), row(1, 2, "8"), row(1, 3, None), row(1, 4, None), row(2, 5, "7")],
                                 f"{FILE} long, {LINE} long, " + ", ".join(f"{n} string" for n in names))
    every = sorted(c.code for c in STATEMENT_SPEC.duplicate_checks)
    assert sorted(tuple(r) for r in flag_duplicates(rows, STATEMENT_SPEC).collect()) == [(1, n, c) for n in (2, 4) for c in every]
