"""Declarative descriptions of the inputs the library loads.

A statement file is validated field by field against the rules of a
``FieldSpec`` and checked for repeated keys by ``DuplicateCheck`` entries.
Feed files carry only declared types (``FeedSpec``). ``RunContext`` holds the
values a run stamps on everything it writes, so one run uses one clock.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldSpec:
    """One text field of a delimited file and the rules it must satisfy.

    Each rule is ``(parameter, error_code)`` or just an error code; a rule
    left as ``None`` is not checked. Rules are evaluated in the order
    non-digit, maximum length, exact length, required, exponent, equals
    column, allowed values, which is also the order of the codes a row gets.
    """

    name: str
    target: str
    dtype: str = "string"
    digits: int | None = None
    max_length: tuple[int, int] | None = None
    exact_length: tuple[int, int] | None = None
    required: int | None = None
    not_exponential: int | None = None
    equals_column: tuple[str, int] | None = None
    allowed_values: tuple[tuple[str, ...], int] | None = None


@dataclass(frozen=True)
class DuplicateCheck:
    """Flags every row but the first (smallest line number) sharing a key within a file.

    ``numeric`` names key columns that compare as integers when their
    trimmed text is all digits, so ``01`` and ``1`` are the same key.
    """

    code: int
    columns: tuple[str, ...]
    numeric: tuple[str, ...] = ()


@dataclass(frozen=True)
class StatementSpec:
    fields: tuple[FieldSpec, ...]
    duplicate_checks: tuple[DuplicateCheck, ...]
    corrupt_code: int
    record_key: str = "rsn"

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


# Error codes and limits of the interest-statement format (SFT-016), as the
# statement job declares them: field, target column, type, then rules.
STATEMENT_SPEC = StatementSpec(
    fields=(
        FieldSpec("rsn", "rsn", "long", digits=23, max_length=(10, 22), required=21, not_exponential=24),
        FieldSpec("fy", "fin_year_id", "int", digits=27, exact_length=(4, 26), required=102,
                  equals_column=("fin_year_id", 28)),
        FieldSpec("name", "name", max_length=(150, 30), required=29),
        FieldSpec("pan", "pan", exact_length=(10, 31), required=103),
        FieldSpec("aadhaar", "adhar_num", max_length=(15, 38), not_exponential=39),
        FieldSpec("mobile", "mobile_no", max_length=(20, 41), not_exponential=42),
        FieldSpec("email", "email_id", max_length=(100, 40)),
        FieldSpec("account_number", "acnt_num", max_length=(20, 33), required=32, not_exponential=34),
        FieldSpec("account_type", "acnt_type", max_length=(1, 36), required=35,
                  allowed_values=(("S", "T", "R", "O", "s", "t", "r", "o"), 37)),
        FieldSpec("interest", "intrst_amount", "long", digits=44, max_length=(15, 45), required=43,
                  not_exponential=46),
    ),
    duplicate_checks=(
        # 25: serial repeated; 47: same account of the same taxpayer;
        # 48: every field but the serial repeated.
        DuplicateCheck(25, ("rsn",), numeric=("rsn",)),
        DuplicateCheck(47, ("pan", "account_type", "account_number")),
        DuplicateCheck(48, ("fy", "name", "pan", "aadhaar", "mobile", "email",
                            "account_number", "account_type", "interest")),
    ),
    corrupt_code=12,
)

# Header of a statement file, in file order, and the column each maps to.
STATEMENT_HEADER = ("rsn", "FY", "Name", "PAN", "Aadhaar", "Mobile", "Email",
                    "Account Number", "Type of Account", "Interest")
STATEMENT_COLUMNS = tuple(f.name for f in STATEMENT_SPEC.fields)

# Codes of the history checks on corrections and deletions, in the order a
# row lists them: deletion differs from the original, record unknown,
# record has no active version.
CODE_DELETE_MISMATCH = 51
CODE_RECORD_UNKNOWN = 49
CODE_RECORD_INACTIVE = 50
AMENDMENT_CODE_ORDER = (CODE_DELETE_MISMATCH, CODE_RECORD_UNKNOWN, CODE_RECORD_INACTIVE)

# Reader options of the statement format: pipe-delimited with a header line,
# values may span lines, blanks around unquoted values are dropped.
STATEMENT_READER_OPTIONS = {
    "sep": "|",
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "quote": '"',
    "escape": '"',
}


@dataclass(frozen=True)
class FeedSpec:
    """A return-feed file: fields in file order with their declared types."""

    return_type: str
    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.fields)


_AMOUNT = "decimal(18,2)"

# The six return feeds and their declared field types, in file order.
FEEDS: dict[str, FeedSpec] = {
    "GSTNDT": FeedSpec("GSTNDT", (
        ("gstin_id", "string"), ("trade_nam", "string"), ("cstn_bus_sc", "string"),
        ("floor_num", "string"), ("door_num", "string"), ("bldg_nam", "string"),
        ("street_nam", "string"), ("city_nam", "string"), ("district", "string"),
        ("pin_cd", "string"), ("numadditionalplace", "string"),
        ("reg_start_dt", "date"), ("reg_end_dt", "date"))),
    "GSTNMBR": FeedSpec("GSTNMBR", (
        ("gstin_id", "string"), ("mbr_typ", "string"), ("mbr_pan_num", "string"),
        ("fst_nam", "string"), ("mid_nam", "string"), ("lst_nam", "string"))),
    "FILDTLR3B": FeedSpec("FILDTLR3B", (
        ("gstin", "string"), ("arn", "string"), ("filing_dt", "date"), ("rtn_prd", "string"),
        ("taxable31_a", "string"), ("taxable31_b", "string"), ("taxable31_c", "string"),
        ("taxable31_e", "string"), ("taxable_tover", "string"), ("tot_tover", "string"),
        ("liab_table_3", "string"), ("itc_impg", "string"), ("itc_imps", "string"),
        ("itc_oth", "string"), ("tot_liab", "string"), ("paid_by_cash", "string"),
        ("paid_by_itc", "string"), ("r3_1_c_nil_exem_taxable_amt", "string"),
        ("r3_1_1_ii_taxable", "string"), ("liab_table_3_1_1_i", "string"))),
    "FILDTLR1": FeedSpec("FILDTLR1", (
        ("gstin", "string"), ("arn", "string"), ("filing_dt", "date"), ("rtn_prd", "date"),
        ("b2b_taxable", _AMOUNT), ("b2c_l_taxable", _AMOUNT), ("b2c_s_taxable", _AMOUNT),
        ("exp_taxable", _AMOUNT), ("sez_taxable", _AMOUNT), ("de_taxable", _AMOUNT),
        ("nil_taxable", _AMOUNT), ("ngst_taxable", _AMOUNT), ("tot_tax_tover", _AMOUNT),
        ("tot_tover", _AMOUNT), ("rcm_taxable", _AMOUNT))),
    "FILDTLR1CP": FeedSpec("FILDTLR1CP", (
        ("gstin", "string"), ("rtin", "string"), ("rtn_prd", "date"), ("tot_txval", "string"),
        ("tot_igst", "string"), ("tot_cgst", "string"), ("tot_sgst", "string"),
        ("tot_cess", "string"), ("category", "string"), ("filing_month", "string"))),
    "FILDTLR1SP": FeedSpec("FILDTLR1SP", (
        ("stin", "string"), ("rtin", "string"), ("rtn_prd", "date"), ("taxable", "string"),
        ("category", "string"), ("filing_month", "int"))),
}

# Reader options of the feed format: pipe-delimited, no header, \N for NULL,
# malformed lines kept.
FEED_READER_OPTIONS = {
    "sep": "|",
    "header": "false",
    "nullValue": "\\N",
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
}

# Feed status codes: pending, loaded, write failed, file missing, file malformed.
FEED_PENDING = 2
FEED_LOADED = 0
FEED_WRITE_FAILED = 1003
FEED_MISSING = 2005
FEED_MALFORMED = 2008


@dataclass(frozen=True)
class RunContext:
    """Values one run stamps on its output: job id, user and a single clock."""

    job_id: str
    user: str
    now: datetime

    @classmethod
    def at(cls, now: datetime, user: str) -> "RunContext":
        """A run whose job id is the epoch milliseconds of ``now`` read as UTC."""
        ms = int(now.replace(tzinfo=timezone.utc).timestamp() * 1000)
        return cls(job_id=str(ms), user=user, now=now)

    def now_col(self) -> Column:
        """``now`` as a zone-less timestamp literal, independent of the session zone."""
        return F.lit(self.now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# Statement status vocabulary: pending status and stage; loaded; rejected;
# file missing or write failed; retirement request.
STATUS_PENDING, STAGE_PENDING = "U", "FVC"
STATUS_ACCEPTED, STAGE_LOADED = "A", "DPC"
STATUS_REJECTED, STAGE_REJECTED = "R", "DVF"
STAGE_FAILED = "DPF"
STAGE_RETIRE = "DMI"
MSG_NOT_FOUND = "CSV NOT FOUND AT GIVEN PATH"
MSG_REJECTED = "DATA VERIFICATION FAILED"
MSG_FEED_MALFORMED = "CSV schema error"
EVENT_TTL = 30
STATEMENT_KINDS = ("NB", "CB", "DB")
STATEMENT_SFT_CODE = "SFT-016"
