"""Row validation: per-field rules and per-file uniqueness checks.

Every rule is evaluated, so one value can earn several codes. A row's codes
are collected in a fixed order (by field, then by rule, then the duplicate
checks) into one array; the row is invalid when the array is not empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.functions import rules
from ingestkit.spec import DuplicateCheck, FieldSpec, StatementSpec

FILE, LINE = "meta_info_seq_id", "line_no"


def field_rule_codes(spec: StatementSpec) -> list[Column]:
    """One ``when(violated, code)`` Column per declared rule, in code order."""
    out: list[Column] = []
    for f in spec.fields:
        out.extend(_rules_of(f))
    return out


def _rules_of(f: FieldSpec) -> list[Column]:
    c = F.col(f.name)
    checks: list[tuple[Column, int]] = []
    if f.digits is not None:
        checks.append((rules.has_non_digit(c), f.digits))
    if f.max_length is not None:
        checks.append((rules.longer_than(c, f.max_length[0]), f.max_length[1]))
    if f.exact_length is not None:
        checks.append((rules.not_exact_length(c, f.exact_length[0]), f.exact_length[1]))
    if f.required is not None:
        checks.append((rules.is_missing(c), f.required))
    if f.not_exponential is not None:
        checks.append((rules.is_exponential(c), f.not_exponential))
    if f.equals_column is not None:
        checks.append((rules.differs_from(c, F.col(f.equals_column[0])), f.equals_column[1]))
    if f.allowed_values is not None:
        checks.append((rules.not_allowed(c, f.allowed_values[0]), f.allowed_values[1]))
    return [F.when(violated, F.lit(code)) for violated, code in checks]


def field_codes(spec: StatementSpec) -> Column:
    return F.array_compact(F.array(*field_rule_codes(spec)).cast("array<int>"))


def _key_columns(check: DuplicateCheck) -> list[Column]:
    """Key of a check. A numeric column contributes (is-number, canonical text):
    all-digit values compare as integers, anything else as exact text."""
    cols: list[Column] = []
    for name in check.columns:
        c = F.col(name)
        if name in check.numeric:
            t = F.trim(c)
            is_num = t.rlike(r"^[0-9]+\z")
            canon = F.when(is_num, F.regexp_replace(t, "^0+(?=[0-9])", "")).otherwise(c)
            cols += [is_num.alias(f"k_{name}_num"), canon.alias(f"k_{name}")]
        else:
            cols.append(c.alias(f"k_{name}"))
    return cols


def _compared(spec: StatementSpec) -> list[str]:
    return sorted({name for c in spec.duplicate_checks for name in c.columns} - {FILE, LINE})


def _row_digest(spec: StatementSpec) -> Column:
    """Tells apart rows of one file that carry the same line number."""
    return F.xxhash64(*[x for name in _compared(spec) for x in (F.col(name).isNull(), F.col(name))])


def _keyed_lines(rows: DataFrame, spec: StatementSpec) -> DataFrame:
    """A narrow table with a row per line and check."""
    checks = F.array(*[F.struct(F.lit(c.code).cast("int").alias("code"), F.array(*[k.cast("string") for k in _key_columns(c)]).alias("key"))
                       for c in spec.duplicate_checks])
    return rows.select(FILE, LINE, _row_digest(spec).alias("_digest"), F.explode(checks).alias("k")).select(FILE, LINE, "_digest", "k.*")


def repeated_hashes(rows: DataFrame, spec: StatementSpec) -> DataFrame:
    """File and ``_hash`` of all keys that may be on several lines: every repeated key, and rarely another one."""
    hashed = _keyed_lines(rows, spec).select(FILE, LINE, F.xxhash64("code", "key").alias("_hash"))
    return (hashed.groupBy(FILE, "_hash").agg(F.min(LINE).alias("_first"), F.max(LINE).alias("_last"))
            .where(F.col("_last") > F.col("_first")).select(FILE, "_hash"))


def duplicate_codes(rows: DataFrame, spec: StatementSpec, hashes: DataFrame | None = None) -> DataFrame:
    """The rows that repeat a key of an earlier line of their file: file, line, digest and ``dup_codes``.

    All checks share one narrow table. Keys are grouped, not windowed: partial aggregation
    runs before the shuffle, so a key held by a third of all rows is still split across tasks.
    With ``hashes``, the stored result of ``repeated_hashes``, only keys with these are compared.
    """
    keyed = _keyed_lines(rows, spec)
    if hashes is not None:
        keyed = keyed.withColumn("_hash", F.xxhash64("code", "key")).join(hashes, [FILE, "_hash"], "left_semi").drop("_hash")
    repeated = (keyed.groupBy(FILE, "code", "key").agg(F.min(LINE).alias("_first"), F.max(LINE).alias("_last"))
                .where(F.col("_last") > F.col("_first")).drop("_last"))
    return (keyed.join(repeated, [FILE, "code", "key"]).where(F.col(LINE) > F.col("_first"))
            .groupBy(FILE, LINE, "_digest").agg(F.collect_set("code").alias("dup_codes")))


def flag_duplicates(rows: DataFrame, spec: StatementSpec) -> DataFrame:
    """One row per (flagged row, duplicate code)."""
    return (_with_duplicate_codes(rows.select(FILE, LINE, *_compared(spec)), spec)
            .select(FILE, LINE, F.explode("dup_codes").alias("vldtn_id")))


def _with_duplicate_codes(rows: DataFrame, spec: StatementSpec, duplicates: DataFrame | None = None) -> DataFrame:
    """Adds ``dup_codes``, null for most rows. The full rows take part in this one join only."""
    return (rows.withColumn("_digest", _row_digest(spec))
            .join(duplicate_codes(rows, spec) if duplicates is None else duplicates, [FILE, LINE, "_digest"], "left").select(*rows.columns, "dup_codes"))


def validate_rows(rows: DataFrame, spec: StatementSpec, duplicates: DataFrame | None = None) -> DataFrame:
    """All input rows, valid ones included, with ``codes`` (ordered, each once) and ``invalid``.

    ``rows`` are readable rows carrying the raw text fields and the file's
    ``fin_year_id``. ``duplicates`` is what ``duplicate_codes`` gives, if that is stored already.
    """
    dup_codes = [F.when(F.array_contains("dup_codes", c.code), F.lit(c.code)) for c in spec.duplicate_checks]
    codes = F.array_compact(F.array(*field_rule_codes(spec), *dup_codes).cast("array<int>"))
    return _with_duplicate_codes(rows, spec, duplicates).withColumn("codes", codes).drop("dup_codes").withColumn("invalid", F.size("codes") > 0)


def field_rule_violations(rows: DataFrame, spec: StatementSpec) -> DataFrame:
    """One row per (row, broken field rule); no shuffle at all."""
    return (rows.select(FILE, LINE, F.explode(field_codes(spec)).alias("vldtn_id")))


def explode_violations(validated: DataFrame) -> DataFrame:
    """One row per invalid row and code; a valid row has no codes and yields nothing."""
    return validated.select(FILE, LINE, F.explode("codes").alias("vldtn_id"))


def violation_counts(violations: DataFrame) -> DataFrame:
    """Violations per file and code."""
    return (violations.groupBy(FILE, "vldtn_id").agg(F.count(F.lit(1)).alias("rec_count")))
