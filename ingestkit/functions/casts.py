"""Text-to-type conversions that never raise.

Raw files are read as text; these turn text into typed values and give NULL
for anything that does not parse, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_OR_EXPONENT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_whole_number(c: Column, dtype: str = "bigint") -> Column:
    """An optionally signed whole number, edge spaces ignored; NULL if malformed or too large."""
    t = F.trim(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


def parse_iso_date(c: Column) -> Column:
    """Text of the form yyyy-mm-dd naming a real calendar date, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """A plain or exponent-form number rounded half away from zero to ``scale`` places.

    Grouping commas and anything else that is not a number give NULL, as do
    values with more than ``precision - scale`` digits before the point.
    """
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_OR_EXPONENT), t.try_cast(f"decimal({precision},{scale})"))


def cast_text(c: Column, dtype: str) -> Column:
    """Casts raw text to a declared type name (case-insensitive), NULL when it does not parse."""
    d = dtype.strip().lower()
    if d in ("string", "text"):
        return c
    if d in ("int", "integer"):
        return parse_whole_number(c, "int")
    if d == "long":
        return parse_whole_number(c, "bigint")
    if d == "short":
        return parse_whole_number(c, "smallint")
    if d == "date":
        return parse_iso_date(c)
    if d.startswith("decimal"):
        inside = d[len("decimal"):].strip("() ")
        parts = [int(p) for p in inside.split(",") if p.strip()] if inside else []
        p = parts[0] if parts else 10
        s = parts[1] if len(parts) > 1 else 0
        return parse_decimal(c, p, s)
    if d in ("float", "double", "boolean", "timestamp"):
        return F.trim(c).try_cast(d)
    raise ValueError(f"unsupported field type: {dtype}")
