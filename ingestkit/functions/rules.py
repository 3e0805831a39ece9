"""Per-field quality rules as Column predicates.

Each function returns a boolean Column that is true when the value breaks
the rule; NULL means "no violation". NULL handling differs by rule on
purpose: length-exact, required and allowed-values fail a NULL, the others
let it pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ingestkit.functions.casts import parse_whole_number

# A whole value in scientific notation: optional sign, digits, optional
# fraction, e or E, optional sign, digits.
EXPONENT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\z"


def has_non_digit(c: Column) -> Column:
    """The value without edge spaces holds a character other than 0-9 (NULL and empty pass)."""
    return F.trim(c).rlike("[^0-9]")


def longer_than(c: Column, n: int) -> Column:
    return F.length(c) > F.lit(n)


def not_exact_length(c: Column, n: int) -> Column:
    """Length differs from ``n``; a NULL value fails."""
    return ~F.length(c).eqNullSafe(F.lit(n))


def is_missing(c: Column) -> Column:
    return c.isNull()


def is_exponential(c: Column) -> Column:
    return c.rlike(EXPONENT_PATTERN)


def differs_from(c: Column, other: Column) -> Column:
    """A non-NULL value that is not a whole number equal to ``other``."""
    return c.isNotNull() & ~F.coalesce(parse_whole_number(c, "bigint") == other, F.lit(False))


def not_allowed(c: Column, values: tuple[str, ...]) -> Column:
    """The trimmed value is not one of ``values`` (case matters); NULL fails."""
    return ~F.coalesce(F.trim(c).isin(list(values)), F.lit(False))
