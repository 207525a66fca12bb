"""Raw text cells: missing-value tokens, sentinels and strict number parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard.contracts import NULL_TOKENS

# An ASCII decimal number with optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity spelled inf or infinity, any case, optional sign.
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?\z"


def is_missing(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the cell is null or exactly one of the missing-value tokens."""
    return c.isNull() | c.isin(list(tokens))


def null_if_missing(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The cell text, or null when it is missing."""
    return F.when(~is_missing(c, tokens), c)


def fill_missing(c: Column, sentinel: str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The cell text, or the sentinel when it is missing."""
    return F.when(is_missing(c, tokens), F.lit(sentinel)).otherwise(c)


def restore_null(c: Column, sentinel: str) -> Column:
    """Null where the value is exactly the sentinel (case-sensitive)."""
    return F.when(c != F.lit(sentinel), c).when(c.isNull(), None)


def parse_number(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Parse a text cell as a double, nulling missing cells and junk.

    The space-trimmed text must be an ASCII decimal number (sign, point and
    exponent allowed) or inf/infinity in any case.  Everything else, NaN
    included, gives null; digit separators and type suffixes are junk.
    """
    t = F.trim(c)
    return (
        F.when(is_missing(c, tokens), F.lit(None).cast("double"))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(INFINITY_PATTERN),
              F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    )
