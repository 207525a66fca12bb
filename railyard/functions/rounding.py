"""Exact decimal rounding of binary doubles and the 4-byte float wire price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def round2(x: Column) -> Column:
    """Round a double to 2 decimals the way the exact binary value dictates.

    ``x * 100`` is itself rounded, so its fractional part can look like an
    exact half when the true product is slightly above or below it.  The
    rounding error of the product is recovered with Dekker's exact
    multiplication (split ``x`` into high and low halves); a half is then
    resolved by the sign of that error, and a true half goes to the even
    digit.  Values of 1e15 and beyond have no hundredths to round and, like
    non-finite values, are returned unchanged.
    """
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    err = (hi * F.lit(100.0) - p) + (x - hi) * F.lit(100.0)
    fl = F.floor(p).cast("double")
    frac = p - fl
    rounded = (
        F.when((frac == 0.5) & (err > 0), fl + 1.0)
        .when((frac == 0.5) & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(1e15))
    return F.when(finite, rounded / F.lit(100.0)).otherwise(x)


def wire_float(price: Column) -> Column:
    """A decimal price as it reads back after crossing the wire as a 4-byte float."""
    return price.cast("double").cast("float").cast("double")
