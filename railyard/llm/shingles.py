"""Word shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


def words(text: Column, between: str = BLANKS) -> Column:
    """The lower-cased words of a text, split at the pattern `between`; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), between), lambda w: w != "")


def word_hashes(text: Column, between: str = BLANKS) -> Column:
    """One 64-bit hash for each word."""
    return F.transform(words(text, between), lambda w: F.xxhash64(w))


def shingle_hashes(hashes: Column, size: int) -> Column:
    """One hash for each run of `size` words, in order; none for a text of fewer words.

    `hashes` should be a stored column: its elements are looked up for each run.
    """
    runs = F.slice(hashes, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
    return F.transform(runs, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, size)]))
