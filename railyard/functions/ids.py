"""Identifiers: canonical UUID text, stable document ids and key partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_uuid(c: Column) -> Column:
    """Lower-case hyphenated 8-4-4-4-12 UUID text, or null when not a UUID.

    An optional leading ``urn:uuid:`` and one pair of surrounding braces are
    removed, then every hyphen; exactly 32 hex digits in any case must remain.
    """
    s = F.regexp_replace(c, r"^urn:uuid:", "")
    s = F.regexp_replace(s, r"^\{(.*)\}\z", "$1")
    s = F.lower(F.regexp_replace(s, "-", ""))
    grouped = F.concat_ws(
        "-", F.substring(s, 1, 8), F.substring(s, 9, 4), F.substring(s, 13, 4),
        F.substring(s, 17, 4), F.substring(s, 21, 12),
    )
    return F.when(s.rlike(r"^[0-9a-f]{32}\z"), grouped)


def document_id(*parts: Column) -> Column:
    """24 lower-case hex digits derived from the given position columns.

    The same parts always give the same id, so a replayed message or a rerun
    over the same source row reproduces the id instead of minting a new one.
    """
    joined = F.concat_ws("\u0001", *[p.cast("string") for p in parts])
    return F.substring(F.sha2(joined, 256), 1, 24)


def key_partition(key: Column, partitions: int) -> Column:
    """Topic partition of a text key: unsigned CRC-32 of its UTF-8 bytes modulo ``partitions``."""
    return (F.crc32(key.cast("binary")) % F.lit(partitions)).cast("int")
