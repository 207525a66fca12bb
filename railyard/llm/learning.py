"""Choosing the rows that classifiers learn from and are tested on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept for testing: its id's crc32 is a multiple of `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, limit: int) -> DataFrame:
    """At most `limit` rows of each class, chosen by a hash of doc_id and so the same in every run.

    Each of many parts of a class gives its own first rows, so that no task ranks a whole class.
    """
    def first(rows: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("_mark", "doc_id")
        return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= limit).drop("_rank")

    marked = rows.withColumn("_mark", F.xxhash64("doc_id")).withColumn("_part", F.pmod("_mark", F.lit(PARTS)))
    return first(first(marked, label, "_part"), label).drop("_mark", "_part")
