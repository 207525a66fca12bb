"""Consecutive numbering of rows in a given order, per group, at any group size.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to
one task, so a group holding a third of the data would be processed by a
single core.  Here the rows are range-partitioned on (group, order) instead,
which splits even one huge group over many tasks; each task numbers its
slice locally, and a small table of per-slice counts (one row per task and
group) supplies the offset of each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.executors import share_library
from railyard.functions.arrays import runs


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order: list[Column | str], within: list[str] = (),
                name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... per ``within`` group in ``order``.

    ``order`` must be a total order inside each group (end it with a unique
    column), so numbers are the same on every rerun.  Null group values form
    a group of their own.  The sliced rows are checkpointed to the session's
    checkpoint folder so both reads below see the same slices.
    """
    spark = df.sparkSession
    within = list(within)
    keys = [F.col(g).asc_nulls_first() for g in within] + [_as_col(o) for o in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumns({"_num_slice": F.spark_partition_id(),
                              "_num_mono": F.monotonically_increasing_id()})
                .checkpoint(eager=True))
    counts = sliced.groupBy("_num_slice", *within).agg(
        F.count(F.lit(1)).alias("_num_n"), F.min("_num_mono").alias("_num_first"))
    before = Window.partitionBy(*within).orderBy("_num_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_num_before", F.coalesce(F.sum("_num_n").over(before), F.lit(0)))
    counts = counts.select(
        F.col("_num_slice").alias("_num_slice_c"),
        *[F.col(g).alias(f"_num_g_{i}") for i, g in enumerate(within)],
        "_num_first", "_num_before")
    cond = F.col("_num_slice") == F.col("_num_slice_c")
    for i, g in enumerate(within):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_num_g_{i}"))
    # One row per slice and group: small whenever the group count is, and
    # adaptive execution turns the join into a broadcast once it has seen it.
    joined = sliced.join(counts, cond, "inner")
    seq = (F.col("_num_before") + F.col("_num_mono") - F.col("_num_first")).cast("long")
    out = joined.withColumn(name, seq)
    return out.drop("_num_slice", "_num_mono", "_num_n", "_num_first", "_num_before",
                    "_num_slice_c", *[f"_num_g_{i}" for i in range(len(within))])


def file_split() -> Column:
    """What a file split is known by."""
    return F.concat_ws("#", "source_file", "source_split")


class SplitPlaces:
    """Counts the rows of each group in a file split, over all batches of a task."""

    def __init__(self) -> None:
        self.split, self.seen = None, np.zeros(0, np.int64)

    def following(self, splits: pa.Array, groups: pa.Array) -> pa.Array:
        """The place of each row of the next batch among those of its group in its split."""
        groups, out = groups.to_numpy(), np.empty(len(groups), np.int64)
        for start, end in runs(splits):
            if splits[start].as_py() != self.split:
                self.split, self.seen = splits[start].as_py(), np.zeros(0, np.int64)
            part = groups[start:end]
            counts = np.bincount(part, minlength=len(self.seen))
            seen = np.pad(self.seen, (0, len(counts) - len(self.seen)))
            order = np.argsort(part, kind="stable")
            out[start + order] = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            self.seen = seen + counts
        return pa.array(out)


def number_in_split(df: DataFrame, group: str, name: str = "seq") -> DataFrame:
    """Add ``name``: the place of each row among those of its group in its file split, in the order they are read.

    ``df`` comes straight from files (see ``with_source_position``); ``group`` is
    a small whole number.  Rows stay where they are.  Store the result before it
    is read twice, since splits may be cut anew.
    """
    share_library(df.sparkSession)

    @F.arrow_udf("bigint")
    def place(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        places = SplitPlaces()
        for splits, groups in batches:
            yield places.following(splits, groups)

    return df.withColumn(name, place.asNondeterministic()(file_split(), F.col(group)))


def splits_before(numbered: DataFrame, group: str, name: str) -> DataFrame:
    """For every split and group, ``name``: the rows of that group in all splits before it, in file order."""
    counts = numbered.groupBy("source_file", "source_split", group).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("source_file", "source_split").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn(name, F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
