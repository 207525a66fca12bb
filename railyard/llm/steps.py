"""Intermediate results in the shared folder, so that a lost executor costs one step at most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.session import work_dir

BROADCAST_ROWS = 500_000


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder below `spark.checkpoint.dir` and read them back.

    The plan behind them is cut, and the planner knows the true size of what it joins next.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keyed(rows: DataFrame) -> DataFrame:
    """rows with a `row_key` that no two share, stored so that every reading sees the same; kept if there already."""
    return rows if "row_key" in rows.columns else stored(rows.withColumn("row_key", F.monotonically_increasing_id()), "keyed-rows")


def join_side(rows: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Mark short rows for joining with whole texts: sent to every executor if few, else by a merge join.

    `counted` is the stored table that bounds them, by default rows itself. With at most
    BROADCAST_ROWS rows the texts stay where they are.
    """
    few = (rows if counted is None else counted).count() <= BROADCAST_ROWS
    return F.broadcast(rows) if few else rows.hint("merge")
