"""Idempotent file outputs.

Streaming micro-batches and retried polls write under a name fixed by the
batch (``batch_id=N``), replacing only their own folder, so a retried batch
replaces its earlier attempt instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.sources.files import path_exists

BROADCAST_ROWS = 200_000


def write_batch(df: DataFrame, folder: str, batch_id: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` to ``folder/batch_id=<batch_id>`` once.

    No two queries or loads into one folder may use the same name.  A batch's rows are fixed by its input (the same offsets or the same
    files), so a folder that already committed is kept as it is; an attempt
    that died before committing is replaced.
    """
    target = f"{folder}/batch_id={batch_id}"
    if not is_committed(df.sparkSession, target):
        df.write.mode("overwrite").format(fmt).options(**options).save(target)
    return target


def is_committed(spark: SparkSession, target: str) -> bool:
    """True when a finished write left its success marker in ``target``."""
    return path_exists(spark, f"{target}/_SUCCESS")


def read_batches(spark: SparkSession, folder: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All batches written under ``folder``, with their ``batch_id`` column."""
    if not path_exists(spark, folder):
        if schema is None:
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], schema)
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(folder)


def if_few(rows: DataFrame) -> DataFrame:
    """Send short rows to every task of a join, unless there are many of them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, so several outputs share one computation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
