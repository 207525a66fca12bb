"""Token ids as Parquet list columns that can be read row by row or column by column.

A table holds one row per document in ascending document order, with columns
`doc_id`, `slice`, `slice_start`, `n_tokens` and `tokens`. Ids are dictionary
encoded, which packs them to the bits that the vocabulary needs. Row groups are
kept small and pages carry an index, so a filter on `doc_id` reads a few pages,
and queries on the counts read no token at all.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.tokens import encoded_pieces


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode `text` of docs and write the token table to `path`, a new folder.

    Null texts count as empty and give the end id alone. Rows without a doc_id come
    first; rows that share one are all kept, next to each other. Other columns of
    docs are left out. An empty table gives an empty token table.
    """
    def encode(batches):
        number, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b, ids, at in encoded_pieces(tokenizer, batch.column(1), end_id):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(np.full(b - a, number, np.int32)),
                    pa.array(start + at[:-1]), pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))],
                    names=["doc_id", "slice", "slice_start", "n_tokens", "tokens"])
                start += int(at[-1])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, slice int, slice_start long, n_tokens long, tokens array<int>")
     .write.options(**{"compression": "zstd", "parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes,
                       "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": 1 << 20})
     .parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with `start`, the number of ids of all documents before each."""
    stored = spark.read.parquet(path)
    before = F.sum("n").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    # One row per write task, a number that the scheduler holds anyway.
    slices = (stored.groupBy("slice").agg(F.sum("n_tokens").alias("n"))
              .select("slice", F.coalesce(before, F.lit(0)).alias("before")))
    return (stored.join(F.broadcast(slices), "slice")
            .select("doc_id", (F.col("before") + F.col("slice_start")).alias("start"), "n_tokens", "tokens"))


def token_checksums(rows: DataFrame) -> DataFrame:
    """Replace `tokens` by `ids_crc32`, the crc32 of the ids as little-endian 32-bit integers."""
    def digest(batches):
        for batch in batches:
            lists = batch.column(3)
            at = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
