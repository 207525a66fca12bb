"""Rankings kept current while trips stream into the collection.

The per-group totals are a checkpointed streaming aggregation (the state
store holds one row per supplier, route or market type, so state grows with
the number of groups, not with the trips).  Every micro-batch writes the
complete totals with the time; the ranking is a bounded top-k over the
newest ones.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railyard.operators import analytics as A
from railyard.sinks.files import write_batch
from railyard.sources.files import parquet_stream
from railyard.streaming.runner import batch_name, start

TOTALS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "suppliers": (A.supplier_totals, A.rank_suppliers),
    "routes": (A.route_totals, A.rank_routes),
    "fleet": (A.fleet_totals, A.rank_fleet),
}


def start_totals(spark: SparkSession, kind: str, trips: str, out: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streaming totals of one ranking over a stored-trip folder or file."""
    totals, _ = TOTALS[kind]
    agg = totals(parquet_stream(spark, trips, max_files_per_trigger))

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df.withColumn("written_at", F.lit(datetime.now())), out, batch_name(df, batch_id))

    return start(agg, write, checkpoint, available_now, processing_time="10 seconds", output_mode="complete")


def current_ranking(spark: SparkSession, kind: str, out: str) -> DataFrame:
    """The ranking over the newest complete totals written by the stream."""
    _, rank = TOTALS[kind]
    totals = spark.read.parquet(out)
    newest = totals.agg(F.max("written_at").alias("written_at"))
    return rank(totals.join(F.broadcast(newest), "written_at"))
