"""Starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railyard.contracts import Contract
from railyard.operators.messages import POSITION, decode_values
from railyard.sinks.files import write_batch


def start(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, processing_time: str | None = None,
          output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint.

    ``available_now`` processes what is there and stops; otherwise the query
    keeps running on a ``processing_time`` trigger.
    """
    w = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that no other query uses.

    It holds the id that Spark keeps in the query's checkpoint, so a retried
    batch has the same name, and a new query into the same target has others.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


@contextmanager
def decoded_batch(batch: DataFrame, contract: Contract, schema_id: int, rejects: str, name: str) -> Iterator[DataFrame]:
    """The records of a micro-batch of messages (``value`` and position); undecodable ones go to ``rejects``.

    The messages are stored before they are decoded.  Otherwise each task would
    keep two Python workers at once, one for the stream's state and one that decodes.
    """
    messages = batch.persist(StorageLevel.DISK_ONLY)
    decoded = decode_values(messages, contract, schema_id).persist()
    try:
        # A retried batch may find all its output written, but the stream's state must still pass over its rows.
        messages.count()
        write_batch(decoded.where(~F.col("decoded")).select(*POSITION, F.lit("malformed").alias("reason")), rejects, name)
        yield decoded.where("decoded").select(*POSITION, *contract.names)
    finally:
        decoded.unpersist()
        messages.unpersist()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
