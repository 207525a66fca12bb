"""Trip topic consumer, raw-file replay publisher and current vehicle positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railyard.contracts import SHIPMENT, TRIP_SCHEMA_ID, TRIP_STORED_COLUMNS
from railyard.operators.messages import POSITION, drop_empty
from railyard.operators.trips import RAW_COLUMNS, RAW_RENAMES, enrich_trips, latest_positions, with_document_id
from railyard.sinks.files import write_batch
from railyard.sources.files import csv_stream, parquet_stream
from railyard.sources.topics import topic_stream
from railyard.streaming.deliveries import first_deliveries
from railyard.streaming.runner import batch_name, decoded_batch, start


def start_trip_ingest(spark: SparkSession, topic: str, collection: str, rejects: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      schema_id: int = TRIP_SCHEMA_ID) -> StreamingQuery:
    """Consume the trip topic from the earliest offset into the trip collection.

    ``_id`` comes from the message position.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        with decoded_batch(batch, SHIPMENT, schema_id, rejects, name) as records:
            trips = with_document_id(enrich_trips(records), *[F.col(c) for c in POSITION])
            write_batch(trips.select(*TRIP_STORED_COLUMNS), collection, name)

    stream = drop_empty(topic_stream(spark, topic, checkpoint, "earliest", max_files_per_trigger)).select(*POSITION, "value")
    return start(first_deliveries(stream), ingest, checkpoint, available_now, processing_time="10 seconds")


def trip_collection(spark: SparkSession, collection: str) -> DataFrame:
    """Every stored trip of the collection."""
    return spark.read.parquet(collection).select(*TRIP_STORED_COLUMNS)


def start_trip_replay(spark: SparkSession, folder: str, topic: str, rejects: str, checkpoint: str,
                      max_files_per_trigger: int = 1, available_now: bool = True,
                      schema_id: int = TRIP_SCHEMA_ID, partitions: int = 12) -> StreamingQuery:
    """Feed raw trip files to the trip topic, a bounded number of files per micro-batch."""
    from railyard.plans.trips import publish_trip_rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_trip_rows(batch, topic, rejects, batch_name(batch, batch_id), schema_id, partitions)

    stream = csv_stream(spark, folder, RAW_COLUMNS, RAW_RENAMES, max_files_per_trigger)
    return start(stream, handle, checkpoint, available_now, processing_time="10 seconds")


def start_vehicle_positions(spark: SparkSession, trips: str, out: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the latest known position of every vehicle while trips are added to a collection.

    Spark's state holds one row per vehicle.  A batch writes the vehicles it
    has news of, so its output does not grow with the fleet.
    """
    positions = latest_positions(parquet_stream(spark, trips, max_files_per_trigger))
    return start(positions, lambda df, bid: write_batch(df, out, batch_name(df, bid)), checkpoint, available_now,
                 processing_time="10 seconds", output_mode="update")


def vehicle_positions(spark: SparkSession, out: str) -> DataFrame:
    """The latest known position of every vehicle, from all that :func:`start_vehicle_positions` wrote."""
    return latest_positions(spark.read.parquet(out).withColumn("gps_valid", F.lit(True)))
