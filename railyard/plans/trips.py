"""Trip jobs: raw trip rows to conformed records, topic messages and stored trips, plus analytics."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.contracts import SHIPMENT, SHIPMENT_VERSIONS, TRIP_SCHEMA_ID, TRIP_STORED_COLUMNS, TRIP_TOPIC, Contract
from railyard.functions.cells import parse_number
from railyard.functions.ids import document_id, key_partition
from railyard.operators import analytics as A
from railyard.operators import journeys as J
from railyard.operators.messages import POSITION as MESSAGE
from railyard.operators.messages import decode_values, drop_empty, encode_messages, frame_schema_id
from railyard.operators.numbering import number_rows
from railyard.operators.trips import (RAW_COLUMNS, RAW_RENAMES, conform, enrich_trips, missing_start, prepare_trips,
                                      refused_rows, repair_starts, with_document_id)
from railyard.session import work_dir
from railyard.sinks import loads
from railyard.sinks.files import is_committed, materialize, read_batches, write_batch
from railyard.sinks.topics import PLACE, delivery_report, publish, read_topic
from railyard.sources.files import csv_rows, file_versions, table_scan, with_source_position
from railyard.streaming import rankings as R
from railyard.streaming import trips as S
from railyard.streaming.runner import run_to_end

POSITION = ["source_file", "source_row"]
SOURCE = [*POSITION, "source_version"]
PARTITIONS = 12


def raw_trip_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trip file rows (every cell text) with their source file and row."""
    return with_source_position(table_scan(spark, f"{tables}/trip_csv_rows.parquet"))


def stored_trips(spark: SparkSession, tables: str) -> DataFrame:
    return table_scan(spark, f"{tables}/trip_store.parquet")


# ------------------------------------------------------------ conforming

def conformed_trips(spark: SparkSession, tables: str, reject_dir: str | None = None) -> DataFrame:
    """Raw trip rows conformed to the shipment contract; refused rows go to a reject table."""
    good, rejects = prepare_trips(raw_trip_rows(spark, tables))
    rejects.write.mode("overwrite").parquet(reject_dir or work_dir(spark, "trip-rejects"))
    return good


def refused_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trip rows the contract refuses, with the reason, for repair and resend."""
    _, rejects = prepare_trips(table_scan(spark, f"{tables}/trip_csv_rows.parquet"))
    return rejects


def parsed_trip_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Distance and current coordinates of raw rows as numbers, before any filling."""
    raw = table_scan(spark, f"{tables}/trip_csv_rows.parquet")
    return raw.select(
        "BookingID",
        parse_number(F.col("TRANSPORTATION_DISTANCE_IN_KM")).alias("distance_km"),
        parse_number(F.col("Curr_lat")).alias("lat"),
        parse_number(F.col("Curr_lon")).alias("lon"),
    )


def enriched_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Conformed trips turned into stored-trip records (nulls restored, GPS flag, status)."""
    good, _ = prepare_trips(table_scan(spark, f"{tables}/trip_csv_rows.parquet"))
    return enrich_trips(good)


# -------------------------------------------------------------- ingesting

def ingest_trip_rows(raw: DataFrame, collection_dir: str, reject_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Load raw trip rows (with source positions) into a trip collection.

    Conform, reject, enrich, and give each trip a stable ``_id`` from its
    source file and row.  Only files that are new or changed since they were
    loaded are stored, a changed one in place of its earlier trips, so a rerun
    adds nothing.  ``files`` lists the files behind ``raw`` if that is cheaper
    than reading them from it.  Returns the whole collection.
    """
    spark = raw.sparkSession
    files = raw if files is None else files
    good, rejects = prepare_trips(raw, keep=SOURCE)
    trips = with_document_id(enrich_trips(good), F.col("source_file"), F.col("source_row"))
    for rows, folder in ((rejects, reject_dir), (trips.select(*TRIP_STORED_COLUMNS, *loads.FILE), collection_dir)):
        due = loads.files_to_load(spark, files, folder)
        if load := loads.load_name(due):
            loads.write_load(rows, due, folder, load)
    return loads.loaded_rows(spark, collection_dir).select(*TRIP_STORED_COLUMNS)


def ingest_trip_folder(spark: SparkSession, folder: str, collection_dir: str, reject_dir: str) -> DataFrame:
    """Load the new and changed CSV files of a growing folder; see :func:`ingest_trip_rows`."""
    files = file_versions(spark, folder)
    due = loads.files_to_load(spark, files, collection_dir).union(loads.files_to_load(spark, files, reject_dir))
    oldest = due.agg(F.min(F.split("source_version", "-")[0].cast("long"))).first()[0]
    if oldest is None:
        return loads.loaded_rows(spark, collection_dir).select(*TRIP_STORED_COLUMNS)
    # Files older than every due one are not even opened.
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    after = datetime.fromtimestamp(oldest // 1_000_000 - 2, zone).strftime("%Y-%m-%dT%H:%M:%S")
    raw = csv_rows(spark, folder, RAW_COLUMNS, RAW_RENAMES, after)
    return ingest_trip_rows(raw, collection_dir, reject_dir, files)


def trip_rejects(spark: SparkSession, reject_dir: str) -> DataFrame:
    """Every refused row of the loaded files, with the reason."""
    return loads.loaded_rows(spark, reject_dir).select("BookingID", "vehicle_no", "supplierID", "reason")


def ingested_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trip rows loaded into a fresh trip collection."""
    root = work_dir(spark, "trip-ingest")
    return ingest_trip_rows(raw_trip_rows(spark, tables), f"{root}/trips", f"{root}/rejects",
                            file_versions(spark, f"{tables}/trip_csv_rows.parquet"))


def route_delay_from_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trip rows end to end into the route delay ranking, in one lazy plan."""
    good, _ = prepare_trips(table_scan(spark, f"{tables}/trip_csv_rows.parquet"))
    return A.route_delay_intensity(enrich_trips(good))


# ------------------------------------------------------------- messaging

def trip_messages(good: DataFrame, schema_id: int = TRIP_SCHEMA_ID,
                  partitions: int = PARTITIONS) -> DataFrame:
    """Conformed trips as keyed, framed messages; the key is the filled vehicle number."""
    return encode_messages(good, SHIPMENT, schema_id, F.col("vehicle_no"), partitions)


def publish_trip_rows(raw: DataFrame, topic_dir: str, reject_dir: str, batch_name: str,
                      schema_id: int = TRIP_SCHEMA_ID, partitions: int = PARTITIONS,
                      contract: Contract = SHIPMENT) -> DataFrame:
    """Publish raw trip rows (with source positions) to a trip topic folder.

    Rejected rows go to the reject folder, whole, so that they can be repaired;
    messages keep source-row order within each partition.  Returns the stored messages.
    """
    write_batch(refused_rows(raw), reject_dir, batch_name)
    return _publish(raw.where(~missing_start(raw)), topic_dir, batch_name, schema_id, partitions, contract)


def _publish(raw: DataFrame, topic_dir: str, batch_name: str, schema_id: int, partitions: int,
             contract: Contract = SHIPMENT) -> DataFrame:
    kept = [c for c in ("source_file", "source_split", "headers") if c in raw.columns]
    good = conform(raw, kept, contract)
    messages = encode_messages(good, contract, schema_id, F.col("vehicle_no"), partitions, keep_fields=False, place=PLACE)
    return publish(messages, topic_dir, TRIP_TOPIC, batch_name)


# ------------------------------------------------------ repairing rejects

def _reject_id() -> Column:
    """What a refused row is known by: its place in the raw files."""
    return F.concat_ws("#", "source_file", "source_row")


def resent(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The refused rows that were sent again: ``reject``, ``_id`` of the trip that its message becomes, ``batch_id``."""
    sent = read_topic(spark, topic_dir).where("headers is not null")
    header = F.filter("headers", lambda h: h.key == "reject")[0].value.cast("string")
    return sent.select(header.alias("reject"), document_id(*[F.col(c) for c in MESSAGE]).alias("_id"), "batch_id").where("reject is not null")


def resend_repaired(rejects: DataFrame, repairs: DataFrame, topic_dir: str,
                    schema_id: int = TRIP_SCHEMA_ID, partitions: int = PARTITIONS) -> None:
    """Publish the refused rows whose start date was repaired, each once, however often this runs.

    A message names its refused row in the header ``reject``, so the topic
    itself tells what was sent.  Rows without a repair stay where they are.
    """
    spark = rejects.sparkSession
    repaired = repair_starts(rejects, repairs).where("trip_start_date is not null").withColumn("reject", _reject_id())
    # The same rows and dates have the same name, so a publish that broke off is completed.
    count, mark = repaired.agg(F.count("*"), F.hex(F.bit_xor(F.xxhash64("reject", "trip_start_date")))).first()
    name = f"resend-{mark}-{count}"
    if not count or is_committed(spark, f"{topic_dir}/batch_id={name}"):
        return
    due = repaired.join(resent(spark, topic_dir).where(F.col("batch_id") != name), "reject", "left_anti")
    header = F.array(F.struct(F.lit("reject").alias("key"), F.col("reject").cast("binary").alias("value")))
    due = materialize(due.withColumn("headers", header).orderBy("source_file", "source_row"), work_dir(spark, "repaired"))
    _publish(with_source_position(due), topic_dir, name, schema_id, partitions)


def repaired_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Every refused raw row with its repaired start date and the number of stored trips that came from it.

    Accepted rows are published and stored first, then the repaired ones, twice.
    """
    root = work_dir(spark, "trip-resend")
    topic, trips, refused = f"{root}/topic", f"{root}/trips", f"{root}/refused"
    repairs = table_scan(spark, f"{tables}/trip_repairs.parquet")
    publish_trip_rows(raw_trip_rows(spark, tables), topic, refused, "0")
    rejects = read_batches(spark, refused)
    for _ in range(2):
        run_to_end(S.start_trip_ingest(spark, topic, trips, f"{root}/malformed", f"{root}/checkpoint"))
        resend_repaired(rejects, repairs, topic)
    run_to_end(S.start_trip_ingest(spark, topic, trips, f"{root}/malformed", f"{root}/checkpoint"))
    copies = (S.trip_collection(spark, trips).select("_id").join(resent(spark, topic), "_id")
              .groupBy("reject").agg(F.count("*").alias("stored_copies")))
    return (repair_starts(rejects, repairs).withColumn("reject", _reject_id()).join(copies, "reject", "left")
            .select("BookingID", "vehicle_no", "trip_start_date", F.coalesce("stored_copies", F.lit(0)).alias("stored_copies")))


def published_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trip rows published as trip messages; the delivery report is written beside the topic."""
    root = work_dir(spark, "trip-publish")
    stored = publish_trip_rows(raw_trip_rows(spark, tables), f"{root}/topic", f"{root}/rejects", "0")
    delivery_report(stored).write.mode("overwrite").parquet(f"{root}/delivery")
    return stored.select(F.col("key").cast("string").alias("key"), "value", "partition")


def read_trip_messages(messages: DataFrame, reject_dir: str, reader: int = max(SHIPMENT_VERSIONS)) -> DataFrame:
    """The records of non-empty trip messages of all known schema ids, with the fields of version ``reader``.

    Messages of other ids, and malformed ones, go to ``reject_dir`` with a reason.
    """
    contract = SHIPMENT_VERSIONS[reader]
    dec = decode_values(drop_empty(messages), contract, SHIPMENT_VERSIONS)
    known = frame_schema_id(F.col("value")).isin(list(SHIPMENT_VERSIONS))
    reason = F.when(known, "malformed").otherwise("unknown schema id")
    dec = materialize(dec.select(*MESSAGE, reason.alias("reason"), "decoded", *contract.names), work_dir(messages.sparkSession, "trip-records"))
    dec.where("not decoded").select(*MESSAGE, "reason").write.parquet(reject_dir)
    return dec.where("decoded").select(*contract.names)


def decoded_trip_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Trip messages published from the raw rows, decoded back into the 28 contract fields."""
    root = work_dir(spark, "trip-decode")
    publish_trip_rows(raw_trip_rows(spark, tables), f"{root}/topic", f"{root}/rejects", "0")
    return read_trip_messages(read_topic(spark, f"{root}/topic"), f"{root}/undecodable", TRIP_SCHEMA_ID)


# -------------------------------------------------------------- analytics

def trip_search(spark: SparkSession, tables: str, status: str | None = "Delayed",
                vehicle_no: str | None = None, gps_only: bool = True) -> DataFrame:
    """Stored trips matching the search filters (all fields, no order, no limit)."""
    return A.find_trips(stored_trips(spark, tables), status, vehicle_no, gps_only)


def supplier_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return A.supplier_stats(stored_trips(spark, tables))


def route_delay_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return A.route_delay_intensity(stored_trips(spark, tables))


def fleet_summary(spark: SparkSession, tables: str) -> DataFrame:
    return A.fleet_efficiency(stored_trips(spark, tables))


def vehicle_months(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each month every vehicle was on the road; overlapping trips count once."""
    return J.vehicle_utilisation(stored_trips(spark, tables))


def expected_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """When each trip under way will arrive, from how long earlier trips on its route took."""
    return J.arrival_forecast(stored_trips(spark, tables))


def partition_trips_by_vehicle(trips: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Topic partition and per-partition send sequence of each stored trip.

    The key is the vehicle number (``Unknown`` when missing), so a vehicle's
    trips always share a partition; the sequence follows ping time (as text,
    nulls first) then ``_id``.  A hot key is never split across partitions,
    but numbering it does not need a single task.
    """
    keyed = trips.select(
        "_id", "Data_Ping_time",
        F.coalesce(F.col("vehicle_no"), F.lit("Unknown")).alias("key"),
    ).withColumn("partition", key_partition(F.col("key"), partitions))
    numbered = number_rows(keyed, [F.col("Data_Ping_time").asc_nulls_first(), F.col("_id").asc()],
                           within=["partition"])
    return numbered.select("_id", "key", "partition", "seq")


def vehicle_partitions(spark: SparkSession, tables: str) -> DataFrame:
    return partition_trips_by_vehicle(stored_trips(spark, tables))


# -------------------------------------------------------------- streaming

def trips_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trip rows published to a fresh trip topic, then consumed as a stream into a collection."""
    root = work_dir(spark, "trip-topic-ingest")
    publish_trip_rows(raw_trip_rows(spark, tables), f"{root}/topic", f"{root}/publish-rejects", "0")
    run_to_end(S.start_trip_ingest(spark, f"{root}/topic", f"{root}/trips", f"{root}/rejects",
                                   f"{root}/checkpoint"))
    return S.trip_collection(spark, f"{root}/trips")


def _streamed_ranking(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    root = work_dir(spark, f"{kind}-stream")
    run_to_end(R.start_totals(spark, kind, f"{tables}/trip_store.parquet", f"{root}/totals",
                              f"{root}/checkpoint"))
    return R.current_ranking(spark, kind, f"{root}/totals")


def supplier_ranking_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Supplier ranking kept by a checkpointed streaming aggregation over the stored trips."""
    return _streamed_ranking(spark, tables, "suppliers")


def route_delay_ranking_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Route delay ranking kept by a checkpointed streaming aggregation over the stored trips."""
    return _streamed_ranking(spark, tables, "routes")


def fleet_summary_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Market-type distance summary kept by a checkpointed streaming aggregation."""
    return _streamed_ranking(spark, tables, "fleet")


def current_vehicle_positions(spark: SparkSession, tables: str) -> DataFrame:
    """The latest known position of every vehicle, kept by a checkpointed streaming aggregation."""
    root = work_dir(spark, "vehicle-positions")
    run_to_end(S.start_vehicle_positions(spark, f"{tables}/trip_store.parquet", f"{root}/positions", f"{root}/checkpoint"))
    return S.vehicle_positions(spark, f"{root}/positions")
