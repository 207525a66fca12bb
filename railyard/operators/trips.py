"""Trip records: conform raw rows to the shipment contract, then enrich them into stored trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.contracts import SHIPMENT, TRIP_FILLED_STRINGS, TRIP_NUMERIC, TRIP_SENTINEL, Contract
from railyard.functions.cells import fill_missing, is_missing, null_if_missing, parse_number
from railyard.functions.ids import document_id

# The raw file header differs from the contract in one column name.
RAW_RENAMES = {"Material Shipped": "Material_Shipped"}
# A raw file has one column that the contract leaves out.
RAW_COLUMNS = [*SHIPMENT.names, "Remarks"]
MISSING_START = "missing trip_start_date"


def rename_raw(raw: DataFrame) -> DataFrame:
    present = {k: v for k, v in RAW_RENAMES.items() if k in raw.columns}
    return raw.withColumnsRenamed(present) if present else raw


def missing_start(raw: DataFrame) -> Column:
    """True for rows the contract cannot carry: the start date is required and never filled."""
    return is_missing(F.col("trip_start_date"))


def numeric_cells(raw: DataFrame) -> dict[str, Column]:
    """Distance and current coordinates parsed from text; junk and missing cells are null."""
    return {c: parse_number(F.col(c)) for c in TRIP_NUMERIC}


def conform(raw: DataFrame, keep: list[str] = (), contract: Contract = SHIPMENT) -> DataFrame:
    """Raw text rows to the contract's fields in wire order, with wire sentinels.

    Missing required strings become ``Unknown``; other strings stay null when
    missing; numbers are parsed and a missing coordinate becomes 0.0, each
    independently.  Extra columns are dropped except the ``keep`` columns,
    which are passed through in front.  Rejection is left to the caller.
    """
    raw = rename_raw(raw)
    nums = numeric_cells(raw)
    cols = []
    for f in contract.fields:
        if f.name in nums:
            c = nums[f.name]
            if f.name in ("Curr_lat", "Curr_lon"):
                c = F.coalesce(c, F.lit(0.0))
        elif f.name in TRIP_FILLED_STRINGS:
            c = fill_missing(F.col(f.name), TRIP_SENTINEL)
        else:
            c = null_if_missing(F.col(f.name))
        cols.append(c.alias(f.name))
    return raw.select(*keep, *cols)


def refused_rows(raw: DataFrame) -> DataFrame:
    """The whole raw rows that the contract refuses, with the reason."""
    return raw.where(missing_start(raw)).withColumn("reason", F.lit(MISSING_START))


def repair_starts(refused: DataFrame, repairs: DataFrame) -> DataFrame:
    """Refused rows with the ``trip_start_date`` that was entered for their booking, null without one.

    ``repairs`` has ``repair_id``, ``BookingID`` and ``trip_start_date``; of a
    booking's usable dates the one entered last counts.
    """
    usable = repairs.where(~is_missing(F.col("trip_start_date")) & ~is_missing(F.col("BookingID")))
    latest = usable.groupBy("BookingID").agg(F.max_by("trip_start_date", "repair_id").alias("_repaired"))
    return (refused.join(latest, "BookingID", "left")
            .select(*[F.col("_repaired").alias(c) if c == "trip_start_date" else c for c in refused.columns]))


def prepare_trips(raw: DataFrame, keep: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw trip rows into conformed rows and rejects.

    Returns ``(good, rejects)``.  ``good`` holds the contract fields (after
    any ``keep`` columns, such as source positions); ``rejects`` holds the raw
    BookingID, vehicle_no and supplierID, the ``keep`` columns and a reason.
    """
    raw = rename_raw(raw)
    good = conform(raw.where(~missing_start(raw)), keep)
    return good, refused_rows(raw).select("BookingID", "vehicle_no", "supplierID", *keep, "reason")


def enrich_trips(df: DataFrame) -> DataFrame:
    """Conformed records to stored trips: restore nulls, flag GPS, derive status.

    Every string field exactly equal to ``Unknown`` becomes null (genuine
    values included).  Both coordinates exactly 0.0 mean no GPS fix: both
    become null and ``gps_valid`` is false; a lone 0.0 survives.  ``status``
    is ``On Time`` for ontime ``G``, else ``Delayed`` for delay ``R``, else
    ``Unknown``.
    """
    restored = {
        f.name: F.when(F.col(f.name) != F.lit(TRIP_SENTINEL), F.col(f.name))
        for f in SHIPMENT.fields if f.kind == "string"
    }
    df = df.withColumns(restored)
    no_fix = F.coalesce((F.col("Curr_lat") == 0.0) & (F.col("Curr_lon") == 0.0), F.lit(False))
    return df.withColumns({
        "Curr_lat": F.when(~no_fix, F.col("Curr_lat")),
        "Curr_lon": F.when(~no_fix, F.col("Curr_lon")),
        "gps_valid": ~no_fix,
        "status": F.when(F.col("ontime") == "G", F.lit("On Time"))
                   .when(F.col("delay") == "R", F.lit("Delayed"))
                   .otherwise(F.lit("Unknown")),
    })


def with_document_id(df: DataFrame, *position: Column) -> DataFrame:
    """Prefix the stable ``_id`` derived from the given source-position columns."""
    return df.select(document_id(*position).alias("_id"), *df.columns)


POSITION_FIELDS = ["_id", "Data_Ping_time", "Curr_lat", "Curr_lon", "Current_Location", "status"]


def latest_positions(trips: DataFrame) -> DataFrame:
    """One row per vehicle with a GPS fix: its latest ping, by time as text, then by ``_id``.

    All fields come from that one trip.
    """
    usable = trips.where("gps_valid and vehicle_no is not null and Data_Ping_time is not null "
                         "and Curr_lat is not null and Curr_lon is not null")
    latest = F.max_by(F.struct(*POSITION_FIELDS), F.struct("Data_Ping_time", "_id")).alias("_ping")
    return usable.groupBy("vehicle_no").agg(latest).select("vehicle_no", "_ping.*")
