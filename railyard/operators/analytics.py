"""Trip analytics: search, supplier ranking, route delay ranking and fleet distance summary.

Each ranking is one grouped aggregation (partial aggregation before the
shuffle, so a hot supplier or route costs no more than a cold one) followed
by a bounded top-k, which Spark runs as a per-partition heap instead of a
global sort.  Ties are broken by the group key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.rounding import round2

KM = "TRANSPORTATION_DISTANCE_IN_KM"


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order (a bounded sort, not a global one)."""
    return df.orderBy(*order).limit(k)


def find_trips(trips: DataFrame, status: str | None = None, vehicle_no: str | None = None,
               gps_only: bool = False) -> DataFrame:
    """Stored trips matching the supplied filters, ANDed; empty or null filters add nothing."""
    if status:
        trips = trips.where(F.col("status") == F.lit(status))
    if vehicle_no:
        trips = trips.where(F.col("vehicle_no") == F.lit(vehicle_no))
    if gps_only:
        trips = trips.where(F.col("gps_valid"))
    return trips


def _delayed() -> Column:
    return F.count_if(F.col("status") == F.lit("Delayed"))


def supplier_totals(trips: DataFrame) -> DataFrame:
    """Per supplierID (null is a group): distance average, trips, delayed trips."""
    return trips.groupBy("supplierID").agg(
        F.avg(KM).alias("avg_distance"),
        F.count(F.lit(1)).alias("total_trips"),
        _delayed().alias("delayed_count"),
    ).withColumnRenamed("supplierID", "_id")


def rank_suppliers(totals: DataFrame, limit: int = 100) -> DataFrame:
    ranked = top_k(totals, [F.col("avg_distance").desc_nulls_last(), F.col("_id").asc_nulls_first()], limit)
    return ranked.select("_id", "avg_distance", "total_trips", "delayed_count")


def supplier_stats(trips: DataFrame, limit: int = 100) -> DataFrame:
    """Suppliers by average trip distance, with trip and delayed-trip counts."""
    return rank_suppliers(supplier_totals(trips), limit)


def route_totals(trips: DataFrame) -> DataFrame:
    """Per directed (origin, destination): trips, delayed trips and average distance."""
    return trips.groupBy("Origin_Location", "Destination_Location").agg(
        F.count(F.lit(1)).alias("total_trips"),
        _delayed().alias("delayed_trips"),
        F.avg(KM).alias("average_distance"),
    )


def rank_routes(totals: DataFrame, limit: int = 100) -> DataFrame:
    pct = (F.when(F.col("total_trips") == 0, F.lit(0.0))
           .otherwise(F.col("delayed_trips") / F.col("total_trips") * F.lit(100.0)))
    scored = totals.withColumn("delay_intensity_percentage", pct)
    ranked = top_k(scored, [
        F.col("delay_intensity_percentage").desc_nulls_last(),
        F.col("Origin_Location").asc_nulls_first(),
        F.col("Destination_Location").asc_nulls_first(),
    ], limit)
    return ranked.select(
        F.struct(F.col("Origin_Location").alias("origin"),
                 F.col("Destination_Location").alias("destination")).alias("route"),
        "total_trips", "delayed_trips", "delay_intensity_percentage", "average_distance",
    )


def route_delay_intensity(trips: DataFrame, limit: int = 100) -> DataFrame:
    """Directed routes by share of delayed trips (A to B and B to A are different routes)."""
    return rank_routes(route_totals(trips), limit)


def fleet_totals(trips: DataFrame) -> DataFrame:
    """Per MarketType exactly as stored: average, minimum and maximum distance and trips."""
    return trips.groupBy("MarketType").agg(
        F.avg(KM).alias("avg_distance"),
        F.min(KM).alias("min_distance"),
        F.max(KM).alias("max_distance"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def rank_fleet(totals: DataFrame, limit: int = 10) -> DataFrame:
    labelled = totals.select(
        F.coalesce(F.col("MarketType"), F.lit("Unknown")).alias("market_type"),
        round2(F.col("avg_distance")).alias("avg_distance_km"),
        "trip_count",
        F.struct(F.col("min_distance").alias("min"), F.col("max_distance").alias("max")).alias("distance_range"),
    )
    return top_k(labelled, [F.col("avg_distance_km").desc_nulls_last(), F.col("market_type").asc()], limit)


def fleet_efficiency(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Market types by rounded average distance; the null group is labelled after grouping."""
    return rank_fleet(fleet_totals(trips), limit)
