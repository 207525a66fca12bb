"""Time on the road: how busy vehicles are, and when trips under way will arrive.

Trips carry their times as text; what is not ``yyyy-MM-dd HH:mm:ss`` counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.times import WHOLE_SECONDS, month_number, month_start, parse_timestamp, seconds_between

ROUTE = ["Origin_Location", "Destination_Location"]


def _time(name: str) -> Column:
    return parse_timestamp(F.col(name), WHOLE_SECONDS)


def vehicle_utilisation(trips: DataFrame) -> DataFrame:
    """Per vehicle and month: the seconds covered by at least one of its trips, and their share of the month.

    Of trips that start in the same second only the longest is kept before they are lined
    up, so a vehicle's month never has more rows than seconds, however many trips there are.
    """
    spans = (trips.select("vehicle_no", _time("trip_start_date").alias("start"), _time("trip_end_date").alias("end"))
             .where("vehicle_no is not null and start < end"))
    # A trip that ends at the very start of a month has no part in it.
    last = month_number(F.col("end") - F.make_dt_interval(secs=F.lit(1)))
    parts = spans.withColumn("number", F.explode(F.sequence(month_number(F.col("start")), last))).withColumn("month", month_start(F.col("number")))
    first, length = F.col("month").cast("timestamp_ntz"), F.dayofmonth(F.last_day("month")) * 86400
    parts = (parts.select("vehicle_no", "month", F.greatest(F.lit(0), seconds_between(first, F.col("start"))).alias("begin"),
                          F.least(length, seconds_between(first, F.col("end"))).alias("finish"))
             .groupBy("vehicle_no", "month", "begin").agg(F.max("finish").alias("finish")))
    earlier = Window.partitionBy("vehicle_no", "month").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("finish") - F.greatest("begin", "reached"))
    return (parts.withColumn("reached", F.max("finish").over(earlier)).groupBy("vehicle_no", "month")
            .agg(F.sum(covered).alias("busy_seconds")).withColumn("utilisation", F.col("busy_seconds") / length))


def route_durations(arrived: DataFrame) -> DataFrame:
    """Per route the number of trips and the exact median of their ``seconds``.

    Trips are counted by duration first, so a busy route is as long as its distinct durations.
    """
    counted = arrived.groupBy(*ROUTE, "seconds").agg(F.count("*").alias("n"))
    route = Window.partitionBy(*ROUTE)
    counted = counted.withColumns({"upto": F.sum("n").over(route.orderBy("seconds")), "past_trips": F.sum("n").over(route)})
    # What is left holds the middle trip, or the two around the middle.
    middle = counted.where("2 * upto >= past_trips and 2 * (upto - n) <= past_trips")
    return middle.groupBy(*ROUTE).agg(F.max("past_trips").alias("past_trips"), F.avg("seconds").alias("typical_seconds"))


def arrival_forecast(trips: DataFrame) -> DataFrame:
    """When each trip without an arrival will arrive, if it takes as long as is typical of its directed route.

    A missing place is a place of its own.  Without earlier trips nothing is forecast.
    """
    started = (trips.select("_id", *ROUTE, _time("trip_start_date").alias("start"), _time("actual_eta").alias("arrival"), _time("Planned_ETA").alias("planned"))
               .where("start is not null"))
    arrived = started.where("arrival > start").withColumn("seconds", seconds_between(F.col("start"), F.col("arrival")))
    usual = route_durations(arrived).withColumnsRenamed({c: f"_{c}" for c in ROUTE})
    same_route = F.col(ROUTE[0]).eqNullSafe(F.col(f"_{ROUTE[0]}")) & F.col(ROUTE[1]).eqNullSafe(F.col(f"_{ROUTE[1]}"))
    expected = F.col("start") + F.make_dt_interval(secs=F.col("typical_seconds").cast("decimal(18,6)"))
    return (started.where("arrival is null").join(usual, same_route, "left").withColumn("expected_arrival", expected)
            .select("_id", F.coalesce("past_trips", F.lit(0)).alias("past_trips"), "typical_seconds", "expected_arrival",
                    (F.col("expected_arrival") > F.col("planned")).alias("expected_late")))
