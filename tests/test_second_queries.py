"""Streams into targets that already hold data, batches that run again, and copies that arrive late."""

import os

import pytest
from pyspark.sql import functions as F
from railyard.plans import trips
from railyard.streaming import products as SP
from railyard.streaming import trips as ST
from railyard.streaming.runner import run_to_end


def _trip_topic(spark, small, scratch):
    trips.publish_trip_rows(trips.raw_trip_rows(spark, small), f"{scratch}/all", f"{scratch}/refused", "0")
    return spark.read.parquet(f"{scratch}/all")


def _stored_table(name):
    return lambda spark, small, scratch: spark.read.parquet(f"{small}/{name}.parquet")


def test_copy_of_an_old_message_is_not_stored(spark, small, scratch):
    messages = spark.read.parquet(f"{small}/product_messages.parquet")
    for i in range(4):
        messages.where(F.col("offset") % 3 == i % 3).write.parquet(f"{scratch}/topic/part={i}")
        run_to_end(SP.start_product_transform(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/rej", f"{scratch}/cp", "earliest"))
    assert SP.product_lines(spark, f"{scratch}/out").count() == SP.decode_product_messages(messages).where("decoded").count()


def test_vehicle_positions_outlast_late_pings_and_restarts(spark, scratch):
    """Invented pings; the last batch brings an older one and two that say nothing about the place."""
    schema = "_id string, vehicle_no string, Data_Ping_time string, Curr_lat double, Curr_lon double, Current_Location string, status string, gps_valid boolean"
    ping = lambda i, v, t, lat=1.0, ok=True, place="p": (i, v, t, lat, 2.0, place, "Delayed", ok)
    batches = [[ping("a", "v1", "2025-01-02"), ping("b", "v1", "2025-01-02", 0.0, place=None), ping("c", "v2", "2025-01-05")],
               [ping("d", "v3", "2025-01-01"), ping("e", None, "2025-01-01"), ping("f", "v4", None)],
               [ping("g", "v1", "2025-01-01"), ping("h", "v2", "2025-02-01", ok=False), ping("i", "v2", "2025-02-01", None)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/trips/part={i}")
        run_to_end(ST.start_vehicle_positions(spark, f"{scratch}/trips", f"{scratch}/out", f"{scratch}/cp"))
        found = {r.vehicle_no: (r._id, r.Curr_lat, r.Current_Location) for r in ST.vehicle_positions(spark, f"{scratch}/out").collect()}
        assert found.pop("v1") == ("b", 0.0, None) and found.pop("v2") == ("c", 1.0, "p")
        assert found == ({"v3": ("d", 1.0, "p")} if i else {})
