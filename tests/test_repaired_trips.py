"""Refused trips that are repaired and sent again, trips in several schema versions, and the product flow."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railyard.contracts import NULL_TOKENS
from railyard.plans import products, trips


def test_repaired_trips_equal_a_plain_search(spark, medium):
    raw = spark.read.parquet(f"{medium}/trip_csv_rows.parquet").select("BookingID", "vehicle_no", "trip_start_date").collect()
    missing = lambda x: x is None or x in NULL_TOKENS
    dates = {r.BookingID: r.trip_start_date for r in spark.read.parquet(f"{medium}/trip_repairs.parquet").orderBy("repair_id").collect()
             if not missing(r.BookingID) and not missing(r.trip_start_date)}
    expected = Counter((r.BookingID, r.vehicle_no, dates.get(r.BookingID), int(r.BookingID in dates)) for r in raw if missing(r.trip_start_date))
    assert Counter(map(tuple, trips.repaired_trips(spark, medium).collect())) == expected
    assert {n for *_, n in expected} == {0, 1}


def test_later_repairs_send_only_what_is_new(spark, small, scratch):
    """The repairs are made up for the test."""
    raw = trips.raw_trip_rows(spark, small).withColumn("trip_start_date", F.when(F.col("source_row") % 10 > 0, F.col("trip_start_date")))
    trips.publish_trip_rows(raw, f"{scratch}/topic", f"{scratch}/refused", "0")
    rejects = spark.read.parquet(f"{scratch}/refused")
    bookings = sorted({r.BookingID for r in rejects.where("BookingID like 'BKG%'").collect()})
    sent = lambda: trips.resent(spark, f"{scratch}/topic").count()
    known = lambda names: rejects.where(F.col("BookingID").isin(names)).count()
    for names in (bookings[:3], bookings[:3], bookings[:9]):
        repairs = spark.createDataFrame([(i, b, "2025-01-01 00:00:00") for i, b in enumerate(names)], "repair_id long, BookingID string, trip_start_date string")
        trips.resend_repaired(rejects, repairs, f"{scratch}/topic")
        assert sent() == known(names)


@pytest.mark.parametrize("stop", ["save", "start_product_transform", None])
def test_product_feed_goes_on_after_a_stop(spark, scratch, monkeypatch, stop):
    """Invented products: one changes twice between polls, one not at all, one lacks its name."""
    schema = "id long, name string, category string, price decimal(10,2), last_updated timestamp_ntz"
    row = lambda i, day, name="n": (i, name, "Toys", Decimal(day), dt.datetime(2025, 1, day))
    states = [[row(1, 1), row(2, 2)], [row(1, 5), row(2, 2), row(3, 6, None)], [row(1, 5), row(2, 2), row(3, 6, None), row(4, 6), row(5, 7)]]

    def stopped(*_, **__):
        raise RuntimeError("stopped")

    for rows in states:
        table = spark.createDataFrame(rows, schema)
        if stop:
            with monkeypatch.context() as m:
                m.setattr(products.CursorStore if stop == "save" else products.S, stop, stopped)
                with pytest.raises(RuntimeError):
                    products.feed_products(table, scratch)
        products.feed_products(table, scratch)
    lines = sorted((r.id, r.last_updated) for r in products.S.product_lines(spark, f"{scratch}/lines").collect())
    assert lines == [(1, "2025-01-01T00:00:00"), (1, "2025-01-05T00:00:00"), (2, "2025-01-02T00:00:00"), (5, "2025-01-07T00:00:00")]
