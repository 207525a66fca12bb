"""Writing to a target that already holds data, and text that only looks well formed."""

import csv
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railyard.functions.cells import parse_number
from railyard.functions.ids import canonical_uuid
from railyard.functions.times import iso_timestamp, parse_timestamp
from railyard.contracts import SHIPMENT
from railyard.operators.changes import capture_poll
from railyard.plans import trips
from railyard.sources.files import csv_rows, csv_stream

UUID = "0" * 8 + "-0000-0000-0000-" + "0" * 12


def test_trailing_line_breaks_are_junk(spark):
    made = spark.createDataFrame([("12\n", "0" * 32 + "\n", "2025-01-01 00:00:00\n")], "n string, u string, t string")
    assert made.select(parse_number(F.col("n")), canonical_uuid(F.col("u")), parse_timestamp(F.col("t"))).first() == (None, None, None)


def test_iso_timestamps_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        texts = spark.sql("select timestamp_ntz'2025-03-30 02:30:00' a, timestamp_ntz'2025-03-30 02:30:00.05' b").select(
            iso_timestamp(F.col("a")), iso_timestamp(F.col("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert texts == ("2025-03-30T02:30:00", "2025-03-30T02:30:00.050000")


def _trip_file(path, numbers, names):
    """A made-up trip file with the given column order; every fifth trip lacks its start date."""
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["Material Shipped" if n == "Material_Shipped" else n for n in names])
        for i in numbers:
            cells = {"BookingID": f"b{i}", "Material_Shipped": 'a "b",\nc', "trip_start_date": "" if i % 5 == 0 else "2025-01-01 00:00:00"}
            w.writerow([cells.get(n, "x") for n in names])


def test_growing_folder_stores_every_row_once(spark, scratch):
    folder = f"{scratch}/in"
    os.mkdir(folder)
    names = [*SHIPMENT.names, "Remarks"]
    load = lambda: {r.BookingID: r for r in _once(trips.ingest_trip_folder(spark, folder, f"{scratch}/trips", f"{scratch}/rejects").collect())}
    expected = lambda n: {f"b{i}" for i in range(n) if i % 5}
    _trip_file(f"{folder}/one.csv", range(10), names)
    _trip_file(f"{folder}/two.csv", range(10, 15), names)
    first = load()
    assert set(first) == expected(15) and first["b1"].Material_Shipped == 'a "b",\nc'
    _trip_file(f"{folder}/three.csv", range(20, 30), names[::-1])
    assert set(load()) == expected(15) | expected(30) - expected(20)
    _trip_file(f"{folder}/two.csv", range(10, 20), names)
    for _ in range(2):
        last = load()
        assert set(last) == expected(30) and all(last[f"b{i}"]._id == first[f"b{i}"]._id for i in (1, 9))
        assert sorted(r.BookingID for r in trips.trip_rejects(spark, f"{scratch}/rejects").collect()) == ["b0", "b10", "b15", "b20", "b25", "b5"]


def test_restored_file_takes_the_place_of_its_successor(spark, scratch):
    folder = f"{scratch}/in"
    os.mkdir(folder)
    load = lambda: {r.BookingID for r in trips.ingest_trip_folder(spark, folder, f"{scratch}/trips", f"{scratch}/rejects").collect()}
    for numbers, time in ((range(1, 3), 10 ** 9), (range(6, 9), 10 ** 9 + 50), (range(1, 3), 10 ** 9), (range(6, 9), 10 ** 9 + 50)):
        _trip_file(f"{folder}/one.csv", numbers, SHIPMENT.names)
        os.utime(f"{folder}/one.csv", (time, time))
        assert load() == load() == {f"b{i}" for i in numbers}


@pytest.mark.parametrize("width", [1, 2, 3, 150])
def test_csv_files_of_any_width(spark, scratch, width):
    os.mkdir(f"{scratch}/in")
    names = [f"c{i}" for i in range(width)]
    with open(f"{scratch}/in/a.csv", "w", newline="") as f:
        w = csv.writer(f)
        w.writerows([names, *([f'{n} "{r}",\n é' for n in names] for r in range(3)), [""] * (width - 1) + ["x" * 200_000]])
    wanted = ["last", "c0", "absent"]
    read = lambda rows: [tuple(r)[:3] for r in rows.orderBy("source_row").collect()]
    expected = [(f'{names[-1]} "{r}",\n é', f'c0 "{r}",\n é', None) for r in range(3)] + [("x" * 200_000, None, None)]
    if width > 1:
        rename = {names[-1]: "last"}
        assert read(csv_rows(spark, f"{scratch}/in", wanted, rename)) == expected
        q = csv_stream(spark, f"{scratch}/in", wanted, rename).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/cp")
        q.option("path", f"{scratch}/out").trigger(availableNow=True).start().awaitTermination()
        assert read(spark.read.parquet(f"{scratch}/out")) == expected
    else:
        assert [r.c0 for r in csv_rows(spark, f"{scratch}/in", ["c0"]).orderBy("source_row").collect()][:3] == [e[1] for e in expected[:3]]


def _once(rows):
    assert len({r._id for r in rows}) == len({r.BookingID for r in rows}) == len(rows)
    return rows


@pytest.mark.parametrize("lookback", [None, dt.timedelta(seconds=5)])
def test_rows_without_a_time_are_sent_once(spark, scratch, lookback):
    schema = "id long, name string, category string, price decimal(10,2), last_updated timestamp_ntz"
    rows = [(i, "n", "Toys", Decimal(10), None) for i in range(3)] + [(9, "n", "Toys", Decimal(10), dt.datetime(2025, 1, 1))]
    sent = []
    for n in (3, 4, 4):
        _, poll = capture_poll(spark.createDataFrame(rows[:n], schema), f"{scratch}/state", f"{scratch}/polls", lookback)
        sent.append(sorted(r.id for r in poll.collect()))
    assert sent == [[0, 1, 2], [9], []]
