"""Column functions against plain Python semantics."""

import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railyard.functions.cells import parse_number
from railyard.functions.ids import canonical_uuid, key_partition
from railyard.functions.rounding import round2, wire_float
from railyard.functions.times import iso_timestamp, parse_timestamp, weekday_name


def test_round2_matches_python_on_every_discounted_price(spark):
    # Every price from 10.00 to 500.00 in cents, discounted by 10%.
    df = spark.range(1000, 50001).select((F.col("id") / 100.0 * 0.9).alias("x"))
    got = df.select("x", round2(F.col("x")).alias("r")).collect()
    bad = [(r.x, r.r) for r in got if round(r.x, 2) != r.r]
    assert bad == []


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=50))
def test_round2_matches_python_on_random_doubles(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", round2(F.col("x")).alias("r")).collect():
        assert round(r.x, 2) == r.r


def test_round2_leaves_non_finite_and_huge_values(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (1e300,), (None,)], "x double")
    out = [r.r for r in df.select(round2(F.col("x")).alias("r")).collect()]
    assert out[:3] == [float("inf"), float("-inf"), 1e300] and out[3] is None


def test_wire_float_is_the_float32_value(spark):
    df = spark.createDataFrame([("85.85",)], "p string").select(F.col("p").cast("decimal(10,2)").alias("p"))
    assert df.select(wire_float(F.col("p"))).first()[0] == 85.8499984741211


def test_parse_number_cases(spark):
    cases = {
        "abc": None, "1,200": None, "1d": None, "12d": None, "2.5f": None, "NaN": None, "far": None,
        "1_000": None, "NULL": None, "": None, "1e3": 1000.0, ".5": 0.5, " 250 ": 250.0,
        "-3.25": -3.25, "5.": 5.0, "inf": float("inf"), "-Infinity": float("-inf"), "+INF": float("inf"),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = {r.c: r.v for r in df.select("c", parse_number(F.col("c")).alias("v")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


hex32 = st.text(alphabet="0123456789abcdefABCDEF", min_size=32, max_size=32)


@settings(max_examples=20, deadline=None)
@given(st.lists(hex32, min_size=1, max_size=20))
def test_canonical_uuid_matches_uuid_module(spark, ids):
    spellings = []
    for h in ids:
        u = str(uuid.UUID(h))
        spellings += [(h, u), (u.upper(), u), ("{" + u + "}", u), ("urn:uuid:" + u, u)]
    df = spark.createDataFrame(spellings, "raw string, expected string")
    for r in df.select(canonical_uuid(F.col("raw")).alias("c"), "expected").collect():
        assert r.c == r.expected


def test_canonical_uuid_rejects_non_uuids(spark):
    df = spark.createDataFrame([("bad-id",), ("12345",), (None,), ("g" * 32,)], "raw string")
    assert [r.c for r in df.select(canonical_uuid(F.col("raw")).alias("c")).collect()] == [None] * 4


def test_timestamp_parsing_and_features(spark):
    rows = [("2017-10-02 10:56:33",), ("2025-01-01",), ("2025-01-01T10:11",), ("2025-01-01 10:11:12.5",),
            ("2025-02-30 00:00:00",), ("2025-1-1",), ("UNKNOWN",), ("2025-01-01 10:11:12.1234567",)]
    df = spark.createDataFrame(rows, "s string").select("s", parse_timestamp(F.col("s")).alias("t"))
    got = {r.s: r.t for r in df.collect()}
    assert got["2017-10-02 10:56:33"] == dt.datetime(2017, 10, 2, 10, 56, 33)
    assert got["2025-01-01"] == dt.datetime(2025, 1, 1)
    assert got["2025-01-01T10:11"] == dt.datetime(2025, 1, 1, 10, 11)
    assert got["2025-01-01 10:11:12.5"] == dt.datetime(2025, 1, 1, 10, 11, 12, 500000)
    for bad in ("2025-02-30 00:00:00", "2025-1-1", "UNKNOWN", "2025-01-01 10:11:12.1234567"):
        assert got[bad] is None
    first = df.where(F.col("s") == "2017-10-02 10:56:33").select(
        F.hour("t").alias("h"), weekday_name(F.col("t")).alias("w")).first()
    assert (first.h, first.w) == (10, "Monday")


def test_iso_timestamp_adds_fraction_only_when_non_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 8, 24),), (dt.datetime(2025, 1, 1, 0, 8, 24, 5),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_timestamp(F.col("t"))).collect()] == [
        "2025-01-01T00:08:24", "2025-01-01T00:08:24.000005"]


def test_key_partition_is_unsigned_crc32(spark):
    import zlib
    keys = ["Unknown", "PV07JM4494", "é-ß", "1"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.p for r in df.select(key_partition(F.col("k"), 12).alias("p")).collect()]
    assert got == [zlib.crc32(k.encode()) % 12 for k in keys]
