"""Framed binary records: encoding against a Python model, decoding, malformed frames."""

import math
import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railyard.contracts import ORDER, PRODUCT, SHIPMENT, Contract, Field
from railyard.operators.messages import decode_values, encode_messages
from tests.avro_model import decode as py_decode
from tests.avro_model import encode as py_encode

TWO = Contract("t", (Field("a", "int"), Field("b", "string", nullable=True)))


text = st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=300)
maybe_text = st.one_of(st.none(), text)
number = st.floats(allow_nan=False, width=64)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.fixed_dictionaries({
    f.name: (number if f.kind == "double" and not f.nullable else
             st.one_of(st.none(), number) if f.kind == "double" else
             maybe_text if f.nullable else text)
    for f in SHIPMENT.fields}), min_size=5, max_size=25))
def test_trip_records_round_trip(spark, rows):
    df = spark.createDataFrame([tuple(r[n] for n in SHIPMENT.names) for r in rows], SHIPMENT.struct())
    msgs = encode_messages(df, SHIPMENT, 1, F.col("vehicle_no"), 12).collect()
    for r, m in zip(rows, msgs):
        assert bytes(m.value) == py_encode(SHIPMENT, r, 1)
    dec = decode_values(spark.createDataFrame([(m.value,) for m in msgs], "value binary"), SHIPMENT, 1)
    got = [tuple(x[n] for n in SHIPMENT.names) for x in dec.collect()]
    want = [tuple(r[n] for n in SHIPMENT.names) for r in rows]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def _frames(spark, values, contract, schema_id):
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "value binary")
    return decode_values(df, contract, schema_id).collect()


def test_malformed_frames_are_not_decoded(spark):
    good = py_encode(ORDER, {n: f"v{i}" for i, n in enumerate(ORDER.names)}, 101)
    bad_utf8 = bytearray(good)
    bad_utf8[-1] = 0xFF
    values = [
        good,
        good[:-1],                       # truncated
        good + b"\x00",                  # bytes left over
        b"\x01" + good[1:],              # wrong magic byte
        good[:4] + b"\x66" + good[5:],   # other schema id
        bytes(bad_utf8),                 # invalid UTF-8
        b"\x00\x00\x00\x00e",            # header only
        b"",
    ]
    got = [r.decoded for r in _frames(spark, values, ORDER, 101)]
    assert got == [True] + [False] * 7


def test_int_outside_32_bits_is_malformed(spark):
    body = bytes([0]) + (7).to_bytes(4, "big") + bytes([0xFF, 0xFF, 0xFF, 0xFF, 0x7F])
    rest = py_encode(PRODUCT, {"id": 1, "name": "a", "category": "b", "price": 1.5, "last_updated": "x"}, 7)[6:]
    rows = _frames(spark, [body + rest], PRODUCT, 7)
    assert rows[0].decoded is False


def test_product_messages_decode_like_the_model(spark, medium):
    msgs = spark.read.parquet(f"{medium}/product_messages.parquet")
    dec = decode_values(msgs, PRODUCT, 7).collect()
    for r in dec:
        expected = py_decode(PRODUCT, r.value, 7)
        got = tuple(r[n] for n in PRODUCT.names) if r.decoded else None
        assert got == expected


def test_order_messages_decode_like_the_model(spark, medium):
    msgs = spark.read.parquet(f"{medium}/order_messages.parquet")
    dec = decode_values(msgs, ORDER, 101).collect()
    for r in dec:
        expected = py_decode(ORDER, r.value, 101)
        got = tuple(r[n] for n in ORDER.names) if r.decoded else None
        assert got == expected
