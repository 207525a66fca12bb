"""Keyed topic messages: keys, framing, decoding, empties and redeliveries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.contracts import Contract
from railyard.executors import share_library
from railyard.functions.binary import decode_versions, encode_records
from railyard.functions.ids import key_partition
from railyard.operators.numbering import SplitPlaces, file_split

POSITION = ["topic", "partition", "offset"]


def message_key(*cols: Column) -> Column:
    """Message key text: the given columns as text joined by hyphens."""
    return F.concat_ws("-", *[c.cast("string") for c in cols])


def encode_messages(df: DataFrame, contract: Contract, schema_id: int, key: Column,
                    partitions: int, keep_fields: bool = True, place: str | None = None) -> DataFrame:
    """Add ``key`` (text), ``value`` (framed binary record) and ``partition``.

    The partition is the unsigned CRC-32 of the UTF-8 key modulo the partition
    count, so every message of one key lands in one partition.  With
    ``keep_fields`` false the contract's columns are dropped.  A row without a
    required field gets a null value.

    For rows that come straight from files, ``place`` names a further column: what
    :func:`railyard.operators.numbering.number_in_split` gives for the partition.
    It is counted where the records are encoded, so a task needs one Python worker, not two.
    """
    share_library(df.sparkSession)
    message = T.StructType([T.StructField("value", T.BinaryType()), T.StructField("place", T.LongType())])

    @F.arrow_udf("binary")
    def encode(*fields: pa.Array) -> pa.Array:
        return encode_records(contract, schema_id, fields)

    @F.arrow_udf(message)
    def encode_in_place(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        places = SplitPlaces()
        for splits, groups, *fields in batches:
            yield pa.StructArray.from_arrays([encode_records(contract, schema_id, fields), places.following(splits, groups)], names=message.names)

    fields = [F.col(n) for n in contract.names]
    out = df.withColumn("key", key)
    out = out.withColumn("partition", key_partition(F.col("key"), partitions))
    if place:
        out = out.withColumn("_message", encode_in_place.asNondeterministic()(file_split(), F.col("partition"), *fields))
        out = out.withColumns({"value": F.col("_message.value"), place: F.col("_message.place")}).drop("_message")
    else:
        out = out.withColumn("value", encode(*fields))
    return out if keep_fields else out.drop(*contract.names)


def is_empty_value(value: Column) -> Column:
    return value.isNull() | (F.octet_length(value) == 0)


def drop_empty(df: DataFrame) -> DataFrame:
    """Skip messages whose value is null or zero-length."""
    return df.where(~is_empty_value(F.col("value")))


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies count once."""
    return df.dropDuplicates(POSITION)


def frame_schema_id(value: Column) -> Column:
    """The schema id of a framed value: the 4 big-endian bytes after a zero byte; null for other values."""
    header = F.hex(F.substring(value, 1, 5))
    return F.when((F.length(header) == 10) & header.startswith("00"), F.conv(F.substring(header, 3, 8), 16, 10).cast("long"))


def decode_values(df: DataFrame, contract: Contract, schemas: int | dict[int, Contract],
                  value: str = "value", decoded: str = "decoded") -> DataFrame:
    """Decode framed binary records into the contract's columns.

    ``schemas`` is the contract's schema id, or the contract of each known id;
    then every record is read under its own, and fields are matched by name:
    what a record lacks is null, and what the contract lacks is dropped.

    Adds one column per contract field plus the boolean ``decoded`` (see
    :func:`railyard.functions.binary.decode_records`).  Fields of undecodable
    values are null.  Only the value travels to Python.
    """
    share_library(df.sparkSession)
    versions = schemas if isinstance(schemas, dict) else {schemas: contract}
    record = T.StructType([*contract.struct().fields, T.StructField("decoded", T.BooleanType())])

    @F.arrow_udf(record)
    def decode(values: pa.Array) -> pa.Array:
        columns, ok = decode_versions(contract, versions, values)
        return pa.StructArray.from_arrays([*columns, pa.array(ok)], names=record.names)

    # Marked nondeterministic, so that a later filter on the result does not decode a second time.
    rows = df.withColumn("_record", decode.asNondeterministic()(F.col(value)))
    kept = [c for c in df.columns if c not in (*contract.names, decoded)]
    return rows.select(*kept, *[F.col("_record")[n].alias(n) for n in contract.names], F.col("_record")["decoded"].alias(decoded))
