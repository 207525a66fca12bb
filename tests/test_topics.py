"""Topic publishing: consecutive offsets per partition, continued across publishes, no resend on retry."""

from pyspark.sql import functions as F

from railyard.contracts import ORDER, ORDER_SCHEMA_ID, PRODUCT, PRODUCT_SCHEMA_ID, SHIPMENT
from railyard.operators.messages import encode_messages
from railyard.operators.numbering import number_in_split
from railyard.operators.trips import conform
from railyard.plans.topics import delivery_audit
from railyard.plans.trips import raw_trip_rows
from tests.avro_model import decode


def _messages(spark, rows):
    return spark.createDataFrame(rows, "key string, value binary, partition int, seq long")


def test_delivery_audit_equals_a_plain_count(spark, small):
    expected = {}
    for table, contract, schema_id in (("order_messages", ORDER, ORDER_SCHEMA_ID), ("product_messages", PRODUCT, PRODUCT_SCHEMA_ID)):
        partitions = {}
        for r in spark.read.parquet(f"{small}/{table}.parquet").collect():
            partitions.setdefault((r.topic, r.partition), []).append((r.offset, bytes(r.value or b"")))
        for place, rows in partitions.items():
            values = dict(rows)
            broken = sum(1 for v in values.values() if v and decode(contract, v, schema_id) is None)
            expected[place] = (len(values), min(values), max(values), sum(1 for v in values.values() if not v), len(rows) - len(values), broken)
    assert {(r.topic, r.partition): tuple(r)[2:] for r in delivery_audit(spark, small).collect()} == expected
    assert all(any(v[i] for v in expected.values()) for i in (3, 4, 5))


def test_messages_of_file_rows_are_encoded_and_numbered_by_one_worker(spark, small):
    rows = conform(raw_trip_rows(spark, small), ["source_file", "source_split", "source_row"])
    once = encode_messages(rows, SHIPMENT, 1, F.col("vehicle_no"), 4, keep_fields=False, place="place")
    assert once._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    apart = number_in_split(encode_messages(rows, SHIPMENT, 1, F.col("vehicle_no"), 4, keep_fields=False), "partition", "place")
    columns = ["source_row", "key", "partition", "value", "place"]
    assert once.select(columns).orderBy("source_row").collect() == apart.select(columns).orderBy("source_row").collect()
    assert once.groupBy("partition").agg((F.max("place") + 1 == F.count("*")).alias("whole")).where("not whole").count() == 0
