"""Topic audit: delivery per topic partition across the order and product topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.contracts import ORDER, ORDER_SCHEMA_ID, PRODUCT, PRODUCT_SCHEMA_ID, Contract
from railyard.operators.messages import POSITION, decode_values, is_empty_value
from railyard.sources.files import table_scan


def audit_topic(messages: DataFrame, contract: Contract, schema_id: int) -> DataFrame:
    """Per (topic, partition): messages, offset range, empty values, redeliveries, undecodable values.

    Copies at one position are exact copies, so positions are collapsed first
    (offsets are unique per partition, so this shuffle has no hot key) and
    each distinct message is decoded once.
    """
    positions = messages.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"), F.first("value").alias("value"))
    dec = decode_values(positions, contract, schema_id)
    empty = is_empty_value(F.col("value"))
    return dec.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(empty).alias("empty_values"),
        F.sum(F.col("copies") - 1).cast("long").alias("redelivered"),
        F.count_if(~empty & ~F.col("decoded")).alias("undecodable"),
    )


def delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery audit of the stored order and product topics together."""
    orders = audit_topic(table_scan(spark, f"{tables}/order_messages.parquet"), ORDER, ORDER_SCHEMA_ID)
    products = audit_topic(table_scan(spark, f"{tables}/product_messages.parquet"), PRODUCT, PRODUCT_SCHEMA_ID)
    return orders.unionByName(products)
