"""Product topic consumer: decode, upper-case categories, discount electronics, append JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from railyard.contracts import PRODUCT, PRODUCT_SCHEMA_ID
from railyard.operators.messages import POSITION, decode_values, distinct_positions, drop_empty
from railyard.operators.products import PRODUCT_FIELDS, transform_products
from railyard.sinks.files import write_batch
from railyard.sources.topics import topic_stream
from railyard.streaming.deliveries import first_deliveries
from railyard.streaming.runner import batch_name, decoded_batch, start

JSON_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("last_updated", T.StringType()),
])


def decode_product_messages(messages: DataFrame, schema_id: int = PRODUCT_SCHEMA_ID) -> DataFrame:
    """Distinct non-empty product messages decoded; ``decoded`` marks the ones that frame correctly."""
    return decode_values(distinct_positions(drop_empty(messages)), PRODUCT, schema_id)


def start_product_transform(spark: SparkSession, topic: str, out: str, rejects: str, checkpoint: str,
                            starting: str = "latest", available_now: bool = True,
                            max_files_per_trigger: int | None = None,
                            schema_id: int = PRODUCT_SCHEMA_ID) -> StreamingQuery:
    """Consume the product topic into JSON lines; a new query starts at the latest offsets by default."""
    def transform(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        with decoded_batch(batch, PRODUCT, schema_id, rejects, name) as records:
            write_batch(transform_products(records.select(*PRODUCT_FIELDS)), out, name, "json", ignoreNullFields="false")

    stream = drop_empty(topic_stream(spark, topic, checkpoint, starting, max_files_per_trigger)).select(*POSITION, "value")
    return start(first_deliveries(stream), transform, checkpoint, available_now, processing_time="10 seconds")


def product_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every JSON line the product consumer appended (each message once, across micro-batches)."""
    return spark.read.schema(JSON_SCHEMA).json(f"{out}/batch_id=*")
