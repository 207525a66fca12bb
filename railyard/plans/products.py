"""Product jobs: change capture and publishing, decoding, transforms and the change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.contracts import PRODUCT, PRODUCT_SCHEMA_ID, PRODUCT_TOPIC
from railyard.operators.changes import CursorStore, apply_changes, capture_poll, changed_since, due_rows, next_cursor
from railyard.functions.times import parse_iso_timestamp
from railyard.operators.messages import POSITION, encode_messages
from railyard.operators.products import PRODUCT_FIELDS, price_periods, transform_products, unsendable_reason, wire_rows
from railyard.session import work_dir
from railyard.sinks.files import materialize, write_batch
from railyard.sinks.topics import publish, read_topic
from railyard.streaming import products as S
from railyard.streaming.runner import run_to_end
from railyard.sources.files import table_scan, with_source_position

PARTITIONS = 6
TEST_CURSOR = dt.datetime(2025, 2, 15)
AS_OF = dt.datetime(2025, 5, 15)


def product_table(spark: SparkSession, tables: str) -> DataFrame:
    return table_scan(spark, f"{tables}/product_rows.parquet")


def product_changes(spark: SparkSession, tables: str) -> DataFrame:
    return table_scan(spark, f"{tables}/product_changes.parquet")


def changes_after(spark: SparkSession, tables: str, cursor: dt.datetime | None = TEST_CURSOR) -> DataFrame:
    """One capture poll of the product table from ``cursor`` (a fresh state folder)."""
    root = work_dir(spark, "product-capture")
    if cursor is not None:
        CursorStore(spark, f"{root}/state").save(0, cursor)
    _, rows = capture_poll(product_table(spark, tables), f"{root}/state", f"{root}/polls")
    return rows.select(*PRODUCT_FIELDS, "seq")


def next_poll_cursor(spark: SparkSession, tables: str, cursor: dt.datetime | None = TEST_CURSOR) -> DataFrame:
    """Where the next poll starts and how many rows this poll sends."""
    return next_cursor(changed_since(product_table(spark, tables), cursor), cursor)


def product_messages(rows: DataFrame, schema_id: int = PRODUCT_SCHEMA_ID,
                     partitions: int = PARTITIONS) -> tuple[DataFrame, DataFrame]:
    """Captured rows as keyed, framed product messages, and the rows that cannot be framed."""
    reasoned = rows.withColumn("reason", unsendable_reason(rows))
    good = reasoned.where(F.col("reason").isNull())
    wire = good.select(
        F.col("id").cast("int").alias("id"), "name", "category", F.col("price").cast("double").alias("price"),
        *[c for c in ("last_updated", "source_file", "source_split") if c in rows.columns])
    from railyard.functions.times import iso_timestamp
    wire = wire.withColumn("last_updated", iso_timestamp(F.col("last_updated")))
    msgs = encode_messages(wire, PRODUCT, schema_id, F.col("id").cast("string"), partitions)
    return msgs, reasoned.where(F.col("reason").isNotNull())


def publish_poll(table: DataFrame, root: str, schema_id: int = PRODUCT_SCHEMA_ID,
                       partitions: int = PARTITIONS) -> DataFrame:
    """Capture the next poll, publish it to ``root/topic`` and save the cursor only afterwards."""
    spark = table.sparkSession
    store = CursorStore(spark, f"{root}/state")
    last_poll, cursor = store.last()
    poll = last_poll + 1
    rows = due_rows(table, last_poll, cursor)
    # A poll that was captured but not finished is sent again as it was.
    due = spark.read.parquet(write_batch(rows.orderBy("last_updated", "id"), f"{root}/polls", str(poll)))
    msgs, rejects = product_messages(with_source_position(due), schema_id, partitions)
    write_batch(rejects, f"{root}/rejects", str(poll))
    stored = publish(msgs, f"{root}/topic", PRODUCT_TOPIC, str(poll))
    store.save(poll, next_cursor(due, cursor).first()["next_cursor"])
    return stored


def published_products(spark: SparkSession, tables: str) -> DataFrame:
    """The first poll of the product table published as product messages."""
    stored = publish_poll(product_table(spark, tables), work_dir(spark, "product-publish"))
    return stored.select(F.col("key").cast("string").alias("key"), "value", "partition")


def resync_topic(table: DataFrame, topic: str, rejects: str, name: str) -> DataFrame:
    """Send what the readers of a product topic need to hold the same products as ``table`` again.

    Readers keep the value of each key's latest message, and drop a key whose value is
    null.  Products that they hold as they are send nothing; products that
    the table lacks are sent with a null value.  Rows that cannot be framed go to
    ``rejects``, and readers keep what they have of them.  Of rows with one id the last
    updated counts.  A run that is repeated under its ``name`` sends nothing twice.
    Returns the messages sent.
    """
    messages, refused = product_messages(table)
    write_batch(refused, rejects, name)
    wanted = messages.groupBy("key").agg(F.max_by(F.struct("value", "partition"), F.struct("last_updated", "value")).alias("_sent")).select("key", "_sent.*")
    held = (read_topic(table.sparkSession, topic).groupBy(F.col("key").cast("string").alias("key"))
            .agg(F.max_by(F.struct(F.col("value").alias("held"), "partition"), "offset").alias("_held"))
            .select("key", "_held.*").where("held is not null"))
    changed = wanted.join(held.select("key", "held"), "key", "left").where(~F.col("value").eqNullSafe(F.col("held")))
    gone = held.join(table.select(F.col("id").cast("string").alias("key")), "key", "left_anti")
    due = changed.select("key", "value", "partition").unionByName(gone.select("key", F.lit(None).cast("binary").alias("value"), "partition"))
    return publish(due, topic, PRODUCT_TOPIC, f"resync-{name}", order=["key"])


def decoded_product_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct non-empty product messages decoded into typed product records."""
    root = work_dir(spark, "product-decode")
    dec = S.decode_product_messages(table_scan(spark, f"{tables}/product_messages.parquet"))
    dec = materialize(dec.select("topic", "partition", "offset", "key", "decoded", *PRODUCT_FIELDS),
                      f"{root}/decoded")
    dec.where(~F.col("decoded")).select("topic", "partition", "offset").write.mode("overwrite").parquet(
        f"{root}/undecodable")
    return dec.where(F.col("decoded")).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), *PRODUCT_FIELDS)


def transformed_product_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The product business rules applied to the table rows as they read after the wire."""
    return transform_products(wire_rows(product_table(spark, tables)))


def product_stream_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the product topic from its earliest offset into JSON lines and return the lines."""
    root = work_dir(spark, "product-stream")
    q = S.start_product_transform(spark, f"{tables}/product_messages.parquet", f"{root}/out",
                                  f"{root}/rejects", f"{root}/checkpoint", starting="earliest")
    run_to_end(q)
    return S.product_lines(spark, f"{root}/out")


def feed_products(table: DataFrame, root: str) -> None:
    """One round of the product flow: publish what changed in the table, then append the new messages as JSON lines.

    All that the flow remembers lies below ``root``.  It may stop at any point;
    the next round first finishes what was left.
    """
    publish_poll(table, root)
    run_to_end(S.start_product_transform(table.sparkSession, f"{root}/topic", f"{root}/lines", f"{root}/malformed",
                                         f"{root}/checkpoint", starting="earliest"))


def price_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The JSON lines of the product flow over three states of the product table: as given, in between, with all changes."""
    root = work_dir(spark, "product-feed")
    feed_products(product_table(spark, tables), root)
    feed_products(table_as_of(spark, tables), root)
    feed_products(applied_changes(spark, tables), root)
    return S.product_lines(spark, f"{root}/lines")


def applied_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The product table after the whole change log, written as a new table version."""
    out = apply_changes(product_table(spark, tables), product_changes(spark, tables))
    target = work_dir(spark, "product-table") + "/version=1"
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def table_as_of(spark: SparkSession, tables: str, moment: dt.datetime = AS_OF) -> DataFrame:
    """The product table as it stood at ``moment``."""
    return apply_changes(product_table(spark, tables), product_changes(spark, tables), as_of=moment)


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    """The periods of unchanged price of every product, from the messages of the product topic.

    Messages that do not decode or carry no valid time go to a reject table.
    """
    root = work_dir(spark, "product-prices")
    dec = S.decode_product_messages(table_scan(spark, f"{tables}/product_messages.parquet"))
    dec = materialize(dec.select(*POSITION, "timestamp", "decoded", "id", "price",
                                 parse_iso_timestamp(F.col("last_updated")).alias("valid_from")), f"{root}/decoded")
    reason = F.when(~F.col("decoded"), "malformed").when(F.col("valid_from").isNull(), "bad_timestamp")
    dec = dec.withColumn("reason", reason)
    dec.where("reason is not null").select(*POSITION, "reason").write.parquet(f"{root}/rejects")
    return price_periods(dec.where("reason is null"), ["timestamp", "partition", "offset"])
