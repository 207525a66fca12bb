"""railyard: Spark-native ingest, cleaning and analytics for operational records.

Three record flows are covered, in batch and as Structured Streaming jobs:

* truck trips: raw CSV rows are conformed to the shipment contract, framed as
  binary messages on a trip topic, enriched into stored trips and analysed
  (supplier ranking, route delay ranking, fleet distance summary, trip search);
* e-commerce orders: raw CSV rows are filled, framed, typed and upserted into a
  keyed order table;
* product prices: a mutable product table is polled for changes by cursor,
  published, transformed (upper-case category, electronics discount) and
  written as JSON lines.

Every transform is a ``DataFrame -> DataFrame`` function of built-in Spark
expressions, so the same code runs in batch and in streaming micro-batches.
"""

__version__ = "0.1.0"
