"""Streaming rankings over several micro-batches equal the batch rankings."""

from pyspark.sql import functions as F

from railyard.contracts import ORDER, ORDER_SCHEMA_ID
from railyard.operators import analytics as A
from railyard.operators.messages import POSITION
from railyard.streaming import rankings as R
from railyard.streaming.runner import decoded_batch, run_to_end


def test_streamed_rankings_equal_batch_rankings(spark, medium, scratch):
    trips = spark.read.parquet(f"{medium}/trip_store.parquet")
    # Three files, so the stream sees three micro-batches.
    for i in range(3):
        trips.where(F.abs(F.hash("_id")) % 3 == i).write.parquet(f"{scratch}/trips/part={i}")
    batch = {"suppliers": A.supplier_stats, "routes": A.route_delay_intensity, "fleet": A.fleet_efficiency}
    for kind, rank in batch.items():
        q = R.start_totals(spark, kind, f"{scratch}/trips", f"{scratch}/{kind}/totals",
                           f"{scratch}/{kind}/checkpoint", max_files_per_trigger=1)
        run_to_end(q)
        assert len(q.recentProgress) >= 3
        streamed = R.current_ranking(spark, kind, f"{scratch}/{kind}/totals").collect()
        assert streamed == rank(trips).collect(), kind


def test_copies_in_later_batches_are_written_once(spark, small, scratch):
    from railyard.streaming import products as SP
    messages = spark.read.parquet(f"{small}/product_messages.parquet")
    messages.write.parquet(f"{scratch}/topic/portion=1")
    # Redelivered copies of earlier messages arrive in a later file.
    messages.where(F.col("offset") < 5).write.parquet(f"{scratch}/topic/portion=2")
    q = SP.start_product_transform(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/rej",
                                   f"{scratch}/ckpt", starting="earliest", max_files_per_trigger=1)
    run_to_end(q)
    expected = SP.decode_product_messages(messages).where("decoded").count()
    assert SP.product_lines(spark, f"{scratch}/out").count() == expected


def test_messages_are_stored_between_the_state_and_decoding(spark, small, scratch):
    messages = spark.read.parquet(f"{small}/order_messages.parquet").select(*POSITION, "value")
    after_state = messages.mapInArrow(lambda batches: batches, messages.schema)
    with decoded_batch(after_state, ORDER, ORDER_SCHEMA_ID, f"{scratch}/rejects", "0") as records:
        plan = records._jdf.queryExecution().executedPlan().toString()
        assert records.count() > 0
    # Read from the decoding down: the stored messages come before the step that made them.
    below = plan[plan.index("ArrowEvalPython"):]
    assert below.index("InMemoryTableScan") < below.index("MapInArrow")
