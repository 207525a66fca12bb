"""Structured Streaming jobs: topic consumers and continuously updated rankings.

Each consumer is a ``readStream`` over a topic, a stateless transform shared
with the batch jobs, and a ``foreachBatch`` writer that names its output by
micro-batch id, so a batch replayed after a failure replaces its own output.
"""
