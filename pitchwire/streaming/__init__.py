"""Structured Streaming jobs.

Sources give Kafka-shaped records (a Kafka topic, a topic folder, or the
topic's Parquet copy read as a file stream) or arriving CSV files. Sinks
that must be exactly once write each micro-batch under its ``batch_id``
through ``foreachBatch`` and overwrite only that part, so a replayed batch
after a failure or restart is stored once.
"""
