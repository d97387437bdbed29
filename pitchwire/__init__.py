"""pitchwire: tweet analytics on Spark, in batch and as a stream.

One set of DataFrame transforms serves both paths: the same column
expressions select verified authors, label Delhi and Mumbai tweets,
pick out team hashtags and parse event time, whether the rows come from
a CSV export, a Parquet table, or a Kafka-shaped message stream.

Subpackages:

* ``functions`` - ``Column -> Column`` expressions (labels, parsers, codecs).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (filters,
  event-time windows, global running totals, row rejection).
* ``sources``   - readers: tweet tables, CSV export files, topic records.
* ``sinks``     - writers: Parquet tables, topic directories, JDBC.
* ``plans``     - the jobs themselves, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over the raw topic and over
  arriving CSV files.
"""

from pitchwire.schema import TWEET_FIELDS, TWEET_SCHEMA

__all__ = ["TWEET_FIELDS", "TWEET_SCHEMA"]
