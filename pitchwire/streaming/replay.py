"""Replay a stored topic in several micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.session import list_names
from pitchwire.sources.tables import read_topic_records
from pitchwire.sources.topic import read_topic_folder


# About so many records share a file; a micro-batch decodes its files in parallel.
FILE_RECORDS = 20_000


def replay_topic(spark: SparkSession, tables_dir: str, folder: str, segments: int = 4, file_records: int = FILE_RECORDS) -> DataFrame:
    """The topic as a stream that takes one segment per micro-batch, in order
    of broker time. The segments hold about equally many records and are
    written to ``folder`` in one pass, a large one as several files."""
    records = read_topic_records(spark, tables_dir)
    each = max(1, math.ceil(records.count() / (segments * file_records)))
    ranges = records.repartitionByRange(segments * each, "timestamp", "partition", "offset")
    segment = F.floor(F.spark_partition_id() / each).cast("int")
    ranges.withColumn("segment", segment).write.partitionBy("segment").parquet(folder)
    # A file stream goes by modification time; tasks may end in any order.
    # Files are named by their task, so by range.
    files = [f"{folder}/segment={i}/{name}" for i in range(segments) for name in list_names(spark, f"{folder}/segment={i}")]
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for i, file in enumerate(files):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(file), 1000 * (i + 1), -1)
    # Ranges without records have no file.
    per_batch = max(1, math.ceil(len(files) / segments))
    return read_topic_folder(spark, folder, stream=True, max_files_per_trigger=per_batch)
