"""Fan-out and spreading: one pass over the input, many targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fan_out(df: DataFrame, targets: dict[str, Column], name: str = "table_name") -> DataFrame:
    """One output row per input row and target whose condition holds.

    Every condition is evaluated once per row in a single scan, instead of
    one scan per target and a union.
    """
    arr = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in targets.items()]), lambda x: x.isNotNull())
    return df.withColumn(name, F.explode(arr))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition by ``keys`` only when the input gives fewer tasks
    than the cluster has cores.

    CPU-heavy parsing (JSON, CSV, list literals) then uses every core even
    when a small input is one row group; a large input, already split into
    many tasks, is left alone and no shuffle is added.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # An explicit partition count: adaptive execution keeps it as asked.
    return df.repartition(cores, *keys)
