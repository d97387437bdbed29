"""Stopping streaming queries at a chosen point, and looking at their state."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from pitchwire.functions.labels import format_time


class _Progress(StreamingQueryListener):
    """Wakes a waiting thread when one query has finished a micro-batch."""

    def __init__(self, query_id: str, batch_id: int):
        self.query_id, self.batch_id = query_id, batch_id
        self.reached = threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.id) == self.query_id and event.progress.batchId >= self.batch_id:
            self.reached.set()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.query_id:
            self.reached.set()


def stop_after(spark: SparkSession, query: StreamingQuery, batch_id: int) -> None:
    """Stop a running query once micro-batch ``batch_id`` is finished, though
    it may have input left. A batch that is under way by then is cut off; the
    next run on the same checkpoint repeats it. A failure is raised."""
    listener = _Progress(str(query.id), batch_id)
    spark.streams.addListener(listener)
    try:
        # It may have got there before the listener was in place.
        done = query.lastProgress
        if query.isActive and not (done and done["batchId"] >= batch_id):
            listener.reached.wait()
        if query.exception():
            raise query.exception()
        query.stop()
    finally:
        spark.streams.removeListener(listener)


def stored_window_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows and counts that a windowed count keeps in its checkpoint:
    ``start_time, end_time, count``. In complete mode these are all windows
    ever seen; in the other modes those that the watermark has not passed."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        format_time(F.col("key.window.start")).alias("start_time"), format_time(F.col("key.window.end")).alias("end_time"), F.col("value.count").alias("count")
    )
