"""The streaming jobs. Each ``start_*`` function starts one query and
returns it; pass ``trigger={"availableNow": True}`` to process what is
there and stop, or a processing-time trigger to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchwire.functions import labels as L
from pitchwire.functions.codec import may_hold_true
from pitchwire.operators.fanout import spread
from pitchwire.operators.windows import WATERMARK
from pitchwire.plans import results as R
from pitchwire.plans.cities import running_counts
from pitchwire.plans.topic import ROUTES, decode_routed_messages
from pitchwire.plans.windows import verified_activity
from pitchwire.schema import TWEET_FIELDS, WINDOW_TOPIC
from pitchwire.sinks.published import write_snapshot
from pitchwire.sinks.tables import Store, folder_tables, write_batch
from pitchwire.sinks.topic import Send, as_messages
from pitchwire.sources.csv_export import split_records, tweet_rows
from pitchwire.sources.topic import archive_rows, decode_messages

AVAILABLE_NOW = {"availableNow": True}
_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(
    df: DataFrame, checkpoint: str, trigger: dict | None, mode: str, batch_fn=None, name: str | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    w = w.trigger(**(trigger or AVAILABLE_NOW))
    if not state_partitions:
        return w.start()
    # A query takes the session's settings as they are when it starts.
    conf = df.sparkSession.conf
    usual = conf.get(_PARTITIONS)
    conf.set(_PARTITIONS, state_partitions)
    try:
        return w.start()
    finally:
        conf.set(_PARTITIONS, usual)


def partitions_of_small_state(spark: SparkSession) -> int:
    """One state partition for every two cores, or fewer if shuffles have fewer.

    Every micro-batch opens and commits every partition of its state, changed
    or not. With many short micro-batches over a small state, that is most of
    the work. Half of the cores stay free, so that no task waits for the
    executor that holds its partition.
    """
    return min(int(spark.conf.get(_PARTITIONS)), max(1, spark.sparkContext.defaultParallelism // 2))


def tweets_of(records: DataFrame) -> DataFrame:
    """Topic records as tweets; rows of a decoded log are tweets already."""
    if "value" not in records.columns:
        return records
    return decode_messages(spread(records, "partition", "offset"))


def start_decoded_log(records: DataFrame, log: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Decode a topic once, into a log that any number of queries can stream
    from with :func:`read_decoded_log`, each with a checkpoint of its own.

    Spark's file sink keeps a list of the files that count, and its file
    source follows that list, so a repeated micro-batch is in the log once.
    """
    stream = decode_messages(records).writeStream.format("parquet").outputMode("append")
    stream = stream.option("path", log).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_decoded_log(spark: SparkSession, log: str) -> DataFrame:
    """The decoded log as a stream of tweets."""
    fields = ", ".join(f"`{f}` string" for f in TWEET_FIELDS)
    schema = f"partition int, offset long, broker_time timestamp, {fields}, event_time timestamp"
    return spark.readStream.schema(schema).parquet(log)


def window_count_stream(records: DataFrame, mode: str = "complete", watermark: str = WATERMARK) -> DataFrame:
    """Verified tweets per 10-second window over a record stream.

    ``complete`` re-sends every window each micro-batch, and late records
    still revise their window (the watermark evicts nothing); ``append``
    emits a window once the watermark passes it and drops late records;
    ``update`` emits the windows that changed. Ordering is left to the sink:
    a global sort per micro-batch is only paid where messages are sent.
    """
    if "value" in records.columns:
        # Few tweets are by verified users; the others are not worth a parse.
        # A filter would not do: Spark merges it with the one on parsed fields.
        records = records.withColumn("value", F.when(may_hold_true("value"), F.col("value")))
    return verified_activity(tweets_of(records), watermark=watermark)


def start_window_counts(
    records: DataFrame,
    out: str | None,
    checkpoint: str,
    mode: str = "complete",
    send: Send | None = None,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run the windowed count. In complete mode ``out`` holds the current
    snapshot; in append and update modes every micro-batch's rows are kept
    under its batch id. With ``send`` each micro-batch's rows also go to the
    windowed-count topic as JSON messages; ``out`` may then be None.

    ``state_partitions`` (default: as many as shuffles have) holds for as long
    as the checkpoint is used; see :func:`partitions_of_small_state`."""
    store = write_snapshot if mode == "complete" else write_batch
    # The topic's partitions do not depend on those of the state.
    ranges = int(records.sparkSession.conf.get(_PARTITIONS))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if out:
                store(df, out, batch_id)
            if send:
                # Messages go out in window order, as the topic's readers expect.
                ordered = df.repartitionByRange(ranges, "start_time").sortWithinPartitions("start_time")
                send(as_messages(ordered, WINDOW_TOPIC), WINDOW_TOPIC, batch_id)
        finally:
            df.unpersist()

    return _start(window_count_stream(records, mode), checkpoint, trigger, mode, batch, state_partitions=state_partitions)


def file_window_count_stream(files: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """The verified windowed count over arriving CSV files (complete mode)."""
    rows = tweet_rows(split_records(files), keep=[])
    return verified_activity(rows, watermark=watermark)


def start_file_window_counts(files: DataFrame, out: str, checkpoint: str, trigger=None, state_partitions: int | None = None) -> StreamingQuery:
    """Run the file-arrival windowed count; ``out`` holds the current snapshot.
    ``state_partitions`` is as in :func:`start_window_counts`."""

    def batch(df: DataFrame, batch_id: int) -> None:
        write_snapshot(df, out, batch_id)

    return _start(file_window_count_stream(files), checkpoint, trigger, "complete", batch, state_partitions=state_partitions)


def start_archive(records: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Copy topic records into an append-only table of decoded text."""

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)

    return _start(archive_rows(records), checkpoint, trigger, "append", batch)


def start_city_totals(records: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running Delhi and Mumbai totals, kept in the checkpoint's state."""
    labelled = decode_messages(records).select(L.city_of("user_location").alias("city")).where(F.col("city").isNotNull())
    counts = labelled.groupBy("city").agg(F.count(F.lit(1)).alias("count"))

    def batch(df: DataFrame, batch_id: int) -> None:
        write_snapshot(df, out, batch_id)

    return _start(counts, checkpoint, trigger, "complete", batch)


def start_running_city_counts(records: DataFrame, out: str, totals: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Per labelled record, both cities' counts so far across micro-batches.

    Inside a batch the counts run in (broker time, partition, offset) order;
    every batch stores the totals up to its end, and the next one starts from
    those alone. They are kept by batch id, so a replayed batch neither counts
    twice nor loses its predecessors.
    """
    spark = records.sparkSession

    def batch(raw: DataFrame, batch_id: int) -> None:
        labelled = tweets_of(raw).select(
            "partition", "offset", "broker_time", L.city_of("user_location").alias("city")
        )
        df = labelled.where(F.col("city").isNotNull())
        # Batch ids have no gaps.
        earlier = spark.read.parquet(f"{totals}/batch_id={batch_id - 1}").first() if batch_id else None
        prior_d, prior_m = (earlier.delhi, earlier.mumbai) if earlier else (0, 0)
        # One micro-batch: cached rather than written out for the three reads.
        df = df.persist()
        try:
            counted = running_counts(df, ["broker_time", "partition", "offset"], materialize=False)
            counted = counted.select(
                "partition",
                "offset",
                "city",
                (F.col("delhi_count") + F.lit(prior_d)).alias("delhi_count"),
                (F.col("mumbai_count") + F.lit(prior_m)).alias("mumbai_count"),
            )
            write_batch(counted, out, batch_id)
            mine = df.agg(
                (F.count_if(F.col("city") == "Delhi") + F.lit(prior_d)).alias("delhi"),
                (F.count_if(F.col("city") == "Mumbai") + F.lit(prior_m)).alias("mumbai"),
            )
            write_batch(mine, totals, batch_id)
        finally:
            df.unpersist()

    return _start(records, checkpoint, trigger, "append", batch)


def start_result_tables(
    records: DataFrame,
    out_root: str,
    checkpoint: str,
    tables: tuple[str, ...] = R.STREAM_TABLES,
    trigger=None,
    store: Store | None = None,
) -> StreamingQuery:
    """The table consumers: store each table's rows and quarantine refused
    ones with a reason, per micro-batch. ``id`` comes from the record's
    partition and offset, ``timestamp`` is the insert time. ``store`` puts
    the rows elsewhere than under ``out_root``, such as in a database;
    refused ones stay there."""
    keep, quarantine = store or folder_tables(out_root), folder_tables(out_root)

    def batch(df: DataFrame, batch_id: int) -> None:
        outcomes = R.table_outcomes(tweets_of(df), keep=("partition", "offset"), tables=tables).persist()
        try:
            for table in tables:
                mine = outcomes.where(F.col("table_name") == table)
                stored = mine.where(F.col("reason").isNull()).select(
                    R.record_id(), *R.TABLE_COLUMNS[table], F.current_timestamp().alias("timestamp")
                )
                keep(stored, table, batch_id)
                refused = mine.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
                quarantine(refused, f"{table}_refused", batch_id)
        finally:
            outcomes.unpersist()

    return _start(records, checkpoint, trigger, "append", batch)


def start_route(records: DataFrame, topic: str, send: Send, checkpoint: str, trigger=None, log: str | None = None) -> StreamingQuery:
    """Route the whole tweets that belong to one topic there as JSON messages.

    Messages carry the 13 fields and the parsed event time (as
    ``timestamp``), NULL fields omitted. With ``log``, every routed record
    is also kept in a table with its topic and source partition and offset.
    """
    belongs = dict(ROUTES)[topic]

    def batch(raw: DataFrame, batch_id: int) -> None:
        df = tweets_of(raw).where(belongs()).persist()
        try:
            send(as_messages(df.withColumnRenamed("event_time", "timestamp"), topic, (*TWEET_FIELDS, "timestamp")), topic, batch_id)
            if log:
                routed = df.select(F.lit(topic).alias("out_topic"), "partition", "offset", *TWEET_FIELDS, "event_time")
                write_batch(routed, log, batch_id)
        finally:
            df.unpersist()

    return _start(records, checkpoint, trigger, "append", batch)


def start_all(records: DataFrame, send: Send, checkpoint_root: str, trigger=None, log: str | None = None) -> list[StreamingQuery]:
    """The streaming job: three routed topics and the windowed-count topic,
    each a query with a checkpoint of its own. ``records`` may be the topic,
    which each query then decodes, or a decoded log of it. ``log`` is the root of the
    routing logs, one per topic (see :func:`start_route`). Wait for them with
    :func:`run_together`."""
    routes = [start_route(records, t, send, f"{checkpoint_root}/{t}", trigger, log and f"{log}/{t}") for t, _ in ROUTES]
    return [*routes, start_window_counts(records, None, f"{checkpoint_root}/{WINDOW_TOPIC}", send=send, trigger=trigger)]


def run_together(queries: list[StreamingQuery], to_the_end: bool = False) -> None:
    """Wait until one of the queries ends, then stop the others; its failure
    is raised. With ``to_the_end``, for ``availableNow`` triggers, a query
    that has finished leaves the others running, and only a failure stops
    them."""
    running = list(queries)
    try:
        while running:
            left = [q for q in running if not q.awaitTermination(0.2)]
            if len(left) < len(running) and not to_the_end:
                return
            running = left
    finally:
        for q in queries:
            q.stop()


def start_topic_reader(records: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Read routed-topic messages from the earliest offset into a table of
    decoded tweets; progress lives in the checkpoint, not a consumer group."""

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)

    return _start(decode_routed_messages(records), checkpoint, trigger, "append", batch)
