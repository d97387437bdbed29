"""Round trips through CSV files, topic folders and Parquet tables."""

import os
import tempfile


from pitchwire.operators.running import with_audit_columns
from pitchwire.schema import TWEET_FIELDS
from pitchwire.sinks.tables import append_table, reset_table
from pitchwire.sinks.topic import append_segment, as_messages
from pitchwire.sources.topic import decode_messages, read_topic_folder


def _tmp():
    return tempfile.mkdtemp(prefix="pw-rt-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_topic_folder_round_trip(spark, odd):
    tweets = spark.read.parquet(f"{odd}/tweet_records.parquet").select(*TWEET_FIELDS)
    folder = _tmp()
    append_segment(as_messages(tweets, "ipl_raw", TWEET_FIELDS), folder, batch_id=0)
    append_segment(as_messages(tweets, "ipl_raw", TWEET_FIELDS), folder, batch_id=0)
    back = decode_messages(read_topic_folder(spark, folder, stream=False), keep=())
    # The same batch id written twice is stored once.
    got = sorted((tuple(r) for r in back.select(*TWEET_FIELDS).collect()), key=repr)
    assert got == sorted((tuple(r) for r in tweets.collect()), key=repr)


def test_parquet_table_reset_and_audit(spark):
    folder = _tmp() + "/t"
    df = spark.createDataFrame([(5, "x"), (2, "y"), (9, None)], "k long, v string")
    audited = with_audit_columns(df, ["k"])
    reset_table(spark, folder, audited.schema)
    append_table(audited, folder)
    rows = sorted(spark.read.parquet(folder).collect(), key=lambda r: r.k)
    assert [r.id for r in rows] == [1, 2, 3] and all(r.timestamp is not None for r in rows)
    reset_table(spark, folder, audited.schema)
    assert spark.read.parquet(folder).count() == 0
