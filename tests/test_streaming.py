"""Streaming jobs: late data, restarts, replays, and stream equals batch."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pitchwire.functions.codec import may_hold_true
from pitchwire.plans.cities import city_counts
from pitchwire.schema import TOPIC_RECORD_SCHEMA
from pitchwire.sinks.topic import folder_topics
from pitchwire.sources.topic import read_topic_folder
from pitchwire.streaming import jobs
from pitchwire.streaming.replay import replay_topic
from tests import bruteforce as B

T0 = dt.datetime(2022, 4, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def _tmp():
    return tempfile.mkdtemp(prefix="pw-stream-", dir=os.environ.get("TMPDIR", "/tmp"))


def _record(partition, offset, tweet, ts=T0):
    return ("ipl_raw", partition, offset, ts, 0, None, bytearray(json.dumps(tweet).encode()))


def _write_segment(spark, folder, i, records):
    spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/segment={i:04d}")


def _stream(spark, folder):
    return read_topic_folder(spark, folder, stream=True, max_files_per_trigger=1)


def _late_script(spark):
    # Made-up tweets of the late-data script: all verified, one day, four batches.
    def tw(name, time):
        return {"user_name": name, "user_verified": "True", "date": time}

    batches = [
        [tw("a", "2022-04-01 10:00:00"), tw("b", "2022-04-01 10:00:09"), tw(None, "2022-04-01 10:00:09"),
         tw("c", "2022-04-01 10:00:10"), tw("z", None)],
        [tw("d", "2022-04-01 10:05:00")],
        [tw("e", "2022-04-01 10:05:01")],
        [tw("late", "2022-04-01 10:00:05")],
    ]
    folder = _tmp()
    off = 0
    for i, b in enumerate(batches):
        recs = []
        for t in b:
            recs.append(_record(0, off, t, T0 + dt.timedelta(minutes=i)))
            off += 1
        _write_segment(spark, folder, i, recs)
    return folder


def _rows(df):
    return sorted((r.start_time[11:], r["count"], list(r.usernames)) for r in df.collect())


def test_late_data_append_mode(spark):
    folder, work = _late_script(spark), _tmp()
    jobs.start_window_counts(_stream(spark, folder), f"{work}/out", f"{work}/cp", "append").awaitTermination()
    assert _rows(spark.read.parquet(f"{work}/out")) == [("10:00:00", 3, ["a", "b"]), ("10:00:10", 1, ["c"])]


def test_late_data_update_mode(spark):
    folder, work = _late_script(spark), _tmp()
    jobs.start_window_counts(_stream(spark, folder), f"{work}/out", f"{work}/cp", "update").awaitTermination()
    assert _rows(spark.read.parquet(f"{work}/out")) == [
        ("10:00:00", 3, ["a", "b"]),
        ("10:00:10", 1, ["c"]),
        ("10:05:00", 1, ["d"]),
        ("10:05:00", 2, ["d", "e"]),
    ]


def _split_topic(spark, tables_dir, folder, parts, which):
    rec = spark.read.parquet(f"{tables_dir}/ingest_messages.parquet")
    key = F.unix_micros("timestamp")
    bounds = rec.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in which:
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (key > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (key <= edges[i + 1])
        rec.where(cond).coalesce(1).write.parquet(f"{folder}/segment={i:04d}")


def test_archive_exactly_once_across_restart_and_replay(spark, odd):
    folder, work = _tmp(), _tmp()
    _split_topic(spark, odd, folder, 4, range(2))
    jobs.start_archive(_stream(spark, folder), f"{work}/t", f"{work}/cp").awaitTermination()
    _split_topic(spark, odd, folder, 4, range(2, 4))
    jobs.start_archive(_stream(spark, folder), f"{work}/t", f"{work}/cp").awaitTermination()
    # Forget the last commit (made by this test's own run): the restart must
    # replay that micro-batch, and the table must still hold it once.
    commits = sorted(int(n) for n in os.listdir(f"{work}/cp/commits") if n.isdigit())
    os.remove(f"{work}/cp/commits/{commits[-1]}")
    crc = f"{work}/cp/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    jobs.start_archive(_stream(spark, folder), f"{work}/t", f"{work}/cp").awaitTermination()
    table = spark.read.parquet(f"{work}/t")
    keys = Counter((r.partition, r.offset) for r in table.collect())
    src = spark.read.parquet(f"{odd}/ingest_messages.parquet")
    assert set(keys.values()) == {1}
    assert len(keys) == src.select("partition", "offset").distinct().count()
    assert table.select("batch_id").distinct().count() == 4


def test_running_city_counts_laws_across_restart(spark, odd):
    folder, work = _tmp(), _tmp()
    _split_topic(spark, odd, folder, 4, range(2))
    jobs.start_running_city_counts(_stream(spark, folder), f"{work}/out", f"{work}/totals", f"{work}/cp").awaitTermination()
    _split_topic(spark, odd, folder, 4, range(2, 4))
    jobs.start_running_city_counts(_stream(spark, folder), f"{work}/out", f"{work}/totals", f"{work}/cp").awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    src = spark.read.parquet(f"{odd}/ingest_messages.parquet").select("partition", "offset", "timestamp")
    rows = out.join(src, ["partition", "offset"]).collect()
    rows.sort(key=lambda r: (r.batch_id, r.timestamp, r.partition, r.offset))
    assert [r.delhi_count + r.mumbai_count for r in rows] == list(range(1, len(rows) + 1))
    totals = Counter()
    for r in spark.read.parquet(f"{odd}/ingest_messages.parquet").collect():
        c = B.city(B.decode(r.value)["user_location"])
        if c:
            totals[c] += 1
    assert max(r.delhi_count for r in rows) == totals["Delhi"]
    assert max(r.mumbai_count for r in rows) == totals["Mumbai"]
    for r in rows:
        assert (r.delhi_count if r.city == "Delhi" else r.mumbai_count) >= 1


def test_one_failed_output_ends_the_job(spark, odd):
    folder, work = _tmp(), _tmp()
    _split_topic(spark, odd, folder, 2, range(2))
    to_folder = folder_topics(f"{work}/topics")

    def send(messages, topic, batch_id):
        if topic == "GeoLocation":
            raise ValueError("topic is gone")
        to_folder(messages, topic, batch_id)

    queries = jobs.start_all(_stream(spark, folder), send, f"{work}/cp", trigger={"processingTime": "1 second"})
    with pytest.raises(StreamingQueryException, match="topic is gone"):
        jobs.run_together(queries)
    assert not any(q.isActive for q in queries)


def test_large_segments_are_several_files(spark):
    tables, work = _tmp(), _tmp()
    # Made-up records, one a second.
    records = [_record(0, i, {"user_name": f"u{i}"}, T0 + dt.timedelta(seconds=i)) for i in range(400)]
    spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).write.parquet(f"{tables}/ingest_messages.parquet")
    topic = replay_topic(spark, tables, f"{work}/topic", segments=4, file_records=25)
    assert all(len([n for n in os.listdir(f"{work}/topic/segment={i}") if n.endswith(".parquet")]) == 4 for i in range(4))
    jobs.start_archive(topic, f"{work}/table", f"{work}/cp").awaitTermination()
    batches = spark.read.parquet(f"{work}/table").groupBy("batch_id").agg(F.min("offset"), F.max("offset"), F.count("offset")).orderBy("batch_id").collect()
    assert len(batches) == 4 and sum(b[3] for b in batches) == 400
    # Each micro-batch goes on where the one before it ended.
    assert [b[1] for b in batches] == [0, *[b[2] + 1 for b in batches[:-1]]]


def test_verified_records_are_told_before_the_parse(spark):
    # Made-up values: each way to write the word, and a record without it.
    verified = ['"True"', '" TRUE "', "true", r'"\u0074rue"', r'"T\u0052U\u0045"']
    values = [f'{{"user_name": "u{i}", "user_verified": {v}, "date": "2022-04-01 10:00:00"}}'.encode() for i, v in enumerate([*verified, "false"])]
    records = [("ipl_raw", 0, i, T0, 0, None, bytearray(v)) for i, v in enumerate([*values, b"\xfftrue", b""])]
    topic = spark.createDataFrame(records, TOPIC_RECORD_SCHEMA)
    assert [r.offset for r in topic.where(may_hold_true("value")).orderBy("offset").collect()] == [0, 1, 2, 3, 4, 6]
    (window,) = jobs.window_count_stream(topic).collect()
    assert window["count"] == 5 and window.usernames == ["u0", "u1", "u2", "u3", "u4"]
