"""Schemas shared by the batch and streaming paths."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of an exported tweet, in export order. Every field is a
# nullable string: values are taken exactly as exported, with no inference.
TWEET_FIELDS = (
    "user_name",
    "user_location",
    "user_description",
    "user_created",
    "user_followers",
    "user_friends",
    "user_favourites",
    "user_verified",
    "date",
    "text",
    "hashtags",
    "source",
    "is_retweet",
)

TWEET_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in TWEET_FIELDS])

# A record as a Kafka source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One message of the windowed-count topic.
WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("start_time", T.StringType(), True),
        T.StructField("end_time", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
        T.StructField("usernames", T.ArrayType(T.StringType(), True), True),
    ]
)

# Names of the raw topic and of the four result topics.
RAW_TOPIC = "ipl_raw"
VERIFIED_TOPIC = "VerifiedUserCheck"
GEO_TOPIC = "GeoLocation"
TEAM_TOPIC = "TeamSpecific"
WINDOW_TOPIC = "VerifiedUserWindowedCount"

# Result tables: data columns with their SQL types and whether NULL is
# allowed. Every table also has an identity ``id``; the three stream tables
# add an insert ``timestamp``.
RESULT_TABLES = {
    "verified_tweets": {
        "columns": [("user_name", "string", False), ("user_verified", "boolean", False), ("text", "string", False)],
        "insert_time": True,
    },
    "team_mentions": {
        "columns": [("user_name", "string", False), ("text", "string", False), ("hashtags", "string", False)],
        "insert_time": True,
    },
    "geo_location": {
        "columns": [("user_name", "string", False), ("text", "string", False), ("location", "string", False)],
        "insert_time": True,
    },
    "verified_tweets_batch": {
        "columns": [("user_name", "string", True), ("text", "string", True), ("user_verified", "boolean", True)],
        "insert_time": False,
    },
    "geo_tweets_batch": {
        "columns": [
            ("user_name", "string", True),
            ("text", "string", True),
            ("user_location", "string", True),
            ("user_verified", "boolean", True),
        ],
        "insert_time": False,
    },
    "team_tweets_batch": {
        "columns": [
            ("user_name", "string", True),
            ("text", "string", True),
            ("hashtags", "string", True),
            ("user_verified", "boolean", True),
        ],
        "insert_time": False,
    },
}
