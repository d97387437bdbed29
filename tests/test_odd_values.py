"""Odd input values, all made up for these tests, and what they give."""

import time

import pytest

from pitchwire.functions import codec, labels, taglists

MESSAGES = [
    ('{"user_name": "a"}\n', "a", None),
    ('\t{"user_name": "a"}', "a", None),
    ('{"user_name": "a"} {"user_name": "b"}', None, "not_json"),
    ('{"user_name": "a"} x}', None, "not_json"),
    ("{'user_name': 'a'}", None, "not_json"),
    ('{1: 2, "user_name": "a"}', None, "not_json"),
    ('{"user_name": "a", "user_name": "b"}', "b", None),
    ('{"user_name": "\\"NaN\\""}', '"NaN"', None),
    ('{"user_name": NaN}', None, None),
    ('{"user_name": 1.0E7}', "1.0E7", None),
    ("[1]", None, "not_object"),
    ("5", None, "not_object"),
    ('{"user_name": "a', None, "not_json"),
    ("", None, "empty"),
]


def test_messages(spark):
    df = spark.createDataFrame([(i, bytearray(m[0].encode())) for i, m in enumerate(MESSAGES)], "i int, value binary")
    rows = df.select("i", codec.decode_fields("value")["user_name"].alias("name"), codec.reject_reason("value").alias("why")).collect()
    assert {r.i: (r.name, r.why) for r in rows} == {i: m[1:] for i, m in enumerate(MESSAGES)}


@pytest.mark.parametrize(
    ("text", "tags"),
    [
        (r"['\U00110000']", None),
        (r"['\ud83d\ude00']", ["\U0001f600"]),
        (r"['\ud83d']", ["\ufffd"]),
        ("['RCB', '''it's''']", ["RCB", "it's"]),
        ('["""x"y""", ""]', ['x"y', ""]),
        ("['a''b']", ["ab"]),
        ("['''a']", None),
    ],
)
def test_tag_lists(spark, text, tags):
    assert spark.createDataFrame([(text,)], "hashtags string").select(taglists.parse_tag_list()).first()[0] == tags


def test_bracketed_team_takes_linear_time(spark):
    rows = [("[rcb" * 4000,), ("x[ a rcb ]",), ("a]\n[csk\n]",), ("[a\n[b csk]",), (None,)]
    df = spark.createDataFrame(rows, "hashtags string").select(labels.bracketed_team().alias("x"))
    df.collect()
    start = time.perf_counter()
    assert [r.x for r in df.collect()] == [False, True, False, True, False]
    assert time.perf_counter() - start < 5


def test_signed_years_are_no_event_time(spark):
    df = spark.createDataFrame([("+12022-04-01 10:00:00",), ("-2022-04-01 10:00:00",)], "date string")
    assert [r[0] for r in df.select(labels.event_time()).collect()] == [None, None]
