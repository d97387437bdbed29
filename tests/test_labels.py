"""Label expressions on literal rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from pitchwire.functions import labels as L


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_verified_filter_trims_spaces_only(spark):
    values = ["True", " TRUE ", "true", "False", "yes", "1", "\ttrue", "true ", None, "maybe"]
    assert _one(spark, values, L.is_verified) == [True, True, True, False, False, False, False, True, False, False]


def test_stream_flag_is_untrimmed(spark):
    values = ["True", " TRUE ", "true", "False", None]
    assert _one(spark, values, L.verified_flag) == [True, False, True, False, False]


def test_batch_boolean_words(spark):
    values = ["True", " TRUE ", "yes", "ye", "on", "of", "off", "o", "1", "0", "\tfalse\n", "maybe", None, "tru", "fals"]
    got = _one(spark, values, L.batch_boolean)
    assert got == [True, True, True, True, True, False, False, None, True, False, False, None, None, True, False]
    ok = _one(spark, values, L.batch_boolean_ok)
    assert ok == [True] * 7 + [False] + [True] * 3 + [False, True, True, True]


def test_city_labels_word_rules(spark):
    cases = {
        "Mumbai, India": "Mumbai",
        "New Delhi": "Delhi",
        "delhi": "Delhi",
        "NewDelhi, India": "Delhi",
        "Navi Mumbai": "Mumbai",
        "Mumbai / Delhi": "Delhi",
        "Mumbaikar": None,
        "Delhi_NCR": None,
        "Delhi-NCR": "Delhi",
        "new\tdelhi": "Delhi",
        "MUMBAI": "Mumbai",
        "édelhi": None,
        "delhiभारत": None,
        "xdelhi": None,
        "delhi2": None,
        "Bombay": None,
        "": None,
        None: None,
    }
    assert _one(spark, list(cases), L.city_of) == list(cases.values())
    assert _one(spark, list(cases), L.in_cities) == [v is not None for v in cases.values()]


def test_team_filters(spark):
    values = ["['IPL2022', 'RCB']", "rcb", "['GT'] csk", "['KKR', 'csk'] ['RCB']", "['WeAreRCB']", "['KKR']", "[\nrcb]", None]
    assert _one(spark, values, L.loose_team) == [True, True, True, True, True, False, True, False]
    assert _one(spark, values, L.bracketed_team) == [True, False, False, True, True, False, False, False]


def test_event_time_is_strict(spark):
    values = [
        "2022-04-01 10:00:00",
        "junk",
        "2022-04-01",
        "2022-02-30 10:00:00",
        "2022-04-01 10:00:00.5",
        "2022-04-01 10:00:00+00:00",
        "2022-04-01T10:00:00Z",
        " 2022-04-01 10:00:00",
        "01/04/2022 10:00:00",
        "2022-04-01 25:00:00",
        "1648807200",
        "",
        None,
    ]
    got = _one(spark, values, L.event_time)
    assert got[0].replace(tzinfo=None) == dt.datetime(2022, 4, 1, 10, 0, 0)
    assert got[1:] == [None] * (len(values) - 1)
