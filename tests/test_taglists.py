"""Hashtag list parsing against Python's own literal parser."""

import ast
import warnings

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchwire.functions.taglists import format_team_tags, parse_tag_list, team_tags


def _python(text):
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", SyntaxWarning)
            v = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if isinstance(v, (list, tuple)) and all(isinstance(x, str) for x in v):
        return list(v)
    return None


ODD = [
    "['IPL2022', 'RCB']",
    "['a',]",
    "('a', 'b')",
    "('a')",
    "('a',)",
    "()",
    "[]",
    "['a', None]",
    "['rcb\\xa0']",
    "[RCB, IPL]",
    "['MI', 1]",
    "['GT'] csk",
    "[\"RCB's\", 'MI']",
    "['a' 'b']",
    "nan",
    "rcb",
    "['KKR', 'csk'] ['RCB']",
    "['IPL2022'];['CSK']",
    "['CSK'",
    " ['x'] ",
    "['\\u00c9lite', u'x', r'\\n', '\\101\\n\\\\']",
    "['\\U0001F600', '\\x4']",
    "['a',,]",
    "[,]",
    "['\\q']",
    "",
    "\n['a']",
    "\x0b['a']",
    "\x0c['a'] \r\n",
    "['a'] # c",
    "['a', # it's a comment\n 'b']",
    "['a' \\\n]",
    "# c\n['a']",
    "['a' # x'y'\n 'b']",
]


def _check(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = [None if r[0] is None else list(r[0]) for r in df.select(parse_tag_list("h")).collect()]
    assert got == [_python(t) if t is not None else None for t in texts]


def test_odd_values_match_python(spark):
    _check(spark, ODD + [None])


def test_table_values_match_python(spark, odd):
    rows = spark.read.parquet(f"{odd}/tweet_records.parquet").select("hashtags").distinct().collect()
    texts = [r[0] for r in rows if r[0] is not None]
    _check(spark, texts)


_items = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=6)


@settings(max_examples=60, deadline=None)
@given(st.lists(_items, max_size=5), st.sampled_from(["list", "tuple"]), st.booleans())
def test_generated_lists_round_trip(spark, items, kind, trailing):
    text = repr(items if kind == "list" else tuple(items))
    if trailing and items:
        text = text[:-1] + "," + text[-1]
    _check(spark, [text])


def test_team_tags_and_format(spark):
    df = spark.createDataFrame([("[\"RCB's\", 'MI', 'csk', 'CSK']",), ("['KKR']",), ("rcb",)], "h string")
    rows = df.select(team_tags(parse_tag_list("h")).alias("t")).select("t", format_team_tags("t").alias("f")).collect()
    assert rows[0].t == ["RCB's", "csk", "CSK"] and rows[0].f == "[RCBs, csk, CSK]"
    assert rows[1].t == [] and rows[1].f is None
    assert rows[2].t is None and rows[2].f is None


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([("['a']",)], "h string").select(parse_tag_list(F.col("h")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


_junk = st.text(alphabet=list("[](),'\" \\abRCBxu0\t\n#\x0b\x0c"), max_size=14)


@settings(max_examples=150, deadline=None)
@given(st.lists(_junk, min_size=20, max_size=20))
def test_random_text_matches_python(spark, texts):
    _check(spark, texts)
