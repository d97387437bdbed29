"""Reports over all tweets against plain Python, on the table of odd rows."""

import datetime as dt
import os
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from pitchwire.plans import accounts, hashtags, history, quality
from pitchwire.schema import TWEET_FIELDS
from tests import bruteforce as B
from tests.conftest import duck, normalise


@pytest.fixture(scope="module")
def records(odd, spark):
    return spark.read.parquet(f"{odd}/tweet_records.parquet").collect()


def tags(text):
    return {t.lower() for t in B.tags(text) or [] if t}


def naive(rows):
    return [tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in rows]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_account_profiles(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = normalise(accounts.account_profiles(spark, tables_dir).collect())
    assert got and got == normalise(duck(tables_dir).execute(accounts.ACCOUNT_PROFILES_SQL).fetchall())


def test_daily_hashtag_trends(spark, odd, records):
    used = defaultdict(list)
    for r in records:
        t = B.event_time(r.date)
        for tag in tags(r.hashtags) if t else ():
            used[t.date(), tag].append(r.user_name)
    days = defaultdict(list)
    for (day, _), names in used.items():
        days[day].append(len(names))
    want = {k: (len(n), len({x for x in n if x is not None}), 1 + sum(m > len(n) for m in days[k[0]])) for k, n in used.items()}
    got = hashtags.daily_hashtag_trends(spark, odd).collect()
    assert {(r.day, r.tag): (r.tweets, r.accounts, r["rank"]) for r in got} == want and len(got) == len(want)


def test_related_hashtags(spark, odd, records):
    lists = [x for x in (tags(r.hashtags) for r in records) if x]
    of, both = Counter(t for x in lists for t in x), Counter((a, b) for x in lists for a in x for b in x if a != b)
    got = {(r.tag, r.related_tag): (r.tweets, r.share, r.lift) for r in hashtags.related_hashtags(spark, odd).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(both)
    for (a, b), (n, share, lift) in got.items():
        assert share == pytest.approx(n / of[a]) and lift == pytest.approx(n / of[a] / (of[b] / len(lists)))
        assert lift == got[b, a][2]


def brute_bursts(rows):
    slots, inside = Counter(), defaultdict(list)
    for name, date, text in rows:
        t = B.event_time(date)
        if t:
            slot = int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 10
            slots[slot] += 1
            inside[slot].append((name, text))
    hot = sorted(s for s, n in slots.items() if n >= 5 and n >= 5 * sum(slots[x] for x in range(s - 360, s) if x in slots) / 360)
    runs = []
    for s in hot:
        if runs and runs[-1][-1] == s - 1:
            runs[-1].append(s)
        else:
            runs.append([s])
    stamp = lambda s: dt.datetime.fromtimestamp(s * 10, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    out = []
    for run in runs:
        tweets = [x for s in run for x in inside[s]]
        count = Counter(t for _, text in tweets for t in tags(text))
        top = min(count, key=lambda t: (-count[t], t)) if count else None
        out.append((stamp(run[0]), stamp(run[-1] + 1), len(tweets), max(slots[s] for s in run), len({n for n, _ in tweets if n is not None}), top))
    return out


def test_tweet_bursts(spark, odd, sf001):
    for tables_dir in (odd, sf001):
        rows = spark.read.parquet(f"{tables_dir}/tweet_records.parquet").select("user_name", "date", "hashtags").collect()
        assert sorted(map(tuple, hashtags.tweet_bursts(spark, tables_dir).collect())) == brute_bursts(rows)


def test_bursts_across_hours(spark):
    # Made-up counts: a run over an hour's border, one right before another,
    # and a window that is busy but not against its hour.
    slots = {359: 6, 360: 7, 361: 9, 363: 5, 719: 5, 720: 100, 721: 2, 1000: 4, 1080: 6, 1081: 5, 1441: 5}
    want = sorted((s, n) for s, n in slots.items() if n >= 5 and n * 360 >= 5 * sum(slots.get(x, 0) for x in range(s - 360, s)))
    got = hashtags.hot_windows(spark.createDataFrame(list(slots.items()), "slot long, n long"))
    assert sorted(map(tuple, got.collect())) == want and (360, 7) in want


def brute_typed(values):
    time = lambda v: B.event_time(v)
    number = lambda v: int(v.removesuffix(".0")) if v and re.fullmatch(r"[0-9]+(\.0)?", v) and int(v.removesuffix(".0")) < 1 << 63 else None
    flag = lambda v: {"true": True, "false": False}.get((v or "").strip(" ").lower())
    read = {"user_created": time, "date": time, "user_followers": number, "user_friends": number, "user_favourites": number, "user_verified": flag, "is_retweet": flag}
    return tuple(read.get(c, lambda v: v or None)(v) for c, v in zip(TWEET_FIELDS, values, strict=True))


def sources(spark, odd):
    exported, malformed = history.split_export(spark, odd)
    messages = [B.decode(r.value) for r in spark.read.parquet(f"{odd}/ingest_messages.parquet").collect()]
    return [tuple(r) for r in exported.select(*TWEET_FIELDS).collect()], malformed.count(), [tuple(m[c] for c in TWEET_FIELDS) for m in messages]


def test_raw_data_quality(spark, odd, records):
    exported, malformed, messages = sources(spark, odd)
    bad = spark.read.parquet(f"{odd}/ingest_messages.parquet").count() - sum(any(x is not None for x in m) for m in messages)
    rows = {"tweet_files": (exported, malformed), "ingest_messages": ([m for m in messages if any(x is not None for x in m)], bad), "tweet_records": ([tuple(r[c] for c in TWEET_FIELDS) for r in records], 0)}
    got = {(r.source, r.field): tuple(r)[2:] for r in quality.raw_data_quality(spark, odd).collect()}
    assert len(got) == 39
    for source, (values, unreadable) in rows.items():
        read = [brute_typed(v) for v in values]
        for i, field in enumerate(TWEET_FIELDS):
            there = [(v[i], t[i]) for v, t in zip(values, read, strict=True) if v[i]]
            want = (len(values), unreadable, len(values) - len(there), sum(t is None for _, t in there), len({v for v, _ in there}))
            assert got[source, field] == want, (source, field)


def test_batch_stream_differences(spark, odd, records):
    by_batch, by_stream = Counter(), Counter()
    for r in records:
        _, ok = B.batch_bool(r.user_verified)
        team = B.team_tags(r.hashtags)
        for question, batch, stream in (
            ("verified", B.verified(r.user_verified), B.verified(r.user_verified)),
            ("city", B.city(r.user_location), B.city(r.user_location)),
            ("team", B.loose(r.hashtags), B.bracketed(r.hashtags) and team),
        ):
            by_batch[question, r.user_name, r.text] += bool(batch and ok)
            by_stream[question, r.user_name, r.text] += bool(stream and r.user_name is not None and r.text is not None)
    want = {k: (by_batch[k], by_stream[k]) for k in by_batch if by_batch[k] != by_stream[k]}
    got = quality.batch_stream_differences(spark, odd).collect()
    assert {tuple(r)[:3]: (r.batch_rows, r.stream_rows) for r in got} == want and len(got) == len(want)
