"""Jobs over the tables, against DuckDB SQL or plain-Python oracles."""

import datetime as dt

import pytest

from pitchwire.plans import cities, tweets
from tests import bruteforce as B
from tests.conftest import duck, normalise

SQL_JOBS = [
    (tweets.verified_filter, tweets.VERIFIED_FILTER_SQL),
    (tweets.location_filter, tweets.LOCATION_FILTER_SQL),
    (tweets.loose_team_filter, tweets.LOOSE_TEAM_FILTER_SQL),
    (tweets.bracketed_team_filter, tweets.BRACKETED_TEAM_FILTER_SQL),
    (tweets.team_filter_disagreements, tweets.TEAM_FILTER_DISAGREEMENTS_SQL),
    (tweets.city_labels, tweets.CITY_LABELS_SQL),
    (tweets.verified_flag_casts, tweets.VERIFIED_FLAG_CASTS_SQL),
    (tweets.tweet_event_time, tweets.TWEET_EVENT_TIME_SQL),
    (tweets.first_tweets, tweets.FIRST_TWEETS_SQL),
    (tweets.tweet_windows, tweets.TWEET_WINDOWS_SQL),
    (cities.city_counts, cities.CITY_COUNTS_SQL),
    (cities.verified_city_counts, cities.VERIFIED_CITY_COUNTS_SQL),
    (cities.running_city_counts, cities.RUNNING_CITY_COUNTS_SQL),
    (tweets.duplicate_tweets, tweets.DUPLICATE_TWEETS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    got = normalise(job(spark, tables_dir).collect())
    exp = normalise(duck(tables_dir).execute(sql).fetchall())
    assert got == exp


def _records(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/tweet_records.parquet").collect()


def test_tweet_labels_match_python(spark, odd):
    got = {r.row_no: r for r in tweets.tweet_labels(spark, odd).collect()}
    for r in _records(spark, odd):
        g = got[r.row_no]
        assert (g.event_time.replace(tzinfo=None) if g.event_time else None) == B.event_time(r.date)
        assert g.verified == B.verified(r.user_verified)
        assert g.verified_flag == B.verified_flag(r.user_verified)
        assert g.city == B.city(r.user_location)
        assert g.loose_team == B.loose(r.hashtags) and g.bracketed_team == B.bracketed(r.hashtags)
        assert (None if g.team_tags is None else list(g.team_tags)) == B.team_tags(r.hashtags)


def test_parse_and_team_tags_jobs(spark, odd):
    parsed = {r.row_no: r for r in tweets.parse_hashtag_lists(spark, odd).collect()}
    team = {r.row_no: r for r in tweets.team_tags_job(spark, odd).collect()}
    for r in _records(spark, odd):
        exp = B.tags(r.hashtags)
        assert (None if parsed[r.row_no].tags is None else list(parsed[r.row_no].tags)) == exp
        assert parsed[r.row_no].ok == (exp is not None)
        if exp is None:
            assert r.row_no not in team
        else:
            tt = B.team_tags(r.hashtags)
            assert list(team[r.row_no].team_tags) == tt
            assert team[r.row_no].formatted == ("[" + ", ".join(tt).replace("'", "") + "]" if tt else None)


def test_numbered_rows_dense(spark, odd):
    rows = tweets.numbered_rows(spark, odd).collect()
    ordered = sorted(rows, key=lambda r: r.row_no)
    assert [r.id for r in ordered] == list(range(1, len(rows) + 1))
    assert len({r.loaded_at for r in rows}) == 1


def test_publish_round_trip(spark, odd):
    import json

    msgs = {r.row_no: r for r in tweets.publish_raw_tweets(spark, odd).collect()}
    for r in _records(spark, odd):
        obj = json.loads(msgs[r.row_no].value)
        assert msgs[r.row_no].topic == "ipl_raw"
        assert {k: obj.get(k) for k in B.decode(None)} == {k: r[k] for k in B.decode(None)}
