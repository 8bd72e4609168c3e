"""The star builders on the hand-made fixture, in a New York time-zone session."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tunestar.operators import texts
from tunestar.plans import analytics, star
from tunestar.warehouse import Warehouse


@pytest.fixture(scope="module")
def ev(spark):
    return fixtures.events(spark)


@pytest.fixture(scope="module")
def cat(spark):
    return fixtures.catalog(spark)


def test_songs_round_durations(cat):
    got = sorted((r.id, r.duration) for r in star.songs_dim(cat).collect())
    assert got == [("S1", Decimal(200)), ("S2", Decimal(151)), ("S3", Decimal(100)), ("S4", Decimal(100))]


def test_artists_keep_conflicting_records(cat):
    got = Counter((r.id, r.location, r.latitude, r.longitude) for r in star.artists_dim(cat).collect())
    assert got == Counter(
        {
            ("A1", "Oslo", Decimal(60), Decimal(11)): 1,
            ("A1", None, None, None): 1,
            ("A2", "Lima", Decimal(-12), Decimal(-77)): 1,
            ("A3", None, None, None): 1,
        }
    )


def test_users_from_last_event(ev):
    got = sorted((r.id, r.level) for r in star.users_dim(ev).collect())
    assert got == [(1, "paid"), (3, "free"), (3, "paid"), (4, "paid")]


def test_users_latest_play_keeps_user_two(ev):
    ids = {r.id for r in star.users_dim_latest_play(ev).collect()}
    assert ids == {1, 2, 3, 4}


def test_time_dimension(ev, spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    got = sorted((r.start_time, r.week, r.weekday) for r in star.time_dim(ev).collect())
    assert got == [
        (dt.datetime(2024, 1, 7, 0, 0), 1, 0),
        (dt.datetime(2024, 1, 7, 1, 0), 1, 0),
        (dt.datetime(2024, 3, 10, 2, 30), 10, 0),
        (dt.datetime(2024, 12, 30, 0, 0), 1, 1),
    ]


def test_fact_rows_and_ids(ev, cat):
    fact = star.songplays_fact(ev, star.songs_dim(cat))
    rows = fact.collect()
    assert Counter((r.user_id, r.song_id) for r in rows) == Counter(
        {(1, "S1"): 2, (2, "S3"): 1, (2, "S4"): 1, (3, None): 1, (3, "S2"): 1, (4, None): 2}
    )
    assert sorted(r.id for r in rows) == list(range(8))


def test_counts_per_song_artist_hour(ev, cat, spark):
    songs = star.songs_dim(cat)
    fact = star.fact_rows(ev, songs)
    per_song = {r.song_id: r.plays for r in analytics.top_songs(fact, songs).collect()}
    assert per_song == {"S1": 2, "S2": 1, "S3": 1, "S4": 1}
    per_artist = {r.artist_id: r.plays for r in analytics.top_artists(fact, star.artists_dim(cat)).collect()}
    assert per_artist == {"A1": 3, "A2": 1, "A3": 1}
    times = analytics.popular_times(fact, star.time_dim(ev)).where("grouping_id = 1").collect()
    assert {r.hour: r.plays for r in times} == {0: 3, 1: 3, 2: 2}


def test_fact_rows_without_user_row(ev, cat):
    fact = star.fact_rows(ev, star.songs_dim(cat))
    users = star.users_dim(ev)
    orphans = fact.join(users, fact.user_id == users.id, "left_anti").collect()
    assert sorted(r.user_id for r in orphans) == [2, 2]


def test_play_without_user_stops_the_fact(spark, cat):
    bad = fixtures.events(spark, extra=[(None, "NextSong", 1704600000, "free", "Alpha", 200.2)])
    with pytest.raises(star.BuildError):
        star.songplays_fact(bad, star.songs_dim(cat))


def test_over_width_location_stops_the_fact(spark, cat):
    ev = fixtures.events(spark)
    long_loc = ev.withColumn("location", F.when(F.col("userId") == 1, F.lit("x" * 300)).otherwise(F.col("location")))
    with pytest.raises(star.BuildError):
        star.songplays_fact(long_loc, star.songs_dim(cat))


def test_one_per_key_variants(cat):
    artists = {r.id: r.location for r in star.artists_dim_one_per_key(cat).collect()}
    assert artists == {"A1": "Oslo", "A2": "Lima", "A3": None}
    assert star.songs_dim_one_per_key(cat).count() == 4


def test_exact_lengths_with_scale_five(ev, cat):
    fact = star.fact_rows(ev, star.songs_dim(cat, scale=5), scale=5)
    rows = fact.collect()
    assert len(rows) == 7
    assert sum(r.song_id is None for r in rows) == 4


def test_fact_for_a_report_is_numbered_but_not_checked(spark):
    rows = star.fact_rows(fixtures.events(spark), star.songs_dim(fixtures.catalog(spark)))
    with star.numbered_fact(rows.withColumn("session_id", F.lit(None).cast("long"))) as fact:
        assert sorted(r.id for r in fact.collect()) == list(range(rows.count()))


@pytest.mark.parametrize("most, kind", [(3, "bigint"), (2, "string")])
def test_texts_come_back_also_when_there_are_too_many_to_number(spark, most, kind):
    df = spark.createDataFrame([(1, "a", "b"), (2, None, "a"), (3, "", None), (3, "", None)], "n int, x string, y string")
    with texts.numbered_texts(df, ["x", "y"], most) as numbers:
        short = texts.with_numbers(df, ["x", "y"], numbers)
        assert short.dtypes == [("n", "int"), ("x", kind), ("y", kind)]
        assert sorted(texts.with_texts(short, ["x", "y"], numbers).collect(), key=str) == sorted(df.collect(), key=str)
