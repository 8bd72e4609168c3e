"""Skips and royalties on small tables made up for the test."""

from __future__ import annotations

from tunestar.plans import tracks

CATALOG = [("AR1", "Ann", "SO1", "One", 100.0), ("AR1", "Ann", "SO2", "One", 160.0), ("AR2", "Bo", "SO3", "Two", 50.0)]


def catalog(spark):
    return spark.createDataFrame(
        CATALOG, "artist_id string, artist_name string, song_id string, title string, duration double"
    )


def play(item: int, ts: int, artist: str, song: str, length: float) -> tuple:
    return (1, 1, item, ts, "NextSong", artist, song, length)


def test_skip_signals(spark):
    rows = [
        play(0, 0, "ann ", "ONE", 101.0),
        (1, 1, 1, 10, "Thumbs Up", None, None, None),  # leaves the song playing
        play(2, 20, "Ann", "One", 155.0),  # the first song ended after 20 of 101 seconds
        (1, 1, 3, 170, "Roll Advert", None, None, None),
        play(4, 200, "Bo", "Two", 50.0),  # no end in the session
        play(4, 200, "Bo", "Two", 50.0),  # logged twice
    ]
    schema = "userId long, sessionId long, itemInSession int, ts long, page string, artist string, song string, length double"
    got = {r.song_id: tuple(r)[1:] for r in tracks.skip_signals(spark.createDataFrame(rows, schema), catalog(spark)).collect()}
    assert got == {"SO1": (1, 1, 1, 1.0), "SO2": (1, 1, 0, 0.0), "SO3": (1, 0, 0, None)}


def test_royalty_shares(spark):
    rows = [(1, "NextSong", 1704070000, "free", "Ann", "One", 100.0), (2, "NextSong", 1704070001, "free", "X", "Y", None)]
    rows += [rows[0], (3, "NextSong", 1704070002, "free", "Bo", "Two", None), (4, "Home", 1704070003, "free", None, None, None)]
    schema = "userId long, page string, ts long, level string, artist string, song string, length double"
    got = {r.artist_id: (r.plays, round(r.share, 6)) for r in tracks.royalty_shares(spark.createDataFrame(rows, schema), catalog(spark)).collect()}
    assert got == {"AR1": (1, 0.333333), "AR2": (1, 0.333333), None: (1, 0.333333)}


def test_logged_once_tells_rows_apart_by_every_column(spark):
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (1, "a", ""), (2, "a", None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "ts int, x string, y string")
    assert sorted(tracks.logged_once(df, ["ts"]).collect(), key=str) == sorted([(1,), (1,), (1,), (2,), (None,)], key=str)
