"""A small hand-made catalog and event log that pins the star's semantics.

All names, titles and listeners here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_SCHEMA = (
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
    "artist_name string, song_id string, title string, duration double, year int"
)
EVENT_SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration bigint, "
    "sessionId bigint, song string, status int, ts bigint, userAgent string, userId bigint, log_file string"
)

CATALOG = [
    # song, title, artist, name, location, lat, lon, year, duration
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 2001, 200.2),
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.91, 10.75, 2001, 200.2),
    ("S2", "Beta", "A1", "Ann", None, None, None, 0, 150.5),
    ("S3", "Gamma", "A2", "Bo", "Lima", -12.05, -77.04, 1999, 99.6),
    ("S4", "Gamma", "A3", "Cy", None, None, None, 2010, 100.4),
]

EVENTS = [
    # user, page, ts, level, song, length
    (1, "NextSong", 1704585600, "free", "Alpha", 200.2),
    (1, "NextSong", 1704589200, "paid", "Alpha", 199.8),
    (2, "NextSong", 1704589200, "free", "Gamma", 99.6),
    (2, "Logout", 1704592800, "free", None, None),
    (3, "NextSong", 1735516800, "free", "Delta", 10.0),
    (3, "NextSong", 1735516800, "paid", "Beta", 150.5),
    (None, "Home", 1704596400, "free", None, None),
    (4, "NextSong", 1710037800, "paid", "alpha", 200.2),
    (4, "NextSong", 1710037800, "paid", "alpha", 200.2),
]


def catalog(spark: SparkSession) -> DataFrame:
    rows = [(1, a, lat, lon, loc, name, s, t, dur, y) for s, t, a, name, loc, lat, lon, y, dur in CATALOG]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def events(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    rows = []
    for i, (u, page, ts, level, song, length) in enumerate(EVENTS + (extra or [])):
        known = u is not None
        rows.append(
            (
                None, "Logged In" if known else "Guest", f"First{u}" if known else None,
                ("F" if u % 2 == 0 else "M") if known else None, i, f"Last{u}" if known else None,
                length, level, "Town, ST" if known else None, "PUT", page, 1700000000000,
                1, song, 200, ts, "agent-1", u, "log_data/2024/01/2024-01-07-events.json",
            )
        )
    return spark.createDataFrame(rows, EVENT_SCHEMA)
