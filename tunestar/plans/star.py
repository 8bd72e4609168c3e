"""Builders of the star schema: time, artists, songs, users and songplays.

Each builder is a pure function from staging DataFrames to a dimension or
fact DataFrame.  Inputs may be the typed event log (``ts`` as bigint,
``length`` as double) or the stg_events table (decimals); both give the
same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import whole_number
from tunestar.functions.text import byte_length
from tunestar.functions.timeparts import (
    epoch_to_timestamp,
    part_day,
    part_hour,
    part_month,
    part_week,
    part_weekday,
    part_year,
)
from tunestar.operators.ids import assign_dense_ids, numbered, range_count
from tunestar.operators.relational import PLAY_PAGE, filter_plays, latest_rows, match_catalog, one_per_key
from tunestar.operators.texts import numbered_texts, with_numbers, with_texts
from tunestar.sources import tables
from tunestar.specs import FACT_COLUMNS, SONGPLAYS

if TYPE_CHECKING:
    from tunestar.warehouse import Warehouse


class BuildError(RuntimeError):
    """A star table failed its checks; nothing was written for it."""


# ---------------------------------------------------------------- dimensions


def time_parts(start_time: str = "start_time") -> list:
    return [
        part_hour(start_time).alias("hour"),
        part_day(start_time).alias("day"),
        part_week(start_time).alias("week"),
        part_month(start_time).alias("month"),
        part_year(start_time).alias("year"),
        part_weekday(start_time).alias("weekday"),
    ]


def time_dim(events: DataFrame) -> DataFrame:
    """One row per distinct play instant with hour, day, ISO week, month, year, weekday."""
    instants = (
        filter_plays(events)
        .where(F.col("ts").isNotNull())
        .select(epoch_to_timestamp("ts").alias("start_time"))
        .distinct()
    )
    return instants.select("start_time", *time_parts())


def artists_dim(catalog: DataFrame, scale: int = 0) -> DataFrame:
    """Distinct artist records; coordinates in whole degrees (or ``scale`` decimals)."""
    return catalog.select(
        F.col("artist_id").alias("id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        whole_number("artist_latitude", scale).alias("latitude"),
        whole_number("artist_longitude", scale).alias("longitude"),
    ).distinct()


def songs_dim(catalog: DataFrame, scale: int = 0) -> DataFrame:
    """Distinct song records; durations in whole seconds (or ``scale`` decimals)."""
    return catalog.select(
        F.col("song_id").alias("id"),
        F.col("title"),
        F.col("artist_id"),
        F.col("year").cast("int").alias("year"),
        whole_number("duration", scale).alias("duration"),
    ).distinct()


def artists_dim_one_per_key(catalog: DataFrame) -> DataFrame:
    """One artists row per id: the smallest (name, location, latitude, longitude)."""
    return one_per_key(artists_dim(catalog), "id", ["name", "location", "latitude", "longitude"])


def songs_dim_one_per_key(catalog: DataFrame) -> DataFrame:
    """One songs row per id: the smallest (title, artist_id, year, duration)."""
    return one_per_key(songs_dim(catalog), "id", ["title", "artist_id", "year", "duration"])


PROFILE = ["userId", "firstName", "lastName", "gender", "level"]


def _latest_profiles(events: DataFrame) -> DataFrame:
    """Each listener's profiles at their last instant, with ``page``.

    A profile was seen at the last instant if its own latest instant is the
    listener's.  So only one row per profile is matched, not every event.
    """
    page = F.when(F.col("page") == PLAY_PAGE, F.lit(PLAY_PAGE)).alias("page")
    seen = events.where(F.col("userId").isNotNull()).groupBy(*PROFILE, page).agg(F.max("ts").alias("ts"))
    return latest_rows(seen, "userId", "ts")


def _user_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("userId").cast("long").alias("id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    )


def users_dim(events: DataFrame) -> DataFrame:
    """Profile and level at each user's last event, kept when that event is a play.

    The last instant is taken over every page, so a listener whose last
    event is, say, a Logout gets no row.  Ties at the last instant with
    different attributes give several rows.
    """
    return _user_columns(filter_plays(_latest_profiles(events))).distinct()


def users_dim_latest_play(events: DataFrame) -> DataFrame:
    """Profile and level at each user's last play; every listener with a play is kept."""
    return _user_columns(_latest_profiles(filter_plays(events))).distinct()


# ---------------------------------------------------------------- fact


def fact_rows(events: DataFrame, songs: DataFrame, scale: int = 0) -> DataFrame:
    """Songplays rows without ids: one per play and matching songs row.

    ``scale`` must be the one the songs dimension was built with.
    """
    matched = match_catalog(filter_plays(events), songs, scale)
    return matched.select(
        epoch_to_timestamp("ts").alias("start_time"),
        F.col("userId").cast("long").alias("user_id"),
        F.col("level"),
        F.col("_song_id").alias("song_id"),
        F.col("_artist_id").alias("artist_id"),
        F.col("sessionId").cast("long").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    )


def fact_violations(fact: DataFrame) -> dict[str, int]:
    """Counts of fact rows breaking a required column or a declared width.

    Every play gives at least one fact row, so the materialised fact shows
    every such play and spares a second scan of the event log.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in SONGPLAYS.required()]
    aggs += [F.count_if(byte_length(c) > w).alias(f"long_{c}") for c, w in SONGPLAYS.widths()]
    row = fact.agg(*aggs).first()
    return {k: v for k, v in row.asDict().items() if v}


FACT_ORDER = ["start_time", "user_id", "session_id", "level", "song_id", "artist_id", "location", "user_agent"]


def with_play_ids(rows: DataFrame, start: int = 0) -> DataFrame:
    """Dense ids start, start+1, ... in a fixed order of all fact columns."""
    ided = assign_dense_ids(rows, FACT_ORDER, start=start, partitions=range_count(rows))
    return ided.select("id", *FACT_COLUMNS)


def songplays_fact(events: DataFrame, songs: DataFrame, start_id: int = 0) -> DataFrame:
    """The validated fact with dense ids; raises BuildError on bad plays.

    The ids step materialises the fact once; the checks read that copy.
    """
    return _checked(with_play_ids(fact_rows(events, songs), start_id))


@contextmanager
def numbered_fact(rows: DataFrame, start_id: int = 0) -> Iterator[DataFrame]:
    """Fact ``rows`` with dense ids, in no set order, while the block runs; no copy is left behind.

    The rows stay where the match with the catalog left them.  Only the write
    of the table moves them, in pieces small enough to be sorted in memory.
    """
    with numbered(rows, start_id) as fact:
        yield fact.select("id", *FACT_COLUMNS)


@contextmanager
def checked_fact(rows: DataFrame, start_id: int = 0) -> Iterator[DataFrame]:
    """``numbered_fact``, raising BuildError on bad plays."""
    with numbered_fact(rows, start_id) as fact:
        yield _checked(fact)


def store_fact(
    wh: Warehouse, events: DataFrame, songs: DataFrame, mode: str = "overwrite", start_id: int = 0, check: bool = True
) -> None:
    """Write the fact of ``events`` to the songplays table; with ``check``, raise BuildError first on bad plays.

    The plays are shuffled for the match with the catalog and again for their
    buckets.  Both times numbers stand for the texts that many plays share.
    """
    plays = filter_plays(events)
    with numbered_texts(plays, ["location", "userAgent"]) as texts:
        short = with_numbers(plays, ["location", "userAgent"], texts)
        with numbered_fact(fact_rows(short, songs), start_id) as fact:
            if check:
                _checked(with_texts(fact, ["location", "user_agent"], texts))
            placed = wh.layout("songplays", fact)
            wh.write("songplays", with_texts(placed, ["location", "user_agent"], texts), mode=mode, placed=True)


def _checked(fact: DataFrame) -> DataFrame:
    bad = fact_violations(fact)
    if bad:
        raise BuildError(f"songplays cannot be built: {bad}")
    return fact


# ---------------------------------------------------------------- jobs on (spark, source_dir)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``name`` of a new warehouse, in its declared layout, and read it back."""
    from tunestar.warehouse import Warehouse

    wh = Warehouse.scratch(spark)
    wh.create_all()
    wh.write(name, df, mode="overwrite")
    return wh.table(name)


def build_time_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time table, written ordered by start_time and read back."""
    return _stored(spark, "time", time_dim(tables.listen_events(spark, source_dir)))


def build_artists_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The artists table, written ordered by id and read back."""
    return _stored(spark, "artists", artists_dim(tables.song_catalog(spark, source_dir)))


def build_songs_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songs table, written ordered by id and read back."""
    return _stored(spark, "songs", songs_dim(tables.song_catalog(spark, source_dir)))


def build_users_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users table, written ordered by last_name and read back."""
    return _stored(spark, "users", users_dim(tables.listen_events(spark, source_dir)))


def build_users_dim_latest_play(spark: SparkSession, source_dir: str) -> DataFrame:
    return users_dim_latest_play(tables.listen_events(spark, source_dir))


def build_artists_dim_one_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return artists_dim_one_per_key(tables.song_catalog(spark, source_dir))


def build_songs_dim_one_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return songs_dim_one_per_key(tables.song_catalog(spark, source_dir))


def fact_rows_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows (no ids, no validation) from the event log and the catalog."""
    return fact_rows(tables.listen_events(spark, source_dir), songs_dim(tables.song_catalog(spark, source_dir)))


def build_songplays_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with ids, stored placed by artist and ordered by time, read back."""
    from tunestar.warehouse import Warehouse

    wh = Warehouse.scratch(spark)
    wh.create_all()
    store_fact(wh, tables.listen_events(spark, source_dir), songs_dim(tables.song_catalog(spark, source_dir)))
    return wh.table("songplays")


def assign_play_ids(spark: SparkSession, source_dir: str, stored_max: int = -1) -> DataFrame:
    """Fact rows with ids continuing after ``stored_max`` in a fixed order."""
    return with_play_ids(fact_rows_from(spark, source_dir), stored_max + 1)
