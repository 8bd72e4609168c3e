"""Relational building blocks of the star: filters, the catalog match and
latest-row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.numbers import whole_number

PLAY_PAGE = "NextSong"


def filter_plays(events: DataFrame, page: str = PLAY_PAGE) -> DataFrame:
    """Song-play events: ``page`` equal byte for byte (no trimming or folding)."""
    return events.where(F.col("page") == F.lit(page))


def match_catalog(plays: DataFrame, songs: DataFrame, scale: int = 0) -> DataFrame:
    """Left join of plays to the songs dimension on title and whole seconds.

    ``song`` must equal ``title`` byte for byte and ``length`` rounded half
    away from zero (to whole seconds, or ``scale`` decimals) must equal
    ``duration``.  Nulls never match; a play that
    matches several songs rows appears once per match; an unmatched play
    keeps null ``song_id`` and ``artist_id``.  The songs of a partition are
    hashed: sorting the wide plays would take memory that grows with them.
    Adaptive execution splits the plays of a much played song.
    """
    keyed = plays.withColumn("_length_s", whole_number("length", scale))
    cat = songs.select(
        F.col("id").alias("_song_id"),
        F.col("artist_id").alias("_artist_id"),
        F.col("title").alias("_title"),
        F.col("duration").alias("_duration"),
    ).hint("shuffle_hash")
    cond = (keyed["song"] == cat["_title"]) & (keyed["_length_s"] == cat["_duration"])
    return keyed.join(cat, cond, "left").drop("_title", "_duration", "_length_s")


def latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows of ``df`` whose ``order`` equals the greatest ``order`` of their key.

    The per-key maximum is a partial (map-side) aggregation, and the rows
    are matched back on (key, order) together, so a key holding a large
    share of all rows is spread over many tasks rather than one.
    """
    last = (
        df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
        .groupBy(key)
        .agg(F.max(order).alias("_last"))
    )
    return df.join(last, (df[key] == last[key]) & (df[order] == last["_last"]), "left_semi")


def nulls_last_struct(cols: list[str]) -> Column:
    """A struct that orders ascending by ``cols`` with nulls last."""
    parts: list[Column] = []
    for c in cols:
        parts.append(F.col(c).isNull().alias(f"_{c}_null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def one_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``cols`` (nulls last)."""
    best = df.groupBy(key).agg(F.min(nulls_last_struct(cols)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])
