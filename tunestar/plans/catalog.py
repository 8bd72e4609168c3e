"""Catalog coverage and catalog defects.

How well plays find catalog songs, which played songs miss and why, and the
catalog records that disagree with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import whole_number
from tunestar.functions.text import trim_space
from tunestar.functions.timeparts import epoch_to_date
from tunestar.operators.relational import filter_plays
from tunestar.plans import star
from tunestar.sources import tables


def match_counts(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays with ``_matches``: how many songs rows each play matches.

    Songs rows are first counted per (title, whole-second duration), so each
    play joins at most one row and no play is multiplied.
    """
    per_key = songs.groupBy(F.col("title").alias("_t"), F.col("duration").alias("_d")).agg(
        F.count("*").alias("_m")
    )
    keyed = plays.withColumn("_len_s", whole_number("length"))
    joined = keyed.join(per_key, (keyed["song"] == per_key["_t"]) & (keyed["_len_s"] == per_key["_d"]), "left")
    return joined.withColumn("_matches", F.coalesce("_m", F.lit(0))).drop("_t", "_d", "_m")


def match_rate_by_day(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day: plays, matched plays, plays matching several songs, rate."""
    plays = filter_plays(events).where(F.col("ts").isNotNull())
    m = match_counts(plays, songs)
    return (
        m.withColumn("play_date", epoch_to_date("ts"))
        .groupBy("play_date")
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("_matches") >= 1).alias("matched"),
            F.count_if(F.col("_matches") >= 2).alias("fanned_out"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def _fold(c):
    return F.lower(trim_space(c))


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Unmatched plays per (song, whole-second length) with two diagnoses.

    title_known: some songs row has exactly this title (so the length is
    off); folded_match: a songs row of the same length matches once both
    titles are trimmed and lower-cased (so case or spaces are off).
    """
    misses = match_counts(filter_plays(events), songs).where(F.col("_matches") == 0)
    groups = misses.groupBy(F.col("song"), F.col("_len_s").alias("length")).agg(F.count("*").alias("plays"))
    titles = songs.select(F.col("title").alias("_title")).distinct().withColumn("_known", F.lit(True))
    folded = (
        songs.select(_fold(F.col("title")).alias("_ft"), F.col("duration").alias("_fd"))
        .distinct()
        .withColumn("_folded", F.lit(True))
    )
    out = groups.join(titles, groups["song"] == titles["_title"], "left")
    out = out.join(
        folded, (_fold(out["song"]) == folded["_ft"]) & (out["length"] == folded["_fd"]), "left"
    )
    return out.select(
        "song",
        "length",
        "plays",
        F.coalesce("_known", F.lit(False)).alias("title_known"),
        F.coalesce("_folded", F.lit(False)).alias("folded_match"),
    )


def catalog_artist_conflicts(artists: DataFrame) -> DataFrame:
    """Artist ids with several artists-dimension rows, and what differs."""
    return (
        artists.groupBy(F.col("id").alias("artist_id"))
        .agg(
            F.count("*").alias("variants"),
            # A struct is never null, so a null value counts as one value.
            F.count_distinct(F.struct("name")).alias("names"),
            F.count_distinct(F.struct("location")).alias("locations"),
            F.count_distinct(F.struct("latitude", "longitude")).alias("coordinates"),
        )
        .where(F.col("variants") > 1)
    )


def catalog_title_homonyms(songs: DataFrame) -> DataFrame:
    """(title, whole-second duration) pairs held by several song ids."""
    return (
        songs.groupBy("title", "duration")
        .agg(F.count_distinct("id").alias("songs"), F.count_distinct("artist_id").alias("artists"))
        .where(F.col("songs") > 1)
    )


# ---------------------------------------------------------------- jobs


def match_rate_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_rate_by_day(
        tables.listen_events(spark, source_dir), star.songs_dim(tables.song_catalog(spark, source_dir))
    )


def unmatched_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_plays(
        tables.listen_events(spark, source_dir), star.songs_dim(tables.song_catalog(spark, source_dir))
    )


def catalog_artist_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_artist_conflicts(star.artists_dim(tables.song_catalog(spark, source_dir)))


def catalog_title_homonyms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_title_homonyms(star.songs_dim(tables.song_catalog(spark, source_dir)))
