"""Business questions over the star: songs, artists, listeners and time.

Counts are fact rows (one per play and matching song).  Dimensions may hold
several rows for one id, so each is reduced to one row per key before it is
joined, and ranking ties are broken on the key so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.text import region_of
from tunestar.functions.timeparts import week_monday
from tunestar.operators.ranking import top_k, top_k_per_group
from tunestar.plans import star
from tunestar.sources import tables


def top_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with most fact rows; title is the smallest of the id's titles."""
    plays = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count("*").alias("plays"))
    head = top_k(plays, k, [F.col("plays").desc(), F.col("song_id")])
    titles = songs.groupBy(F.col("id").alias("song_id")).agg(F.min("title").alias("title"))
    return head.join(titles, "song_id", "left").select("rank", "song_id", "title", "plays").orderBy("rank")


def top_artists(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with most fact rows, with their distinct songs played."""
    per_artist = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count("*").alias("plays"), F.count_distinct("song_id").alias("songs"))
    )
    head = top_k(per_artist, k, [F.col("plays").desc(), F.col("artist_id")])
    names = artists.groupBy(F.col("id").alias("artist_id")).agg(F.min("name").alias("name"))
    return head.join(names, "artist_id", "left").select("rank", "artist_id", "name", "plays", "songs").orderBy("rank")


def listener_profile(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Plays and distinct listeners by location, level, gender and all three.

    grouping_id has bit 4 for location, 2 for level, 1 for gender set when
    that column is not grouped.
    """
    genders = users.groupBy(F.col("id").alias("user_id")).agg(F.min("gender").alias("gender"))
    rows = fact.join(genders, "user_id", "left")
    return (
        rows.groupingSets(
            [["location"], ["level"], ["gender"], ["location", "level", "gender"]],
            "location",
            "level",
            "gender",
        )
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .select("location", "level", "gender", "grouping_id", "plays", "listeners")
    )


def popular_times(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Plays by hour, by weekday and by both (grouping_id bit 2 = hour, 1 = weekday)."""
    instants = time.select("start_time", "hour", "weekday").dropDuplicates(["start_time"])
    rows = fact.select("start_time").join(instants, "start_time")
    return (
        rows.groupingSets([["hour"], ["weekday"], ["hour", "weekday"]], "hour", "weekday")
        .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count("*").alias("plays"))
        .select("hour", "weekday", "grouping_id", "plays")
    )


def top_songs_by_region(fact: DataFrame, k: int = 5) -> DataFrame:
    """Top k songs per listener region (the code after the location's last comma)."""
    rows = fact.where(F.col("song_id").isNotNull()).withColumn("region", region_of("location"))
    counts = rows.where(F.col("region").isNotNull()).groupBy("region", "song_id").agg(F.count("*").alias("plays"))
    ranked = top_k_per_group(counts, ["region"], k, [F.col("plays").desc(), F.col("song_id")])
    return ranked.select("region", "rank", "song_id", "plays")


def weekly_song_chart(fact: DataFrame, k: int = 10) -> DataFrame:
    """Weekly top-k songs (weeks from Monday) with each song's rank a week before."""
    rows = fact.where(F.col("song_id").isNotNull()).withColumn("week_start", week_monday(F.col("start_time")))
    counts = rows.groupBy("week_start", "song_id").agg(F.count("*").alias("plays"))
    chart = top_k_per_group(counts, ["week_start"], k, [F.col("plays").desc(), F.col("song_id")])
    prev = chart.select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", F.col("rank").alias("prev_rank")
    )
    return chart.join(prev, ["week_start", "song_id"], "left").select(
        "week_start", "rank", "song_id", "plays", "prev_rank"
    )


def plays_by_release_decade(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and distinct songs per release decade (null for unknown year 0)."""
    years = songs.groupBy(F.col("id").alias("song_id")).agg(F.max("year").alias("year"))
    rows = fact.where(F.col("song_id").isNotNull()).join(years, "song_id", "left")
    decade = F.when(F.col("year") != 0, (F.floor(F.col("year") / 10) * 10).cast("int"))
    return (
        rows.withColumn("decade", decade)
        .groupBy("decade")
        .agg(F.count("*").alias("plays"), F.count_distinct("song_id").alias("songs"))
    )


def plays_by_artist_location(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays and distinct artists by the artist's smallest catalog location."""
    locations = artists.groupBy(F.col("id").alias("artist_id")).agg(F.min("location").alias("location"))
    rows = fact.where(F.col("artist_id").isNotNull()).select("artist_id").join(locations, "artist_id", "left")
    return rows.groupBy("location").agg(
        F.count("*").alias("plays"), F.count_distinct("artist_id").alias("artists")
    )


# ---------------------------------------------------------------- jobs


def _fact_and_catalog(spark: SparkSession, source_dir: str):
    events = tables.listen_events(spark, source_dir)
    catalog = tables.song_catalog(spark, source_dir)
    return events, catalog, star.fact_rows(events, star.songs_dim(catalog))


def top_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, catalog, fact = _fact_and_catalog(spark, source_dir)
    return top_songs(fact, star.songs_dim(catalog))


def top_artists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, catalog, fact = _fact_and_catalog(spark, source_dir)
    return top_artists(fact, star.artists_dim(catalog))


def listener_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _, fact = _fact_and_catalog(spark, source_dir)
    return listener_profile(fact, star.users_dim(events))


def popular_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _, fact = _fact_and_catalog(spark, source_dir)
    return popular_times(fact, star.time_dim(events))


def top_songs_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_songs_by_region(_fact_and_catalog(spark, source_dir)[2])


def weekly_song_chart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_song_chart(_fact_and_catalog(spark, source_dir)[2])


def plays_by_release_decade_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, catalog, fact = _fact_and_catalog(spark, source_dir)
    return plays_by_release_decade(fact, star.songs_dim(catalog))


def plays_by_artist_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, catalog, fact = _fact_and_catalog(spark, source_dir)
    return plays_by_artist_location(fact, star.artists_dim(catalog))


def artist_reach_by_region(fact: DataFrame) -> DataFrame:
    """Distinct listeners and plays per catalog artist and listener region."""
    rows = fact.where(F.col("artist_id").isNotNull()).withColumn("region", region_of("location"))
    return (
        rows.where(F.col("region").isNotNull())
        .groupBy("artist_id", "region")
        .agg(F.count_distinct("user_id").alias("listeners"), F.count("*").alias("plays"))
    )


def artist_reach_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_reach_by_region(_fact_and_catalog(spark, source_dir)[2])
