"""Which catalog song a listener heard, and what follows from it.

The fact joins plays to songs by exact title and whole-second length, which
misses texts in another case and multiplies plays where songs share both.
Here every played track finds at most one catalog record: artist and title
must agree apart from case and outer white space, and the nearest length wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.text import trim_space
from tunestar.functions.timeparts import epoch_to_date
from tunestar.operators.relational import filter_plays
from tunestar.sources import tables

TRACK = ["artist", "song", "length"]
#: Pages that end the song before them.
ENDS = ("NextSong", "Roll Advert", "Logout")


def match_tracks(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per played (artist, song, length): plays, song_id and artist_id, null where nothing matches.

    Equally near records are told apart by the smaller song_id, then artist_id.
    """
    tracks = plays.groupBy(*TRACK).agg(F.count(F.lit(1)).alias("plays"))
    records = catalog.select(
        F.lower(trim_space("artist_name")).alias("_artist"),
        F.lower(trim_space("title")).alias("_title"),
        F.col("duration").cast("double").alias("_duration"),
        F.col("song_id").alias("_song_id"),
        F.col("artist_id").alias("_artist_id"),
    ).distinct()
    same = (F.lower(trim_space("artist")) == F.col("_artist")) & (F.lower(trim_space("song")) == F.col("_title"))
    apart = F.coalesce(F.round(F.abs(F.col("_duration") - F.col("length")), 5), F.lit(0.0))
    candidate = F.when(F.col("_song_id").isNotNull(), F.struct(apart.alias("apart"), "_song_id", "_artist_id"))
    return (
        tracks.join(records, same, "left")
        .groupBy(*TRACK, "plays")
        .agg(F.min(candidate).alias("best"))
        .select(*TRACK, "plays", F.col("best._song_id").alias("song_id"), F.col("best._artist_id").alias("artist_id"))
    )


def with_match(plays: DataFrame, catalog: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Every play with the song_id and artist_id of its track.

    ``among`` can name rows with the same tracks that are cheaper to read than ``plays``.
    """
    found = match_tracks(plays if among is None else among, catalog).where(F.col("song_id").isNotNull())
    found = found.select(*[F.col(c).alias(f"_{c}") for c in TRACK], "song_id", "artist_id")
    same = F.lit(True)
    for c in TRACK[:2]:
        same &= F.col(c) == F.col(f"_{c}")
    return plays.join(found, same & F.col("length").eqNullSafe(F.col("_length")), "left").drop(*[f"_{c}" for c in TRACK])


def logged_once(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the distinct ``rows``; a SHA-256 digest stands for all other columns in the shuffle."""
    others = F.struct(*[c for c in rows.columns if c not in columns])
    digest = F.unhex(F.sha2(F.to_json(others), 256)).alias("_others")
    return rows.select(*columns, digest).distinct().drop("_others")


def royalty_shares(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each artist's share of the plays per month and level; a play logged twice counts once.

    Plays of unknown songs are a share of their own, under a null artist.
    """
    logged = filter_plays(events).where(F.col("ts").isNotNull())
    plays = logged_once(logged, [*TRACK, "level", "ts"])
    counted = (
        with_match(plays, catalog, among=logged)
        .groupBy(F.trunc(epoch_to_date("ts"), "month").alias("month"), "level", "artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    whole = Window.partitionBy("month", "level")
    return counted.withColumn("share", F.col("plays") / F.sum("plays").over(whole))


def skip_signals(phone_events: DataFrame, catalog: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Per catalog song, how many plays listeners left before ``fraction`` of its length.

    A play ends at the session's next song, advert or logout; a play without
    such an end, or without a length above 0, is counted but not judged.
    """
    rows = phone_events.distinct()
    place = ["userId", "sessionId", "itemInSession"]
    later = Window.partitionBy("userId", "sessionId").orderBy("itemInSession").rowsBetween(1, Window.unboundedFollowing)
    ends = (
        rows.groupBy(*place)
        .agg(F.min(F.when(F.col("page").isin(*ENDS), F.col("ts"))).alias("_end"))
        .withColumn("end_ts", F.first("_end", ignorenulls=True).over(later))
        .drop("_end")
    )
    plays = with_match(filter_plays(rows).join(ends, place), catalog)
    judged = F.coalesce(F.col("end_ts").isNotNull() & (F.col("length") > 0), F.lit(False))
    early = judged & (F.col("end_ts") - F.col("ts") < F.lit(fraction) * F.col("length"))
    return (
        plays.groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(judged).alias("judged_plays"),
            F.count_if(early).alias("early_plays"),
        )
        .withColumn("early_share", F.try_divide("early_plays", "judged_plays"))
    )


# ---------------------------------------------------------------- jobs


def match_played_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog song behind every played track."""
    plays = filter_plays(tables.listen_events(spark, source_dir))
    return match_tracks(plays, tables.song_catalog(spark, source_dir))


def royalty_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists' shares of each month's plays, for paying out income."""
    return royalty_shares(tables.listen_events(spark, source_dir), tables.song_catalog(spark, source_dir))


def skip_signals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often listeners leave each catalog song early, from the phone app's events."""
    phone = spark.read.parquet(tables.table_path(source_dir, "phone_events"))
    return skip_signals(phone, tables.song_catalog(spark, source_dir))
