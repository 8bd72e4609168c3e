"""Monitoring of the raw exports and of listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.plans import activity
from tunestar.sources import raw_json, tables

SESSION_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def quarantine_summary(log_lines: DataFrame, song_bodies: DataFrame) -> DataFrame:
    """Rejected raw documents per source, reason and file, with the file's total.

    source is 'log' or 'catalog'; for the catalog, one file is one
    document, so the file column is the folder holding the file.
    """
    logs = raw_json.parse_log_lines(log_lines).select(
        F.lit("log").alias("source"), F.col("path").alias("file"), raw_json.REASON
    )
    songs = raw_json.parse_song_bodies(song_bodies).select(
        F.lit("catalog").alias("source"), F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("file"), raw_json.REASON
    )
    both = logs.unionByName(songs)
    per_file = both.groupBy("source", "file").agg(
        F.count("*").alias("documents"), F.count_if(F.col(raw_json.REASON).isNotNull()).alias("_rejected")
    )
    rejected = both.where(F.col(raw_json.REASON).isNotNull()).groupBy("source", "file", raw_json.REASON).agg(
        F.count("*").alias("rejected")
    )
    return rejected.join(per_file.drop("_rejected"), ["source", "file"]).select(
        "source", "file", F.col(raw_json.REASON).alias("reason"), "rejected", "documents",
        (F.col("rejected") / F.col("documents")).alias("rejected_share"),
    )


def session_length_distribution(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Quantiles of session duration and plays per gap-derived session, by level.

    A session's level is the level of its listener's plays in it (a
    session with both levels counts under 'mixed').  Quantiles are
    approximate with a rank error of at most n/10,000.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).withColumn("ts", F.col("ts").cast("long"))
    starts = activity.gap_session_starts(rows, gap_seconds)
    tagged = rows.join(starts, ["userId", "ts"])
    sessions = tagged.groupBy("userId", "session_ts").agg(
        (F.max("ts") - F.min("ts")).cast("double").alias("seconds"),
        F.count_if(F.col("page") == "NextSong").cast("double").alias("plays"),
        F.min("level").alias("_lo"),
        F.max("level").alias("_hi"),
    )
    level = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).when(F.col("_lo").isNotNull(), F.lit("mixed"))
    q = list(SESSION_QUANTILES)
    per_level = sessions.withColumn("level", level).groupBy("level").agg(
        F.count("*").alias("sessions"),
        F.percentile_approx("seconds", q, QUANTILE_ACCURACY).alias("_s"),
        F.percentile_approx("plays", q, QUANTILE_ACCURACY).alias("_p"),
    )
    zipped = F.arrays_zip(F.array(*[F.lit(x) for x in q]).alias("quantile"), F.col("_s").alias("s"), F.col("_p").alias("p"))
    return per_level.select("level", "sessions", F.explode(zipped).alias("z")).select(
        "level", "sessions", F.col("z.quantile").alias("quantile"),
        F.col("z.s").alias("duration_seconds"), F.col("z.p").alias("plays"),
    )


def quarantine_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_summary(tables.log_files(spark, source_dir), tables.song_files(spark, source_dir))


def session_length_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_length_distribution(tables.listen_events(spark, source_dir))
