"""Cheap answers with stated error bounds: distinct counts, quantiles and
heavy hitters.

* distinct listeners use DataSketches HLL sketches (``hll_sketch_agg``)
  with 2^14 buckets: exact coupon lists while a group is small, then a
  relative standard error near 0.8%, so 5% is over six standard errors;
* play-length quantiles use Spark's quantile summary with accuracy 10,000,
  a rank error of at most n/10,000;
* heavy song titles use Spark's frequent-items sketch (``approx_top_k``),
  which keeps a bounded number of titles and merges per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.timeparts import epoch_to_date
from tunestar.operators.relational import filter_plays
from tunestar.plans import star
from tunestar.sources import tables

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_daily_listeners(events: DataFrame) -> DataFrame:
    plays = filter_plays(events).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return plays.groupBy(epoch_to_date("ts").alias("activity_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", HLL_LG_K)).cast("double").alias("listeners_estimate")
    )


def approx_play_length_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    plays = filter_plays(events).where(F.col("length").isNotNull() & F.col("level").isNotNull())
    q = list(quantiles)
    per_level = plays.groupBy("level").agg(
        F.percentile_approx(F.col("length").cast("double"), q, QUANTILE_ACCURACY).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in q]).alias("quantile"), F.col("v").alias("length_estimate"))
    return per_level.select("level", F.explode(pairs).alias("p")).select(
        "level", F.col("p.quantile").alias("quantile"), F.col("p.length_estimate").alias("length_estimate")
    )


def approx_top_songs(events: DataFrame, counters: int = 10_000, report_share: float = 0.003) -> DataFrame:
    """Song titles with at least ``report_share`` of all plays, by a frequent-items sketch.

    The sketch keeps ``counters`` titles in bounded memory and merges per
    partition.  Its error is a small multiple of N / counters, far below the
    distance between the share reported and the shares it must tell apart.
    """
    plays = filter_plays(events).where(F.col("song").isNotNull())
    most = min(1000, counters)
    summary = plays.agg(F.expr(f"approx_top_k(song, {most}, {counters})").alias("top"), F.count("*").alias("n"))
    top = summary.select("n", F.explode("top").alias("t")).select("n", "t.item", "t.count")
    return top.where(F.col("count") >= F.col("n") * report_share).select(
        F.col("item").alias("song"), F.col("count").cast("double").alias("plays_estimate")
    )


def approx_listeners_per_song(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("listeners_estimate"),
        )
    )


# ---------------------------------------------------------------- jobs


def approx_daily_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_listeners(tables.listen_events(spark, source_dir))


def approx_play_length_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_play_length_quantiles(tables.listen_events(spark, source_dir))


def approx_top_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_songs(tables.listen_events(spark, source_dir))


def approx_listeners_per_song_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_listeners_per_song(star.fact_rows_from(spark, source_dir))
