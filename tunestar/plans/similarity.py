"""Similar artists and songs from shared listeners and shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.ids import assign_dense_ids
from tunestar.operators.pairs import co_occurrence, top_partners
from tunestar.operators.ranking import top_k
from tunestar.operators.relational import filter_plays
from tunestar.session import cut_lineage
from tunestar.sources import tables


def artist_listeners(events: DataFrame) -> DataFrame:
    """Distinct (userId, artist) over plays with both present."""
    return (
        filter_plays(events)
        .where(F.col("userId").isNotNull() & F.col("artist").isNotNull())
        .select("userId", "artist")
        .distinct()
    )


def artist_colisteners(events: DataFrame, k: int = 5) -> DataFrame:
    """For each artist, the k artists sharing most listeners (ties by name)."""
    either = F.col("item_groups") + F.col("partner_groups") - F.col("together")
    return top_partners(artist_listeners(events), "userId", "artist", k).select(
        F.col("item").alias("artist"),
        "rank",
        F.col("partner").alias("other_artist"),
        F.col("together").alias("shared"),
        (F.col("together") / either).alias("jaccard"),
    )


def session_song_pairs(events: DataFrame, k: int = 100, popular: int = 1000) -> DataFrame:
    """The k song pairs played in the most sessions together.

    A pair shares no more sessions than its rarer song has.  So the k-th best
    count among the ``popular`` most played songs is a floor: a song in fewer
    sessions is in none of the k pairs and is left out before pairs are built.
    """
    items = (
        filter_plays(events)
        .where(F.col("userId").isNotNull() & F.col("song").isNotNull())
        .select(F.struct("userId", "sessionId").alias("session"), "song")
        .distinct()
    )
    songs = items.groupBy("song").agg(F.count("*").alias("n"))
    leading = items.join(songs.orderBy(F.col("n").desc(), "song").limit(popular).select("song"), "song", "left_semi")
    best = co_occurrence(leading, ["session"], "song", ordered=False).orderBy(F.col("together").desc()).limit(k)
    found, least = best.agg(F.count("*"), F.min("together")).first()
    floor = least if found == k else 1
    frequent = items.join(songs.where(F.col("n") >= floor).select("song"), "song", "left_semi")
    pairs = co_occurrence(frequent, ["session"], "song", ordered=False).select(
        F.col("a").alias("song_a"), F.col("b").alias("song_b"), F.col("together").alias("sessions")
    )
    ranked = top_k(pairs, k, [F.col("sessions").desc(), F.col("song_a"), F.col("song_b")])
    return ranked.select("rank", "song_a", "song_b", "sessions")


def artist_rank(events: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 10_000) -> DataFrame:
    """PageRank of artists in the weighted graph of shared listeners.

    score(a) = (1-d)/A + d * (sum over neighbours b of score(b) w(a,b)/W(b)
    + idle/A), where W(b) is b's total edge weight and ``idle`` the score of
    artists without edges.  Iterates to a change below ``tol``.

    No edge is built.  Artist b passes score(b)/W(b) along each of its
    listeners to every other artist of that listener, and W(b) is the number
    of those other artists over all its listeners.  So a round sums the shares
    per listener and hands each artist the sums of its listeners less its own
    share: two aggregations over (listener, artist) rows.  These are shuffled
    in every round, so a number stands for the artist's name.
    """
    names = filter_plays(events).where(F.col("artist").isNotNull()).select(F.col("artist").alias("name")).distinct()
    names = assign_dense_ids(names, ["name"], id_col="no").select("name", F.col("no").cast("int").alias("artist"))
    heard = artist_listeners(events).withColumnRenamed("artist", "name")
    plays = cut_lineage(heard.join(names, "name").select("userId", "artist"))
    artists = names.select("artist")
    others = plays.groupBy("userId").agg((F.count("*") - 1).alias("others")).where(F.col("others") > 0)
    links = cut_lineage(plays.join(others, "userId"))
    weights = links.groupBy("artist").agg(F.sum("others").alias("weight"), F.count("*").alias("listeners"))
    scores = cut_lineage(artists.join(weights, "artist", "left"))
    links = links.select("userId", "artist")
    n, linked = scores.agg(F.count("*"), F.count("weight")).first()
    if n == 0:
        return events.sparkSession.createDataFrame([], "artist string, score double, rank int")
    scores = scores.withColumn("score", F.lit(1.0 / n))
    idle_score = 1.0 / n  # artists without edges all have the same score
    share = F.col("score") / F.col("weight")
    for _ in range(max_iter):
        idle_score_next = (1.0 - damping) / n + damping * (n - linked) * idle_score / n
        shares = links.join(scores.select("artist", share.alias("share")), "artist")
        passed = shares.groupBy("userId").agg(F.sum("share").alias("passed"))
        received = links.join(passed, "userId").groupBy("artist").agg(F.sum("passed").alias("received"))
        new = cut_lineage(
            scores.join(received, "artist", "left").select(
                "artist",
                "weight",
                "listeners",
                F.coalesce(
                    F.lit(idle_score_next) + damping * (F.col("received") - F.col("listeners") * share),
                    F.lit(idle_score_next),
                ).alias("score"),
                F.col("score").alias("_old"),
            )
        )
        change = new.agg(F.max(F.abs(F.col("score") - F.col("_old")))).first()[0]
        scores, idle_score = new.drop("_old"), idle_score_next
        if change < tol:
            break
    else:
        raise RuntimeError(f"scores still changed by {change} after {max_iter} rounds; raise max_iter")
    named = scores.join(names, "artist").select(F.col("name").alias("artist"), "score")
    ranked = assign_dense_ids(named, [F.col("score").desc(), "artist"], 1, "rank")
    return ranked.select("artist", "score", F.col("rank").cast("int"))


# ---------------------------------------------------------------- jobs


def artist_colisteners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_colisteners(tables.listen_events(spark, source_dir))


def session_song_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_song_pairs(tables.listen_events(spark, source_dir))


def artist_rank_colisten_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_rank(tables.listen_events(spark, source_dir))
