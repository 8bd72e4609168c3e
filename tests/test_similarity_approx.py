"""PageRank against a dense power iteration; approximate answers within their bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.plans import approximate, similarity, star
from tunestar.sources import tables


@pytest.fixture(scope="module")
def events(spark, sf001):
    return tables.listen_events(spark, sf001)


def test_pagerank_matches_power_iteration(events):
    got = {r.artist: (r.score, r.rank) for r in similarity.artist_rank(events).collect()}
    nodes = sorted(r.artist for r in events.where("page = 'NextSong' AND artist IS NOT NULL").select("artist").distinct().collect())
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    plays = events.where("page = 'NextSong' AND artist IS NOT NULL AND userId IS NOT NULL").select("userId", "artist")
    heard = {(r.userId, idx[r.artist]) for r in plays.distinct().collect()}
    listeners = {u: i for i, u in enumerate(sorted({u for u, _ in heard}))}
    m = np.zeros((len(listeners), n))
    for u, a in heard:
        m[listeners[u], a] = 1
    w = m.T @ m  # listeners that two artists share
    np.fill_diagonal(w, 0)
    out = w.sum(axis=0)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, s / np.where(out > 0, out, 1), 0.0)
        dangling = s[out == 0].sum()
        s = 0.15 / n + 0.85 * (w @ spread + dangling / n)
    assert set(got) == set(nodes)
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    for a, i in idx.items():
        assert got[a][0] == pytest.approx(s[i], abs=1e-9)
    ranks = sorted(got.items(), key=lambda kv: kv[1][1])
    assert [a for a, _ in ranks] == sorted(nodes, key=lambda a: (-got[a][0], a))


def test_daily_listeners_within_five_percent(events):
    exact = {
        r.d: r.n
        for r in events.where("page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL")
        .groupBy(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("d"))
        .agg(F.count_distinct("userId").alias("n"))
        .collect()
    }
    est = {r.activity_date: r.listeners_estimate for r in approximate.approx_daily_listeners(events).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(events):
    plays = events.where("page = 'NextSong' AND length IS NOT NULL AND level IS NOT NULL")
    per_level = {}
    for r in plays.select("level", "length").collect():
        per_level.setdefault(r.level, []).append(r.length)
    for r in approximate.approx_play_length_quantiles(events).collect():
        values = sorted(per_level[r.level])
        n = len(values)
        lo = sum(v < r.length_estimate for v in values)
        hi = sum(v <= r.length_estimate for v in values)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(events):
    counts = {
        r.song: r.c
        for r in events.where("page = 'NextSong' AND song IS NOT NULL").groupBy("song").agg(F.count("*").alias("c")).collect()
    }
    n = sum(counts.values())
    got = {r.song: r.plays_estimate for r in approximate.approx_top_songs(events).collect()}
    for song, c in counts.items():
        if c >= 0.005 * n:
            assert song in got
        if c < 0.001 * n:
            assert song not in got
    for song, est in got.items():
        assert abs(est - counts[song]) <= 0.001 * n


def test_heavy_hitters_with_few_counters(spark, events):
    # With few counters per partition the merge step is exercised hard.
    few = approximate.approx_top_songs(events.repartition(7), counters=200, report_share=0.03)
    got = {r.song: r.plays_estimate for r in few.collect()}
    counts = {
        r.song: r.c
        for r in events.where("page = 'NextSong' AND song IS NOT NULL").groupBy("song").agg(F.count("*").alias("c")).collect()
    }
    n = sum(counts.values())
    for song, est in got.items():
        assert abs(est - counts[song]) <= n / 21


def test_listeners_per_song(spark, sf001):
    fact = star.fact_rows_from(spark, sf001)
    exact = {r.song_id: (r.p, r.u) for r in fact.where("song_id IS NOT NULL").groupBy("song_id").agg(
        F.count("*").alias("p"), F.count_distinct("user_id").alias("u")).collect()}
    for r in approximate.approx_listeners_per_song(fact).collect():
        p, u = exact[r.song_id]
        assert r.plays == p
        assert abs(r.listeners_estimate - u) <= (1 if u < 20 else 0.05 * u)
