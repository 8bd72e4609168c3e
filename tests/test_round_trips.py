"""Stored tables read back exactly, in their declared layout."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.test_raw_json import brute_parse
from tunestar import pipeline
from tunestar.plans import star
from tunestar.specs import STG_EVENTS, STG_SONGS


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_fact_stored_by_artist_reads_back(spark, sf001):
    stored = pipeline.store_fact_by_artist_job(spark, sf001)
    rows = stored.collect()
    want = Counter(tuple(r) for r in star.fact_rows_from(spark, sf001).collect())
    assert Counter(tuple(r)[1:] for r in rows) == want
    assert sorted(r.id for r in rows) == list(range(len(rows)))
    files = stored.inputFiles()
    buckets_of_artist: dict = {}
    for f in files:
        table = pq.read_table(_local(f), columns=["artist_id", "start_time"]).to_pydict()
        times = table["start_time"]
        assert times == sorted(times)
        bucket = int(os.path.basename(f).split("_")[-1].split(".")[0])
        for a in set(table["artist_id"]):
            buckets_of_artist.setdefault(a, set()).add(bucket)
    assert all(len(b) == 1 for b in buckets_of_artist.values())


def test_songplays_job_ids_are_dense(spark, sf001):
    fact = star.build_songplays_fact(spark, sf001)
    n = fact.count()
    assert fact.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (0, n - 1, n)


def test_load_staging_counts(spark, sf001):
    report = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in pipeline.load_staging_job(spark, sf001).collect()}
    logs = pq.read_table(os.path.join(sf001, "log_files.parquet")).to_pylist()
    songs = pq.read_table(os.path.join(sf001, "song_files.parquet")).to_pylist()
    log_rejects = sum(brute_parse(r["line"], STG_EVENTS)[1] is not None for r in logs)
    song_rejects = sum(brute_parse(r["body"], STG_SONGS)[1] is not None for r in songs)
    assert report == {
        "stg_events": (len(logs) - log_rejects, log_rejects),
        "stg_songs": (len(songs) - song_rejects, song_rejects),
    }
