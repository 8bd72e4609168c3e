"""Monitoring queries against plain-Python readings of the same data."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from tests.test_raw_json import brute_parse
from tunestar.plans import monitoring
from tunestar.specs import STG_EVENTS, STG_SONGS


def test_quarantine_summary(spark, sf001):
    logs = pq.read_table(os.path.join(sf001, "log_files.parquet")).to_pylist()
    songs = pq.read_table(os.path.join(sf001, "song_files.parquet")).to_pylist()
    want = Counter()
    for r in logs:
        reason = brute_parse(r["line"], STG_EVENTS)[1]
        if reason:
            want[("log", r["path"], reason)] += 1
    for r in songs:
        reason = brute_parse(r["body"], STG_SONGS)[1]
        if reason:
            want[("catalog", r["path"].rsplit("/", 1)[0], reason)] += 1
    got = monitoring.quarantine_summary(
        spark.createDataFrame(logs, "path string, line_no int, line string"),
        spark.createDataFrame(songs, "path string, body string"),
    ).collect()
    assert Counter({(r.source, r.file, r.reason): r.rejected for r in got}) == want
    totals = Counter(r["path"] for r in logs)
    for r in got:
        if r.source == "log":
            assert r.documents == totals[r.file]


def test_session_length_quantiles_within_rank_bound(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "listen_events.parquet"), columns=["userId", "ts", "page", "level"]).to_pylist()
    by_user: dict[int, list] = {}
    for r in rows:
        if r["userId"] is not None and r["ts"] is not None:
            by_user.setdefault(r["userId"], []).append(r)
    per_level: dict[str, list] = {}
    for events in by_user.values():
        events.sort(key=lambda r: r["ts"])
        sessions, cur = [], [events[0]]
        for prev, r in zip(events, events[1:]):
            if r["ts"] - prev["ts"] > 1800:
                sessions.append(cur)
                cur = []
            cur.append(r)
        sessions.append(cur)
        for s in sessions:
            levels = {r["level"] for r in s}
            level = levels.pop() if len(levels) == 1 else "mixed"
            per_level.setdefault(level, []).append(s[-1]["ts"] - s[0]["ts"])
    got = monitoring.session_length_distribution(spark.read.parquet(os.path.join(sf001, "listen_events.parquet"))).collect()
    assert {r.level for r in got} == set(per_level)
    for r in got:
        values = sorted(per_level[r.level])
        n = len(values)
        assert r.sessions == n
        lo = sum(v < r.duration_seconds for v in values)
        hi = sum(v <= r.duration_seconds for v in values)
        assert lo - 0.01 * n <= r.quantile * n <= hi + 0.01 * n
