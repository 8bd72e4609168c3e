"""Streams and incremental loads: restarts give the batch answer, each file once."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunestar import incremental
from tunestar.plans import activity, star
from tunestar.sources import raw_json, tables
from tunestar.streaming import log_stream
from tunestar.warehouse import Warehouse


def _land(df, key, root, waves=3):
    names = sorted(r[0] for r in df.select(key).distinct().collect())
    size = -(-len(names) // waves)
    for i in range(0, len(names), size):
        chunk = names[i : i + size]
        df.where(F.col(key).isin(chunk)).repartition(len(chunk), key).write.parquet(f"{root}/landing/w{i:05d}")
        yield f"{root}/landing/*"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def events(spark, sf001):
    return tables.listen_events(spark, sf001)


def test_session_windows_equal_batch_sessions(spark, events):
    root = tempfile.mkdtemp(prefix="tunestar-stream-")
    for landing in _land(events, "log_file", root):
        result = log_stream.session_windows(spark, landing, f"{root}/out")
    want = activity.sessionize_by_gap(events).drop("app_sessions")
    assert _rows(result.select(*want.columns)) == _rows(want)


def test_fact_append_equals_batch_fact(spark, events, sf001):
    root = tempfile.mkdtemp(prefix="tunestar-stream-")
    songs = star.songs_dim(tables.song_catalog(spark, sf001))
    for landing in _land(events, "log_file", root):
        result = log_stream.append_fact(spark, landing, songs, f"{root}/out")
    want = star.fact_rows(events, songs)
    assert _rows(result.select(*want.columns)) == _rows(want)
    assert result.select("id").distinct().count() == result.count()


def test_stopped_fact_append_is_finished(spark, events, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="tunestar-stream-")
    songs = star.songs_dim(tables.song_catalog(spark, sf001))
    events.write.parquet(f"{root}/landing")
    append = log_stream.Warehouse.append_missing

    def stop_half_way(wh, name, df, key, among):
        append(wh, name, df.where("id % 2 = 0"), key, among)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(log_stream.Warehouse, "append_missing", stop_half_way)
        with pytest.raises(Exception, match="stopped"):
            log_stream.append_fact(spark, f"{root}/landing", songs, f"{root}/out")
    result = log_stream.append_fact(spark, f"{root}/landing", songs, f"{root}/out")
    want = star.fact_rows(events, songs)
    assert _rows(result.select(*want.columns)) == _rows(want)
    assert result.select("id").distinct().count() == result.count()


def test_new_rows_are_not_matched_with_no_rows(spark, monkeypatch):
    written = []
    wh = log_stream.Warehouse(spark, tempfile.mkdtemp(prefix="tunestar-append-"))
    wh.create_all()
    monkeypatch.setattr(wh, "write", lambda name, df, mode: written.append(df))
    wh.append_missing("users", spark.createDataFrame([(1, "Ann", "Bo", "F", "free")], wh.table("users").schema), "id")
    assert "Join" not in written[0]._jdf.queryExecution().optimizedPlan().toString()


def test_hourly_plays_with_lateness(spark, events):
    root = tempfile.mkdtemp(prefix="tunestar-stream-")
    for landing in _land(events, "log_file", root, waves=4):
        result = log_stream.hourly_plays(spark, landing, f"{root}/out")
    # Brute force: files in name order, the limit is the latest ts of all earlier files.
    rows = events.select("log_file", "page", "ts").collect()
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r.log_file, []).append(r)
    seen, want = None, Counter()
    for f in sorted(by_file):
        for r in by_file[f]:
            if r.page == "NextSong" and r.ts is not None:
                hour = r.ts - r.ts % 3600
                late = seen is not None and r.ts < seen - 172800
                want[(hour, "dropped" if late else "counted")] += 1
        file_max = max((r.ts for r in by_file[f] if r.ts is not None), default=None)
        if file_max is not None:
            seen = file_max if seen is None else max(seen, file_max)
    got = Counter()
    epoch = result.select(
        F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "hour_start").alias("h"),
        "plays",
        "dropped_late",
    )
    for r in epoch.collect():
        if r.plays:
            got[(r.h, "counted")] = r.plays
        if r.dropped_late:
            got[(r.h, "dropped")] = r.dropped_late
    assert got == want
    assert sum(v for (h, k), v in want.items() if k == "dropped") > 0


def test_hourly_plays_do_not_depend_on_batches(spark, sf0001, monkeypatch):
    """Each landed file holds several log files; batches take 1, 4 or all of the landed files."""
    events = tables.listen_events(spark, sf0001)
    root = tempfile.mkdtemp(prefix="tunestar-stream-")
    events.repartition(12, "log_file").write.parquet(f"{root}/landing")
    landed = log_stream.read_landing
    results = []
    for files in (1, 4, 1000):
        monkeypatch.setattr(log_stream, "read_landing", lambda s, l, schema, n=files: landed(s, l, schema, n))
        results.append(_rows(log_stream.hourly_plays(spark, f"{root}/landing", f"{root}/out{files}")))
    assert results[0] and results[0] == results[1] == results[2]


def test_daily_listeners_equal_batch(spark, events):
    root = tempfile.mkdtemp(prefix="tunestar-stream-")
    for landing in _land(events, "log_file", root):
        result = log_stream.daily_listeners(spark, landing, f"{root}/out")
    known = events.where("userId IS NOT NULL AND ts IS NOT NULL").withColumn(
        "activity_date", F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    )
    want = known.groupBy("activity_date").agg(
        F.count_distinct("userId").alias("listeners"), F.count_if(F.col("page") == "NextSong").alias("plays")
    )
    assert _rows(result.select(*want.columns)) == _rows(want)


def test_log_ingest_equals_batch_load(spark, sf001):
    lines = tables.log_files(spark, sf001)
    root = tempfile.mkdtemp(prefix="tunestar-stream-")
    for landing in _land(lines, "path", root):
        result = log_stream.ingest_log_lines(spark, landing, f"{root}/out")
    assert _rows(result) == _rows(raw_json.load_log_events(lines))


def test_incremental_load_survives_an_interrupted_run(spark, sf001, monkeypatch):
    lines = tables.log_files(spark, sf001)
    paths = sorted(r[0] for r in lines.select("path").distinct().collect())
    wh = Warehouse.scratch(spark)
    incremental.load_new_log_files(wh, lines.where(F.col("path").isin(paths[:30])))
    # An interrupted run: the rows of files 30-50 are written, but the files are never listed.
    put = Warehouse.put

    def stop_at_the_list(self, name, df, load):
        if name == "loaded_log_files":
            raise InterruptedError
        put(self, name, df, load)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "put", stop_at_the_list)
        with pytest.raises(InterruptedError):
            incremental.load_new_log_files(wh, lines.where(F.col("path").isin(paths[30:50])))
    listed = incremental.load_new_log_files(wh, lines)
    again = incremental.load_new_log_files(wh, lines)
    assert listed.count() == again.count() == len(paths)
    assert _rows(wh.table("stg_events")) == _rows(raw_json.load_log_events(lines))
    assert _rows(wh.table("quarantine_log_lines")) == _rows(raw_json.quarantine_log_lines(lines))


def test_listener_batches_read_no_earlier_output(spark, sf0001, monkeypatch):
    """While a batch runs, no stored batch is read: what was seen is in the state store."""
    events = tables.listen_events(spark, sf0001)
    root = tempfile.mkdtemp(prefix="tunestar-stream-")
    writes, write, read = [], log_stream.write_batch, log_stream.read_batches
    monkeypatch.setattr(log_stream, "write_batch", lambda *a: (writes.append("write"), write(*a)))
    monkeypatch.setattr(log_stream, "read_batches", lambda *a: (writes.append("read"), read(*a))[1])
    for landing in _land(events, "log_file", root, waves=2):
        writes.clear()
        log_stream.daily_listeners(spark, landing, f"{root}/out")
        assert writes[-2:] == ["read", "read"] and set(writes[:-2]) == {"write"}


def test_users_merge_is_order_free_and_idempotent(spark, events):
    files = sorted(r[0] for r in events.select("log_file").distinct().collect())
    forward = incremental.UsersStore(spark, tempfile.mkdtemp(prefix="tunestar-users-"))
    for i in range(0, len(files), 30):
        forward.merge(events.where(F.col("log_file").isin(files[i : i + 30])))
    backward = incremental.UsersStore(spark, tempfile.mkdtemp(prefix="tunestar-users-"))
    chunks = [files[i : i + 20] for i in range(0, len(files), 20)][::-1]
    for chunk in chunks + chunks[:1]:
        backward.merge(events.where(F.col("log_file").isin(chunk)))
    a, b = _rows(forward.users()), _rows(backward.users())
    assert a == b
    plays = events.where("page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL")
    last = {r.userId: r.m for r in plays.groupBy("userId").agg(F.max("ts").alias("m")).collect()}
    got = {r.id: r for r in forward.users().collect()}
    assert set(got) == set(last)
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    secs = {r.id: r.s for r in forward.users().select("id", F.timestamp_diff("SECOND", base, "updated_at").alias("s")).collect()}
    assert secs == last


def test_late_event_bridges_two_earlier_sessions(spark):
    # Made-up sessions: batch 0 found two sessions 2,900 s apart; a late event
    # in batch 1 at 1,500 s joins them; another listener stays apart.
    parts = spark.createDataFrame(
        [(1, 0, 100, 2, 1, 0), (1, 3000, 3100, 2, 2, 0), (1, 1500, 1500, 1, 1, 1), (2, 86000, 90000, 5, 5, 1),
         (2, 91801, 91801, 1, 0, 2)],
        "user_id bigint, lo bigint, hi bigint, events bigint, plays bigint, batch_id long",
    )
    got = sorted(
        (r.user_id, r.events, r.plays)
        for r in log_stream.merge_local_sessions(parts).collect()
    )
    assert got == [(1, 5, 4), (2, 1, 0), (2, 5, 5)]
