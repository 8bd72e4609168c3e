"""Warehouse jobs: reset, staging, build, rerun without reset, resume, whole job."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from tests import fixtures
from tunestar import pipeline
from tunestar.plans import star
from tunestar.warehouse import Warehouse


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="tunestar-wh-"))


def test_reset_twice_gives_empty_typed_tables(spark):
    wh = _wh(spark)
    first = {r.table_name: (r.present, r.row_count) for r in wh.reset().collect()}
    wh.write("artists", star.artists_dim(fixtures.catalog(spark)))
    second = {r.table_name: (r.present, r.row_count) for r in wh.reset().collect()}
    assert first == second == {t: (True, 0) for t in pipeline.ALL_TABLES}
    assert dict(wh.table("time").dtypes)["hour"] == "smallint"
    assert dict(wh.table("songplays").dtypes)["start_time"] == "timestamp_ntz"


def test_build_star_counts_and_fact_layout(spark):
    wh = _wh(spark)
    wh.reset()
    report = {r.table_name: r.row_count for r in pipeline.build_star(wh, fixtures.events(spark), fixtures.catalog(spark)).collect()}
    assert report == {"time": 4, "artists": 4, "songs": 4, "users": 4, "songplays": 8}
    ids = sorted(r.id for r in wh.table("songplays").collect())
    assert ids == list(range(8))


def test_rerun_without_reset_appends(spark):
    wh = _wh(spark)
    wh.reset()
    ev, cat = fixtures.events(spark), fixtures.catalog(spark)
    for _ in range(2):
        pipeline.stage_typed(wh, ev, cat)
        pipeline.build_star(wh, wh.table("stg_events"), wh.table("stg_songs"))
    counts = {r.table_name: r.row_count for r in wh.report(list(pipeline.ALL_TABLES)).collect()}
    # Five matched fact rows become 1 + 2 x 2 = 5 each; three unmatched become 1 + 2 = 3 each.
    assert counts["songplays"] == 5 * 5 + 3 * 3
    assert counts["stg_events"] == 2 * 9 and counts["songs"] == 8 and counts["time"] == 8
    ids = [r.id for r in wh.table("songplays").collect()]
    assert len(ids) == len(set(ids))


def test_resume_after_half_written_table(spark):
    wh = _wh(spark)
    ev, cat = fixtures.events(spark), fixtures.catalog(spark)
    wh.reset()
    pipeline.build_table(wh, "time", ev, cat)
    wh.write("songs", star.songs_dim(cat).limit(2))
    first = {r.table_name: r.row_count for r in pipeline.resume_star(wh, ev, cat).collect()}
    again = {r.table_name: r.row_count for r in pipeline.resume_star(wh, ev, cat).collect()}
    assert first == again == {"time": 4, "artists": 4, "songs": 4, "users": 4, "songplays": 8}
    assert sorted(r.id for r in wh.table("songplays").collect()) == list(range(8))


def test_failing_fact_leaves_it_unwritten(spark):
    wh = _wh(spark)
    wh.reset()
    bad = fixtures.events(spark, extra=[(None, "NextSong", 1704600000, "free", "Alpha", 200.2)])
    with pytest.raises(star.BuildError):
        pipeline.build_star(wh, bad, fixtures.catalog(spark))
    assert wh.count("users") == 4 and wh.count("songplays") == 0


def _write_raw(root):
    """Made-up raw JSON files: one daily log and three catalog files."""
    logs = os.path.join(root, "log_data", "2024", "01")
    os.makedirs(logs)
    lines = [
        {"artist": "Ann", "auth": "Logged In", "firstName": "F1", "gender": "M", "itemInSession": 0,
         "lastName": "L1", "length": 200.2, "level": "free", "location": "Town, ST", "method": "PUT",
         "page": "NextSong", "registration": 1.7e12, "sessionId": 1, "song": "Alpha", "status": 200,
         "ts": 1704585600, "userAgent": "agent", "userId": "1"},
        {"page": "Home", "ts": "1704585700", "userId": "", "level": "free", "auth": "Guest"},
    ]
    with open(os.path.join(logs, "2024-01-07-events.json"), "w") as fh:
        fh.write("\n".join(json.dumps(x) for x in lines) + "\n{\"cut\": \n")
    songs = os.path.join(root, "song_data", "A", "B")
    os.makedirs(songs)
    cat = {"num_songs": 1, "artist_id": "A1", "artist_latitude": 59.91, "artist_longitude": 10.75,
           "artist_location": "Oslo", "artist_name": "Ann", "song_id": "S1", "title": "Alpha",
           "duration": 200.2, "year": 2001}
    with open(os.path.join(songs, "TR1.json"), "w") as fh:
        fh.write(json.dumps(cat, indent=2))
    with open(os.path.join(songs, "TR2.json"), "w") as fh:
        fh.write(json.dumps({**cat, "song_id": "S2", "duration": "n/a"}))
    with open(os.path.join(songs, "TR3.json"), "w") as fh:
        fh.write("")


def test_run_etl_from_raw_folders(spark):
    root = tempfile.mkdtemp(prefix="tunestar-raw-")
    _write_raw(root)
    wh_dir = os.path.join(root, "warehouse")
    counts = {
        r.table_name: r.row_count
        for r in pipeline.run_etl(
            spark, os.path.join(root, "log_data"), os.path.join(root, "song_data"), wh_dir
        ).collect()
    }
    assert counts == {"stg_events": 2, "stg_songs": 1, "time": 1, "artists": 1, "songs": 1, "users": 1, "songplays": 1}
    wh = Warehouse(spark, wh_dir)
    reasons = sorted(r.reason for r in wh.table("quarantine_song_files").collect())
    assert reasons == ["bad_number", "blank"]
    assert [r.reason for r in wh.table("quarantine_log_lines").collect()] == ["not_json"]
    fact = wh.table("songplays").first()
    assert fact.song_id == "S1" and fact.user_id == 1
