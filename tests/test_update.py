"""Updating a standing warehouse gives what one clean run over all files gives."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunestar import pipeline, update
from tunestar.sources import tables
from tunestar.warehouse import Warehouse


def _rows(wh, name):
    return Counter(tuple(r) for r in wh.table(name).drop("id" if name == "songplays" else "").collect())


def _assert_same_tables(wh, want):
    for name in (*pipeline.ALL_TABLES, "quarantine_log_lines", "quarantine_song_files"):
        assert _rows(wh, name) == _rows(want, name), name
    ids = [r.id for r in wh.table("songplays").select("id").collect()]
    assert len(ids) == len(set(ids))


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return tables.log_files(spark, sf0001), tables.song_files(spark, sf0001)


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    wh = Warehouse.scratch(spark)
    pipeline.run_etl(spark, tables.table_path(sf0001, "log_files"), tables.table_path(sf0001, "song_files"), wh.location)
    return wh


def test_three_lots_equal_one_clean_run(spark, raw, clean):
    lines, bodies = raw
    lot = F.pmod(F.xxhash64("path"), F.lit(3))
    wh = Warehouse.scratch(spark)
    for n in range(3):
        update.update_warehouse(wh, lines.where(lot <= n), bodies.where(lot <= n))
    _assert_same_tables(wh, clean)
    files = {name: sorted(wh.table(name).inputFiles()) for name in pipeline.ALL_TABLES}
    update.update_warehouse(wh, lines, bodies)
    assert files == {name: sorted(wh.table(name).inputFiles()) for name in pipeline.ALL_TABLES}


def test_a_run_stopped_after_any_write_is_finished_by_the_next(spark, raw, clean, monkeypatch):
    """Each attempt stops one write later than the one before, until a run comes through."""
    lines, bodies = raw
    early = F.pmod(F.xxhash64("path"), F.lit(2)) == 0
    wh = Warehouse.scratch(spark)
    update.update_warehouse(wh, lines.where(early), bodies.where(early))
    writes = 0
    for allowed in range(1, 30):
        writes = 0

        def stopping(original, allowed=allowed):
            def method(self, *args, **kwargs):
                nonlocal writes
                original(self, *args, **kwargs)
                writes += 1
                if writes == allowed:
                    raise InterruptedError

            return method

        with monkeypatch.context() as patch:
            for name in ("write", "put", "save"):
                patch.setattr(Warehouse, name, stopping(getattr(Warehouse, name)))
            try:
                update.update_warehouse(wh, lines, bodies)
                break
            except InterruptedError:
                pass
    assert allowed > 5
    _assert_same_tables(wh, clean)


def test_update_goes_on_from_a_whole_run(spark, sf0001, raw, clean):
    lines, bodies = raw
    wh = Warehouse.scratch(spark)
    wh.reset()
    early = F.pmod(F.xxhash64("path"), F.lit(2)) == 1
    pipeline.load_staging(wh, lines.where(early), bodies.where(early))
    pipeline.build_star(wh, wh.table("stg_events"), pipeline.staged_catalog(wh.table("stg_songs")))
    pipeline.record_star_loads(wh)
    update.update_warehouse(wh, lines, bodies)
    _assert_same_tables(wh, clean)
