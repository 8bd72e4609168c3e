"""Erasing listeners leaves what a build without them gives, also after a stop."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunestar import erasure, pipeline
from tunestar.sources import tables
from tunestar.warehouse import Warehouse


def _build(spark, events, catalog):
    wh = Warehouse.scratch(spark)
    wh.reset()
    pipeline.stage_typed(wh, events, catalog)
    pipeline.build_star(wh, wh.table("stg_events"), wh.table("stg_songs"))
    return wh


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_erasure_equals_a_build_without_the_listeners(spark, sf0001, monkeypatch):
    events, catalog = tables.listen_events(spark, sf0001), tables.song_catalog(spark, sf0001)
    users = sorted(r[0] for r in events.where("userId IS NOT NULL").select("userId").distinct().collect())[::3]
    listeners = spark.createDataFrame([(u,) for u in [*users, users[0], None]], "userId bigint")
    wh = _build(spark, events, catalog)
    ids_before = {r.id: tuple(r) for r in wh.table("songplays").collect()}

    # Stopped after the rows to keep were copied and the stored table was emptied.
    def stop(wh, name, copy):
        wh.write(name, wh.table(copy).limit(0), mode="overwrite")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "_replace_from_copy", stop)
        with pytest.raises(InterruptedError):
            erasure.forget_listeners(wh, listeners)
    erasure.forget_listeners(wh, listeners)

    others = events.where(F.col("userId").isNull() | ~F.col("userId").isin(users))
    want = _build(spark, others, catalog)
    for name in pipeline.ALL_TABLES:
        drop = ["id"] if name == "songplays" else []
        assert _rows(wh.table(name).drop(*drop)) == _rows(want.table(name).drop(*drop)), name
    assert all(ids_before[r.id] == tuple(r) for r in wh.table("songplays").collect())
    again = erasure.forget_listeners(wh, listeners).collect()
    assert all(r.removed_rows == 0 for r in again)
    # No stored file still names them.
    stored = spark.read.option("recursiveFileLookup", True).parquet(f"{wh.location}/stg_events")
    assert stored.where(F.col("userId").isin(users)).count() == 0
    assert not [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("kept_")]
