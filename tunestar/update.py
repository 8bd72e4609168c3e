"""Keeping a standing warehouse up to date as raw files arrive.

A run loads the files that no earlier load has listed, then brings the star up
to date with the loads it does not hold yet.  Only what these loads touch is
computed: new rows of the dimensions, the listeners with new events, the new
plays, and the stored plays whose song has only now arrived in the catalog.

Every step gives the same tables when it runs again: loads replace their own
partition, dimensions take only rows they lack, and the changes to the fact are
worked out once and stored before they are made.  So a run that stopped
anywhere is finished by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar import pipeline
from tunestar.erasure import finish_replacements, replace_rows
from tunestar.functions.numbers import whole_number
from tunestar.operators.relational import filter_plays
from tunestar.plans import quality, star
from tunestar.session import stored_once
from tunestar.sources import files
from tunestar.specs import FACT_COLUMNS, LOADED_LOGS, LOADED_SONGS, STG_EVENTS, STG_SONGS
from tunestar.warehouse import LOAD, STAR_LOADS, Warehouse

#: Fact columns that do not depend on the catalog.
PLAY_COLUMNS = [c for c in FACT_COLUMNS if c not in ("song_id", "artist_id")]
_CHANGES = "changed_plays_"


def load_new_files(wh: Warehouse, log_lines: DataFrame, song_bodies: DataFrame, log_paths: list[str] | None = None) -> None:
    """Load the log and catalog files that no earlier load has listed."""
    new_lines = log_lines.join(wh.loads(LOADED_LOGS.name).select("path"), "path", "left_anti")
    if not new_lines.isEmpty():
        pipeline.load_log_lines(wh, new_lines, log_paths)
    new_bodies = song_bodies.join(wh.loads(LOADED_SONGS.name).select("path"), "path", "left_anti")
    if not new_bodies.isEmpty():
        pipeline.load_song_bodies(wh, new_bodies)


def _star_loads(wh: Warehouse) -> tuple[int, int]:
    """The last log load and the last catalog load that the star holds; -1 before the first build."""
    if not wh.exists(STAR_LOADS):
        return -1, -1
    last = wh.table(STAR_LOADS).agg(F.max("log_load"), F.max("song_load")).first()
    return (-1, -1) if last[0] is None else (last[0], last[1])


def _add_missing(wh: Warehouse, name: str, rows: DataFrame) -> None:
    with stored_once(rows.subtract(wh.table(name)), name) as missing:
        pipeline.check_dimension(name, missing)
        wh.write(name, missing, mode="append")


def _update_users(wh: Warehouse, events: DataFrame, new_events: DataFrame) -> None:
    """Find anew the rows of all listeners with new events."""
    touched = new_events.where(F.col("userId").isNotNull()).select("userId").distinct()
    with stored_once(star.users_dim(events.join(touched, "userId", "left_semi")), "users") as current:
        pipeline.check_dimension("users", current)
        others = wh.table("users").join(touched.withColumnRenamed("userId", "id"), "id", "left_anti")
        replace_rows(wh, "users", others.unionByName(current))


def _outdated_plays(wh: Warehouse, events: DataFrame, before: DataFrame, arrived: DataFrame) -> DataFrame:
    """Ids of stored plays without a song that match a song which has now arrived.

    Plays with equal values differ in nothing that is stored, so of each such
    group as many rows go as plays have found a song.
    """
    plays = filter_plays(events).withColumn("duration", whole_number("length")).withColumnRenamed("song", "title")
    key = ["title", "duration"]
    matched = plays.join(arrived.select(key), key, "left_semi").join(before.select(key), key, "left_anti")
    counts = star.fact_rows(matched.withColumnRenamed("title", "song"), arrived.limit(0)).groupBy(PLAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("_matched")
    )
    stored = wh.table("songplays").where(F.col("song_id").isNull())
    same = [stored[c].eqNullSafe(counts[c]) for c in PLAY_COLUMNS]
    nth = F.row_number().over(Window.partitionBy([stored[c] for c in PLAY_COLUMNS]).orderBy(stored["id"]))
    return stored.join(counts, same).select(stored["id"], nth.alias("_nth"), "_matched").where("_nth <= _matched").select("id")


def _update_plays(wh: Warehouse, events: DataFrame, songs: DataFrame, held: tuple[int, int]) -> None:
    """Add new plays and new matches of old plays to the fact; stored rows without a song that now have one go.

    The changes are stored as a table, which the catalog lists once it is
    complete.  Making them twice gives the same fact, as every row has its id.
    """
    found = [t.name for t in wh.spark.catalog.listTables(wh.database, f"{_CHANGES}*")]
    if not found:
        old, new = events.where(F.col(LOAD) <= held[0]), events.where(F.col(LOAD) > held[0])
        before = star.songs_dim(pipeline.staged_catalog(songs.where(F.col(LOAD) <= held[1])))
        after = star.songs_dim(pipeline.staged_catalog(songs))
        arrived = after.subtract(before)
        added = star.fact_rows(new, after).unionByName(star.fact_rows(old, arrived).where(F.col("song_id").isNotNull()))
        last = wh.table("songplays").agg(F.max("id")).first()[0]
        found = [f"{_CHANGES}{uuid.uuid4().hex[:12]}"]
        with star.checked_fact(added, 0 if last is None else last + 1) as fact:
            gone = _outdated_plays(wh, old, before, arrived).withColumn("gone", F.lit(True))
            changes = fact.withColumn("gone", F.lit(False)).unionByName(gone, allowMissingColumns=True)
            changes.write.format("parquet").saveAsTable(wh.qualified(found[0]))
    changes = wh.table(found[0])
    added = changes.where("not gone").drop("gone")
    if changes.where("gone").isEmpty():
        wh.append_missing("songplays", added, "id")
    else:
        kept = wh.table("songplays").join(changes.select("id"), "id", "left_anti")
        replace_rows(wh, "songplays", kept.unionByName(added))


def update_star(wh: Warehouse) -> None:
    """Bring the five star tables up to date with every load so far."""
    finish_replacements(wh, ("users", "songplays"))
    held, latest = _star_loads(wh), (wh.last_load(LOADED_LOGS.name), wh.last_load(LOADED_SONGS.name))
    if held != latest:
        events = wh.loads(STG_EVENTS.name).where(F.col(LOAD) <= latest[0])
        songs = wh.loads(STG_SONGS.name).where(F.col(LOAD) <= latest[1])
        new_events, new_songs = events.where(F.col(LOAD) > held[0]), songs.where(F.col(LOAD) > held[1])
        _add_missing(wh, "time", star.time_dim(new_events))
        _add_missing(wh, "artists", star.artists_dim(new_songs))
        _add_missing(wh, "songs", star.songs_dim(pipeline.staged_catalog(new_songs)))
        _update_users(wh, events, new_events)
        _update_plays(wh, events, songs, held)
        pipeline.record_star_loads(wh)
    for table in wh.spark.catalog.listTables(wh.database, f"{_CHANGES}*"):
        wh.drop(table.name)


def update_warehouse(wh: Warehouse, log_lines: DataFrame, song_bodies: DataFrame, log_paths: list[str] | None = None) -> DataFrame:
    """Load new raw files into a standing or empty warehouse and bring its star up to date.

    The tables then hold what a clean run over all files so far gives, apart
    from the ids of plays.  Without new files nothing changes.  Fails when the
    warehouse holds no play.  Returns one row per table with its row count.
    """
    wh.create_all()
    load_new_files(wh, log_lines, song_bodies, log_paths)
    update_star(wh)
    quality.require_not_empty(wh.table("songplays"))
    return wh.report(list(pipeline.ALL_TABLES))


def run_update(
    spark: SparkSession, log_location: str, song_location: str, warehouse_location: str, log_paths: list[str] | None = None
) -> DataFrame:
    """``update_warehouse`` on locations, as the command line gives them."""
    lines, bodies = files.read_log_lines(spark, log_location), files.read_song_bodies(spark, song_location)
    return update_warehouse(Warehouse(spark, warehouse_location), lines, bodies, log_paths)
