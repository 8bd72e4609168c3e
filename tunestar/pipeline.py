"""The warehouse job: reset, load staging, build the star, check it.

Each step writes catalog tables through ``Warehouse``.  The first failing
step raises and later tables stay unwritten.  A build log table records
each star table when its write has finished, so an interrupted build can
be resumed: finished tables are kept, the rest are rebuilt by overwriting.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.plans import quality, star
from tunestar.session import stored_once
from tunestar.sources import files, raw_json, tables
from tunestar.specs import (
    BY_NAME,
    LOADED_LOGS,
    LOADED_SONGS,
    QUARANTINE_LOG,
    QUARANTINE_SONGS,
    STG_EVENTS,
    STG_SONGS,
    TableSpec,
)
from tunestar.warehouse import BUILD_LOG, LOAD, STAR_LOADS, Warehouse

STAR_ORDER = ("time", "artists", "songs", "users", "songplays")
ALL_TABLES = ("stg_events", "stg_songs", *STAR_ORDER)


# ---------------------------------------------------------------- staging


def _load(
    wh: Warehouse, parsed: DataFrame, staging: TableSpec, rejects: TableSpec, files: TableSpec, load: int | None = None
) -> tuple[int, int]:
    """One load of parsed documents: the rows, the rejects and last the list of its files.

    A load counts once its files are listed.  Until then the next load has the
    same number and replaces what this one wrote.  Returns loaded and rejected rows.
    """
    load = load or wh.last_load(files.name) + 1
    rejected = F.col(raw_json.REASON).isNotNull()
    with stored_once(parsed, staging.name) as rows:
        wh.put(staging.name, raw_json.loaded_rows(rows, staging), load)
        wh.put(rejects.name, rows.where(rejected).withColumnRenamed(raw_json.REASON, "reason"), load)
        counts = rows.groupBy("path").agg(F.count_if(~rejected).alias("loaded_rows"), F.count_if(rejected).alias("rejected_rows"))
        wh.put(files.name, counts, load)
    sums = wh.loads(files.name).where(F.col(LOAD) == load).agg(F.sum("loaded_rows"), F.sum("rejected_rows")).first()
    return sums[0] or 0, sums[1] or 0


def load_log_lines(
    wh: Warehouse, lines: DataFrame, paths: list[str] | None = None, load: int | None = None
) -> tuple[int, int]:
    """Load raw log lines (path, line_no, line) into stg_events; returns loaded and rejected rows.

    ``load`` repeats or sets the load's number; by default it is the next one.
    """
    return _load(wh, raw_json.parse_log_lines(lines, paths), STG_EVENTS, QUARANTINE_LOG, LOADED_LOGS, load)


def load_song_bodies(wh: Warehouse, bodies: DataFrame) -> tuple[int, int]:
    """Load raw catalog files (path, body) into stg_songs; returns loaded and rejected rows."""
    return _load(wh, raw_json.parse_song_bodies(bodies), STG_SONGS, QUARANTINE_SONGS, LOADED_SONGS)


def read_log_paths(spark: SparkSession, location: str) -> list[str]:
    """The JSON paths in a mapping file ``{"jsonpaths": [...]}``, one per column of stg_events."""
    return json.loads(spark.read.text(location, wholetext=True).first().value)["jsonpaths"]


def load_staging(
    wh: Warehouse, log_lines: DataFrame, song_bodies: DataFrame, log_paths: list[str] | None = None
) -> DataFrame:
    """Load raw log lines into stg_events, then raw catalog files into stg_songs.

    Log lines are mapped to columns by ``log_paths`` (one JSON path per
    stg_events column; by default each column's own key), catalog files by
    key name.  Rejects go to the two quarantine tables.  Returns loaded and
    rejected row counts per staging table.
    """
    events = load_log_lines(wh, log_lines, log_paths)
    songs = load_song_bodies(wh, song_bodies)
    return wh.spark.createDataFrame(
        [("stg_events", *events), ("stg_songs", *songs)],
        "table_name string, loaded_rows bigint, rejected_rows bigint",
    )


def stage_typed(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Append already-typed event and catalog tables to the staging tables."""
    wh.write("stg_events", tables.as_stg_events(events), mode="append")
    wh.write("stg_songs", tables.as_stg_songs(catalog), mode="append")


# ---------------------------------------------------------------- star


def staged_catalog(songs: DataFrame) -> DataFrame:
    """Staged songs as the builds read them: raw files may lack the year, which the catalog writes as 0."""
    return songs.fillna(0, ["year"])


def check_dimension(name: str, df: DataFrame) -> None:
    """Stop before writing a dimension with over-width text or a null in a required column.

    The fact is checked where it is built.
    """
    spec = BY_NAME[name]
    failed = []
    if spec.required():
        nulls = quality.null_counts(df, name, spec.required()).where(F.col("null_count") > 0)
        failed += [f"{r.column_name} null: {r.null_count}" for r in nulls.collect()]
    if spec.widths():
        over = quality.width_counts(df, name, spec.widths()).where(F.col("over_count") > 0)
        failed += [f"{r.column_name} over width {r.width}: {r.over_count}" for r in over.collect()]
    if failed:
        raise quality.CheckFailed(f"{name}: " + "; ".join(failed))


def _record(wh: Warehouse, name: str) -> None:
    row = wh.spark.createDataFrame([(name, wh.count(name))], "table_name string, row_count bigint")
    wh.save(BUILD_LOG, row.withColumn("recorded_at", F.current_timestamp()), mode="append")


def build_table(wh: Warehouse, name: str, events: DataFrame, catalog: DataFrame, mode: str = "append") -> None:
    """Build one star table from staging, check it and write it."""
    if name == "time":
        df = star.time_dim(events)
    elif name == "artists":
        df = star.artists_dim(catalog)
    elif name == "songs":
        df = star.songs_dim(catalog)
    elif name == "users":
        df = star.users_dim(events)
    elif name == "songplays":
        start = 0
        if mode == "append" and wh.exists("songplays"):
            start = (wh.table("songplays").agg(F.max("id")).first()[0] if wh.count("songplays") else -1) + 1
        star.store_fact(wh, events, wh.table("songs"), mode, start)
        _record(wh, name)
        return
    else:
        raise ValueError(f"unknown star table {name!r}")
    with stored_once(df, name) as rows:
        check_dimension(name, rows)
        wh.write(name, rows, mode=mode)
    _record(wh, name)


def build_star(wh: Warehouse, events: DataFrame, catalog: DataFrame, mode: str = "append") -> DataFrame:
    """Build time, artists, songs, users and songplays in order, then check the fact."""
    for name in STAR_ORDER:
        build_table(wh, name, events, catalog, mode)
    quality.require_not_empty(wh.table("songplays"))
    return wh.report(list(STAR_ORDER))


def resume_star(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Finish an interrupted build so each star table holds exactly one build.

    A table is kept when the build log recorded it with its present row
    count; from the first table that is not, every table is rebuilt by
    overwriting, so a half-written table is replaced, never doubled.
    """
    recorded: dict[str, int] = {}
    if wh.exists(BUILD_LOG):
        for r in wh.table(BUILD_LOG).orderBy("recorded_at").collect():  # the latest build counts
            recorded[r.table_name] = r.row_count
    rebuilding = False
    for name in STAR_ORDER:
        complete = name in recorded and wh.exists(name) and wh.count(name) == recorded[name]
        if rebuilding or not complete:
            rebuilding = True
            build_table(wh, name, events, catalog, mode="overwrite")
    quality.require_not_empty(wh.table("songplays"))
    return wh.report(list(STAR_ORDER))


# ---------------------------------------------------------------- whole job


def run_etl(
    spark: SparkSession,
    log_location: str,
    song_location: str,
    warehouse_location: str,
    log_paths: list[str] | None = None,
    reset: bool = True,
) -> DataFrame:
    """Reset the warehouse, load both raw sources, build the star and check it.

    Without ``reset`` the new rows are added to what the tables hold.
    Returns one row per table with its final row count.  Any failure
    reaches the caller; tables after the failing step are not written.
    """
    wh = Warehouse(spark, warehouse_location)
    if reset:
        wh.reset()
    else:
        wh.create_all()
    load_staging(
        wh, files.read_log_lines(spark, log_location), files.read_song_bodies(spark, song_location), log_paths
    )
    build_star(wh, wh.table("stg_events"), staged_catalog(wh.table("stg_songs")))
    record_star_loads(wh)
    return wh.report(list(ALL_TABLES))


def record_star_loads(wh: Warehouse) -> None:
    """Record that the star holds every load so far."""
    loads = [(wh.last_load(LOADED_LOGS.name), wh.last_load(LOADED_SONGS.name))]
    wh.save(STAR_LOADS, wh.spark.createDataFrame(loads, "log_load bigint, song_load bigint"))


# ---------------------------------------------------------------- jobs on (spark, source_dir)


def reset_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset a new warehouse twice (the second run must change nothing)."""
    wh = Warehouse.scratch(spark)
    wh.reset()
    return wh.reset()


def load_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.scratch(spark)
    wh.reset()
    return load_staging(wh, tables.log_files(spark, source_dir), tables.song_files(spark, source_dir))


def build_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.scratch(spark)
    wh.reset()
    return build_star(wh, tables.listen_events(spark, source_dir), tables.song_catalog(spark, source_dir))


def run_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_etl(
        spark,
        tables.table_path(source_dir, "log_files"),
        tables.table_path(source_dir, "song_files"),
        Warehouse.scratch(spark).location,
    )


def rerun_star_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and build twice in append mode without a reset."""
    wh = Warehouse.scratch(spark)
    wh.reset()
    events = tables.listen_events(spark, source_dir)
    catalog = tables.song_catalog(spark, source_dir)
    for _ in range(2):
        stage_typed(wh, events, catalog)
        build_star(wh, wh.table("stg_events"), wh.table("stg_songs"))
    return wh.report(list(ALL_TABLES))


def store_fact_by_artist_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact bucketed by artist and sorted by time, then read it back."""
    return star.build_songplays_fact(spark, source_dir)
