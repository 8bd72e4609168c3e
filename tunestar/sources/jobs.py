"""Source jobs on (spark, source_dir): loading raw logs and catalog files.

Each load fills the staging table and the quarantine table of a new warehouse
from one parse; a job returns the one it is named for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar import pipeline
from tunestar.sources import raw_json, tables
from tunestar.specs import QUARANTINE_LOG, QUARANTINE_SONGS, STG_EVENTS, STG_SONGS
from tunestar.warehouse import Warehouse


def _loaded_log(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = Warehouse.scratch(spark)
    pipeline.load_log_lines(wh, tables.log_files(spark, source_dir))
    return wh


def _loaded_songs(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = Warehouse.scratch(spark)
    pipeline.load_song_bodies(wh, tables.song_files(spark, source_dir))
    return wh


def load_log_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded_log(spark, source_dir).table(STG_EVENTS.name)


def load_log_by_paths(spark: SparkSession, lines: DataFrame, mapping: str) -> DataFrame:
    """Raw log lines of any layout in a new warehouse's stg_events.

    ``mapping`` is the location of a JSON file ``{"jsonpaths": [...]}`` with one
    path per column of the table.
    """
    wh = Warehouse.scratch(spark)
    pipeline.load_log_lines(wh, lines, pipeline.read_log_paths(spark, mapping))
    return wh.table(STG_EVENTS.name)


def quarantine_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded_log(spark, source_dir).table(QUARANTINE_LOG.name)


def load_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded_songs(spark, source_dir).table(STG_SONGS.name)


def quarantine_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded_songs(spark, source_dir).table(QUARANTINE_SONGS.name)


def log_key_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_json.log_key_drift(tables.log_files(spark, source_dir))
