"""Reading the input tables.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table.
Reads declare nothing else: Catalyst prunes columns and pushes filters into
the Parquet scan, so a job that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import whole_number
from tunestar.specs import STG_EVENTS, STG_SONGS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def listen_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The app event log, one row per event (see README for columns)."""
    return read_table(spark, source_dir, "listen_events")


def song_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song catalog, one row per catalog record."""
    return read_table(spark, source_dir, "song_catalog")


def log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw daily log files, one row per line: path, line_no, line."""
    return read_table(spark, source_dir, "log_files")


def song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw catalog files, one row per file: path, body."""
    return read_table(spark, source_dir, "song_files")


def as_stg_events(events: DataFrame) -> DataFrame:
    """Type an event log as the stg_events table declares it.

    Decimal columns (length, registration, ts) become whole-number
    decimal(18,0), rounded half away from zero; the rest are cast.
    """
    cols = []
    for c in STG_EVENTS.columns:
        if c.type == "decimal(18,0)":
            cols.append(whole_number(F.col(c.name)).alias(c.name))
        else:
            cols.append(F.col(c.name).cast(c.type).alias(c.name))
    return events.select(*cols)


def as_stg_songs(catalog: DataFrame) -> DataFrame:
    """Type a song catalog as the stg_songs table declares it."""
    cols = []
    for c in STG_SONGS.columns:
        if c.type == "decimal(18,0)":
            cols.append(whole_number(F.col(c.name)).alias(c.name))
        else:
            cols.append(F.col(c.name).cast(c.type).alias(c.name))
    return catalog.select(*cols)
