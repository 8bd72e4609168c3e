"""Loading the log file by file as files arrive, and merging users per file.

Incremental load
    A run loads every log file that no earlier run has listed into the
    warehouse's staging and quarantine tables.  Its rows have a partition of
    their own and its files are listed last, so a stopped run started again
    replaces what it had written and loads each file exactly once.

Users merge
    Each merge keeps, per listener, the play that is latest by (ts, level,
    then smallest names and gender).  That choice is associative,
    commutative and idempotent, so files can be merged in any order, and
    merging a file twice changes nothing.  Each merge writes a new version
    of the users table; a version becomes current when it is recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import pipeline
from tunestar.functions.timeparts import epoch_to_timestamp
from tunestar.operators.relational import filter_plays, nulls_last_struct
from tunestar.session import scratch_path
from tunestar.sources import tables
from tunestar.specs import LOADED_LOGS
from tunestar.warehouse import Warehouse


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def load_new_log_files(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load the log files not yet listed; returns (path, loaded_rows, rejected_rows) of every file so far."""
    new = lines.join(wh.loads(LOADED_LOGS.name).select("path"), "path", "left_anti")
    if not new.isEmpty():
        pipeline.load_log_lines(wh, new)
    return wh.table(LOADED_LOGS.name)


# ---------------------------------------------------------------- users merge

USER_STATE = "id bigint, ts bigint, level string, first_name string, last_name string, gender string"


def latest_play_per_user(rows: DataFrame) -> DataFrame:
    """One row per id: greatest ts, then greatest level, then smallest names and gender.

    Both steps are aggregations (partial, map-side) joined back on the full
    (id, ts, level) key, so one very active listener is never one task.
    """
    top = rows.groupBy("id").agg(F.max(F.struct("ts", "level")).alias("_top"))
    at_top = rows.join(
        top.select("id", F.col("_top.ts").alias("ts"), F.col("_top.level").alias("_level")), ["id", "ts"]
    ).where(F.col("level").eqNullSafe(F.col("_level")))
    best = at_top.groupBy("id", "ts", "level").agg(
        F.min(nulls_last_struct(["first_name", "last_name", "gender"])).alias("_p")
    )
    return best.select("id", "ts", "level", "_p.first_name", "_p.last_name", "_p.gender")


def plays_as_user_rows(events: DataFrame) -> DataFrame:
    plays = filter_plays(events).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return plays.select(
        F.col("userId").cast("long").alias("id"),
        F.col("ts").cast("long").alias("ts"),
        "level",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
    )


class UsersStore:
    """Versioned users table merged file by file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = _join(self.root, "versions")
        self._version: int | None = None  # the store has one writer, so it reads the log only once

    def current_version(self) -> int:
        if self._version is None:
            self._version = self._logged_version()
        return self._version

    def _logged_version(self) -> int:
        log = _read_or_empty(self.spark, self.log_dir, "version long")
        v = log.agg(F.max("version")).first()[0]
        return -1 if v is None else int(v)

    def state(self) -> DataFrame:
        v = self.current_version()
        if v < 0:
            return self.spark.createDataFrame([], USER_STATE)
        return self.spark.read.parquet(_join(self.root, f"v{v:08d}"))

    def merge(self, events: DataFrame) -> int:
        """Merge the plays of ``events`` (one or more log files); returns the new version."""
        v = self.current_version() + 1
        merged = latest_play_per_user(self.state().unionByName(plays_as_user_rows(events)))
        merged.write.mode("overwrite").parquet(_join(self.root, f"v{v:08d}"))
        self.spark.createDataFrame([(v,)], "version long").coalesce(1).write.mode("append").parquet(self.log_dir)
        self._version = v
        return v

    def users(self) -> DataFrame:
        return self.state().select(
            "id", "first_name", "last_name", "gender", "level", epoch_to_timestamp("ts").alias("updated_at")
        )


# ---------------------------------------------------------------- jobs


def incremental_log_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First run of an incremental load into a new warehouse: every file is new."""
    return load_new_log_files(Warehouse.scratch(spark), tables.log_files(spark, source_dir))


def upsert_users_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the event log into a new users store, one log file at a time, in path order."""
    events = tables.listen_events(spark, source_dir)
    store = UsersStore(spark, scratch_path(spark, "users"))
    # The list of log files is the arrival schedule: one name per daily file.
    names = [r[0] for r in events.select("log_file").distinct().orderBy("log_file").collect()]
    for name in names:
        store.merge(events.where(F.col("log_file") == name))
    return store.users()
