"""Continuous jobs over log files as they land.

Each job reads a landing folder of Parquet files with Structured Streaming
and keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off.  Output is written per micro-batch into a folder named by
the batch id and overwritten if that batch runs again after a failure: a
restarted batch replaces its own output, so every file is counted exactly
once.  Rows that belong to the warehouse go into its tables.

Rules that depend on the order of the log files go by file name when the
stored results are read, so no result depends on how files fall into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar import pipeline
from tunestar.functions.timeparts import epoch_hour_start, epoch_to_date, epoch_to_timestamp
from tunestar.operators.relational import PLAY_PAGE, filter_plays
from tunestar.operators.sequences import day_chunk, running_max
from tunestar.plans import star
from tunestar.plans.activity import sessionize_by_gap
from tunestar.specs import BY_NAME, SONGPLAYS, STG_EVENTS
from tunestar.warehouse import Warehouse

EVENT_SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration bigint, "
    "sessionId bigint, song string, status int, ts bigint, userAgent string, userId bigint, log_file string"
)
LINE_SCHEMA = "path string, line_no int, line string"
BATCH = "batch_id"
LATE_SECONDS = 2 * 86400


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def read_landing(spark: SparkSession, landing: str, schema: str, max_files: int = 1000) -> DataFrame:
    """A stream over the Parquet files landing in ``landing``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of one micro-batch (idempotent on re-run)."""
    df.write.mode("overwrite").parquet(_join(root, f"{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All stored batch outputs (optionally only those before a batch id)."""
    full = f"{schema}, {BATCH} long"
    try:
        df = spark.read.schema(full).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)
    return df if before is None else df.where(F.col(BATCH) < before)


def run(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, once: bool = True
):
    """Run ``handle`` on every micro-batch; with ``once``, drain what has landed and stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- raw log ingest


def ingest_log_lines(spark: SparkSession, landing: str, out: str, once: bool = True):
    """Load landing log lines into the staging and quarantine tables of the warehouse at ``out``/warehouse.

    Each batch is one load, numbered like the batch, so a repeated batch
    replaces its own rows.  Only the stream may load logs into this warehouse.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        pipeline.load_log_lines(Warehouse(batch.sparkSession, _join(out, "warehouse")), batch, load=batch_id + 1)

    run(read_landing(spark, landing, LINE_SCHEMA), handle, _join(out, "_checkpoint"), once)
    return _streamed(spark, out, STG_EVENTS.name)


def _streamed(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table that a stream's own session has written to."""
    wh = Warehouse(spark, _join(out, "warehouse"))
    if not wh.exists(name):
        wh.create(BY_NAME[name])
    spark.catalog.refreshTable(wh.qualified(name))
    return wh.table(name)


# ---------------------------------------------------------------- fact append


def append_fact(spark: SparkSession, landing: str, songs: DataFrame, out: str, once: bool = True):
    """Match arriving plays against the songs dimension and append them to the
    songplays table of the warehouse at ``out``/warehouse.

    Ids are dense within a batch and start at batch_id * 2^32, so they are
    unique across batches.  A batch's numbered plays are stored as a table,
    which the catalog lists once it is complete, before any is appended.  A
    repeated batch takes up that table and adds only the ids that are not there
    yet.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse(batch.sparkSession, _join(out, "warehouse"))
        if not wh.exists("songplays"):
            wh.create(SONGPLAYS)
        prefix = f"numbered_plays_{batch_id}_"
        left = [t.name for t in wh.spark.catalog.listTables(wh.database, f"{prefix}*")]
        name = left[0] if left else f"{prefix}{uuid.uuid4().hex[:12]}"
        if not left:
            with star.checked_fact(star.fact_rows(batch, songs), batch_id << 32) as fact:
                fact.write.format("parquet").saveAsTable(wh.qualified(name))
        wh.append_missing("songplays", wh.table(name), "id", F.col("id") >= batch_id << 32)
        if not left:  # a stopped run's table stays
            wh.drop(name)

    run(read_landing(spark, landing, EVENT_SCHEMA), handle, _join(out, "_checkpoint"), once)
    return _streamed(spark, out, "songplays")


# ---------------------------------------------------------------- hourly plays with a lateness allowance


def hourly_plays(spark: SparkSession, landing: str, out: str, late_seconds: int = LATE_SECONDS, once: bool = True):
    """Plays per UTC hour; a play more than ``late_seconds`` older than the
    latest event of all earlier log files is dropped (and counted as dropped).

    A batch stores its plays per log file and second, and each log file's
    latest event.  What is late is decided when the counts are read, by log
    file name, so the answer is the same however the files were cut into
    batches and in whichever order they landed.
    """
    plays_root, latest_root = _join(out, "plays"), _join(out, "latest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("ts").isNotNull())
        write_batch(filter_plays(timed).groupBy("log_file", "ts").agg(F.count("*").alias("n")), plays_root, batch_id)
        write_batch(timed.groupBy("log_file").agg(F.max("ts").alias("latest")), latest_root, batch_id)

    run(read_landing(spark, landing, EVENT_SCHEMA), handle, _join(out, "_checkpoint"), once)
    latest = read_batches(spark, latest_root, "log_file string, latest bigint")
    # One row per log file, in name order.
    earlier = Window.orderBy("log_file").rowsBetween(Window.unboundedPreceding, -1)
    limits = latest.groupBy("log_file").agg(F.max("latest").alias("latest")).select(
        "log_file", F.max("latest").over(earlier).alias("seen")
    )
    plays = read_batches(spark, plays_root, "log_file string, ts bigint, n bigint").join(limits, "log_file", "left")
    late = F.coalesce(F.col("ts") < F.col("seen") - late_seconds, F.lit(False))
    return plays.groupBy(epoch_hour_start("ts").alias("hour_start")).agg(
        F.sum(F.when(late, 0).otherwise(F.col("n"))).cast("long").alias("plays"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("long").alias("dropped_late"),
    )


# ---------------------------------------------------------------- distinct listeners per day


def daily_listeners(spark: SparkSession, landing: str, out: str, once: bool = True):
    """Distinct listeners and plays per UTC day, updated by late events.

    The listener-days already seen are the state of a streaming
    deduplication, kept in Spark's state store: a batch looks up its own rows
    there and reads no earlier output.  What it finds new is counted per day.
    Plays need no state and have a stream of their own.  Where the state
    outgrows the executors' memory, set the session's state store to RocksDB.
    """
    listeners_root, plays_root = _join(out, "listeners"), _join(out, "plays")

    def known() -> DataFrame:
        rows = read_landing(spark, landing, EVENT_SCHEMA).where("userId IS NOT NULL AND ts IS NOT NULL")
        return rows.select(epoch_to_date("ts").alias("activity_date"), "userId", "page")

    def count_listeners(new: DataFrame, batch_id: int) -> None:
        write_batch(new.groupBy("activity_date").agg(F.count("*").alias("listeners")), listeners_root, batch_id)

    def count_plays(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("activity_date").agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))
        write_batch(counts, plays_root, batch_id)

    first_seen = known().select("activity_date", "userId").dropDuplicates()
    run(first_seen, count_listeners, _join(out, "_checkpoint_listeners"), once)
    run(known(), count_plays, _join(out, "_checkpoint_plays"), once)

    def total(root: str, name: str) -> DataFrame:
        stored = read_batches(spark, root, f"activity_date date, {name} bigint")
        return stored.groupBy("activity_date").agg(F.sum(name).cast("long").alias(name))

    # Both streams may be at different files while they run; drained, they hold the same dates.
    return total(listeners_root, "listeners").join(total(plays_root, "plays"), "activity_date")


# ---------------------------------------------------------------- session windows


def _merge_parts(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """user_id, lo, hi, events, plays of merged sessions (see merge_local_sessions)."""
    rows = parts.withColumn("_chunk", day_chunk("lo"))
    order = ["lo", "hi", BATCH]
    # The furthest end reached by the sessions before this one.
    reach = running_max(rows, "user_id", "_chunk", order, "hi", "_reach", include_current=False)
    starts = reach.withColumn(
        "_start",
        F.when(F.col("_reach").isNull() | (F.col("lo") - F.col("_reach") > gap_seconds), F.col("lo")),
    )
    grouped = running_max(starts, "user_id", "_chunk", order, "_start", "_group")
    return grouped.groupBy("user_id", "_group").agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.sum("events").cast("long").alias("events"),
        F.sum("plays").cast("long").alias("plays"),
    ).drop("_group")


def merge_local_sessions(parts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Merge sessions computed batch by batch into the sessions of all rows.

    ``parts`` holds user_id, lo, hi, events, plays, batch_id: sessions found
    within single batches.  Every instant between a session's first and last
    event lies within ``gap_seconds`` of one of its events, so two such
    sessions belong to one session of all rows exactly when their intervals
    overlap or are at most ``gap_seconds`` apart.  The intervals are merged
    per listener in start order with the chunked scans (pieces of one day),
    and each merged group is summed.
    """
    return _as_sessions(_merge_parts(parts, gap_seconds))


def _as_sessions(parts: DataFrame) -> DataFrame:
    return parts.select(
        "user_id",
        epoch_to_timestamp("lo").alias("session_start"),
        epoch_to_timestamp("hi").alias("session_end"),
        "events",
        "plays",
    )


_SESSION_PARTS = "user_id bigint, lo bigint, hi bigint, events bigint, plays bigint"


def _session_parts(spark: SparkSession, out: str) -> DataFrame:
    """The latest compaction (as batch -1) and every batch stored after it."""
    compacted = read_batches(spark, _join(out, "compacted"), _SESSION_PARTS)
    upto = compacted.agg(F.max(BATCH)).first()[0]
    batches = read_batches(spark, _join(out, "batch_sessions"), _SESSION_PARTS)
    if upto is None:
        return batches
    latest = compacted.where(F.col(BATCH) == upto).withColumn(BATCH, F.lit(-1).cast("long"))
    return latest.unionByName(batches.where(F.col(BATCH) > upto))


def compact_sessions(spark: SparkSession, out: str, gap_seconds: int = 1800) -> int | None:
    """Store the merged sessions up to the last stored batch as one compaction.

    Later reads start from it and merge only newer batches, so the cost of
    reading the current sessions stops growing with the number of batches.
    Writing the compaction again for the same batch replaces it.
    """
    upto = read_batches(spark, _join(out, "batch_sessions"), _SESSION_PARTS).agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    merged = _merge_parts(_session_parts(spark, out).where(F.col(BATCH) <= upto), gap_seconds)
    write_batch(merged, _join(out, "compacted"), upto)
    return upto


def session_windows(
    spark: SparkSession, landing: str, out: str, gap_seconds: int = 1800, once: bool = True, compact: bool = True
):
    """Listener sessions split at gaps of more than ``gap_seconds``; late
    events merge into or extend sessions already found.

    Each batch sessionizes its own rows and appends those sessions (its
    output replaced if the batch runs again); the stored sessions are the
    state.  The current sessions are the merge of the latest compaction and
    the batches after it, so a batch costs what its own rows cost, and no
    event is ever dropped.  With ``compact`` a drained run ends by writing a
    new compaction.
    """
    root = _join(out, "batch_sessions")
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def handle(batch: DataFrame, batch_id: int) -> None:
        local = sessionize_by_gap(batch, gap_seconds).select(
            "user_id",
            F.timestamp_diff("SECOND", base, "session_start").alias("lo"),
            F.timestamp_diff("SECOND", base, "session_end").alias("hi"),
            "events",
            "plays",
        )
        write_batch(local, root, batch_id)

    run(read_landing(spark, landing, EVENT_SCHEMA), handle, _join(out, "_checkpoint"), once)
    if once and compact:
        upto = compact_sessions(spark, out, gap_seconds)
        if upto is not None:
            # Right after a compaction the current sessions are the compaction itself.
            current = read_batches(spark, _join(out, "compacted"), _SESSION_PARTS).where(F.col(BATCH) == upto)
            return _as_sessions(current)
    return merge_local_sessions(_session_parts(spark, out), gap_seconds)
