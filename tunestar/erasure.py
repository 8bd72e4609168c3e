"""Erasing listeners from a standing warehouse.

A stored table can't lose single rows, so the rows that stay are written to
a table of their own, which then replaces the contents of the stored one.
The copy appears in the catalog only when it is complete.  A run stopped
while it wrote the copy has changed nothing; one stopped while it replaced
the contents left the copy, and the next run starts with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import pipeline
from tunestar.plans.models import CHURN_PAGE
from tunestar.sources import tables
from tunestar.specs import BY_NAME
from tunestar.warehouse import Warehouse

#: Tables with listeners' rows, and the column that names the listener.
LISTENER_COLUMNS = {"stg_events": "userId", "songplays": "user_id", "users": "id"}


def _kept_copies(wh: Warehouse, name: str) -> list[str]:
    return [t.name for t in wh.spark.catalog.listTables(wh.database, f"kept_{name}_*")]


def _replace_from_copy(wh: Warehouse, name: str, copy: str) -> None:
    # The fact's copy was read from its buckets, so its rows still lie together.
    wh.write(name, wh.table(copy), mode="overwrite", placed=name == "songplays")
    wh.drop(copy)


def replace_rows(wh: Warehouse, name: str, rows: DataFrame) -> None:
    """Make ``rows``, which may read table ``name`` itself, its whole contents."""
    copy = f"kept_{name}_{uuid.uuid4().hex[:12]}"
    rows.write.format("parquet").saveAsTable(wh.qualified(copy))
    _replace_from_copy(wh, name, copy)


def finish_replacements(wh: Warehouse, names: Iterable[str]) -> None:
    """Finish what a stopped run was replacing."""
    for name in names:
        for copy in _kept_copies(wh, name):
            _replace_from_copy(wh, name, copy)


def _keep_only(wh: Warehouse, name: str, kept: DataFrame) -> None:
    """Make ``kept``, rows of table ``name``, its whole contents; leave the files alone if nothing goes."""
    if kept.count() < wh.count(name):
        replace_rows(wh, name, kept)


def forget_listeners(wh: Warehouse, listeners: DataFrame) -> DataFrame:
    """Remove every row of ``listeners`` (one column ``userId``) from the warehouse.

    Time rows go when no remaining play has their instant.  All other rows
    stay as they are, with their ids; events without a listener stay too.
    Finish a stopped run by calling this again before loading new rows.
    Raw lines in quarantine have no known listener and are not searched.

    Returns the removed and remaining rows of each table.
    """
    gone = listeners.where(F.col("userId").isNotNull()).select(F.col("userId").cast("long").alias("_gone")).distinct()
    finish_replacements(wh, (*LISTENER_COLUMNS, "time"))
    before = {name: wh.count(name) for name in pipeline.ALL_TABLES}
    for name, column in LISTENER_COLUMNS.items():
        rows = wh.loads(name) if BY_NAME[name].by_load else wh.table(name)
        # Only the numbers of the listeners to forget are sent around, not the stored rows.
        _keep_only(wh, name, rows.join(F.broadcast(gone), rows[column] == gone["_gone"], "left_anti"))
    played = wh.table("songplays").select("start_time").distinct()
    _keep_only(wh, "time", wh.table("time").join(played, "start_time", "left_semi"))
    after = {name: wh.count(name) for name in pipeline.ALL_TABLES}
    return wh.spark.createDataFrame(
        [(name, before[name] - after[name], after[name]) for name in pipeline.ALL_TABLES],
        "table_name string, removed_rows bigint, remaining_rows bigint",
    )


def forget_cancelled_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then erase everyone who has cancelled."""
    wh = Warehouse.scratch(spark)
    wh.reset()
    events = tables.listen_events(spark, source_dir)
    pipeline.stage_typed(wh, events, tables.song_catalog(spark, source_dir))
    pipeline.build_star(wh, wh.table("stg_events"), wh.table("stg_songs"))
    return forget_listeners(wh, events.where(F.col("page") == CHURN_PAGE).select("userId"))
