"""Session helpers: where shared scratch data and checkpoints live.

A cluster names one shared folder in ``spark.checkpoint.dir``; checkpoints
and scratch tables go there so every executor can read them and a lost
executor does not lose them.  When the setting is absent (a bare local
session) the folder falls back to ``<spark.sql.warehouse.dir>/_checkpoints``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_once(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` computed once and kept in the shared scratch folder while the block runs.

    For rows that several writes need: unlike a cache on the executors, the
    copy outlives them.  The copy is deleted when the block ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a plan is read twice and must give the same rows both times
    (for example positions taken from a range partitioning), and to keep the
    plans of iterative jobs short.  Survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used to size explicit repartitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
