"""Top-k selection, overall and per group, with deterministic tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge of
    k rows per partition; only the final k rows are numbered in one task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each group ships at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
