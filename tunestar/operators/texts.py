"""Numbers in place of repeated texts, for wide rows that are shuffled.

Plays repeat a few places and devices in long texts.  A shuffle moves them
with every row; a number moves in a few bytes and is exchanged for its text
where the row arrives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import stored_once

#: Numbered texts are broadcast, so their count is bounded.
MOST_TEXTS = 100_000


@contextmanager
def numbered_texts(df: DataFrame, columns: list[str], most: int = MOST_TEXTS) -> Iterator[DataFrame | None]:
    """The distinct texts of ``columns`` as (text, number) while the block runs; None if more than ``most``."""
    texts = df.select(F.explode(F.array(*columns)).alias("text")).where(F.col("text").isNotNull()).distinct()
    numbered = texts.limit(most + 1).withColumn("number", F.monotonically_increasing_id())
    with stored_once(numbered, "texts") as stored:
        yield stored if stored.count() <= most else None


def with_numbers(df: DataFrame, columns: list[str], texts: DataFrame | None) -> DataFrame:
    """``df`` with the number of each text in ``columns``; null stays null, and all stays as it is without ``texts``."""
    return _exchanged(df, columns, texts, "text", "number")


def with_texts(df: DataFrame, columns: list[str], texts: DataFrame | None) -> DataFrame:
    """The texts again, in the columns where ``with_numbers`` left their numbers."""
    return _exchanged(df, columns, texts, "number", "text")


def _exchanged(df: DataFrame, columns: list[str], texts: DataFrame | None, old: str, new: str) -> DataFrame:
    if texts is None:
        return df
    pairs = F.broadcast(texts.select(F.col(old).alias("_old"), F.col(new).alias("_new")))
    for c in columns:
        df = df.join(pairs, df[c] == F.col("_old"), "left").withColumn(c, F.col("_new")).drop("_old", "_new")
    return df
