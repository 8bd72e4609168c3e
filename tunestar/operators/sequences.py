"""Ordered scans per key (per listener) that never put one key in one task.

Sequential logic such as "the previous event of this listener" is usually a
window partitioned by the key, which sends all of a heavy listener's rows to
a single task.  Here the rows are first reduced to distinct instants and cut
into (key, chunk) pieces, where the chunk is the UTC day of the instant.  A
piece of distinct whole-second instants holds at most 86,400 rows whatever
the data volume.  Each piece is scanned on its own; what crosses a piece
boundary (the last row of the previous piece, or a running maximum) comes
from a per-(key, chunk) summary, which has one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(ts: Column | str) -> Column:
    """UTC day number of an epoch-second value: the default chunk."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(c.cast("long") / F.lit(86400))


def neighbour_values(
    df: DataFrame,
    key: str,
    chunk: str,
    order: list[str],
    values: list[str],
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><v>``: the value of the previous (or next) row of the key.

    Rows must be unique in (key, order).  ``chunk`` must not decrease along
    ``order`` (it is derived from the first order column).
    """
    backward = direction == "previous"
    sort = [F.col(c) if backward else F.col(c).desc() for c in order]
    w_in = Window.partitionBy(key, chunk).orderBy(*sort)
    scanned = df.withColumn("_rn", F.row_number().over(w_in))
    for v in values:
        scanned = scanned.withColumn(f"_in_{v}", F.lag(v).over(w_in))

    edge_struct = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values])
    edge = F.max(edge_struct) if backward else F.min(edge_struct)
    summary = df.groupBy(key, chunk).agg(edge.alias("_edge"))
    w_chunks = Window.partitionBy(key).orderBy(F.col(chunk) if backward else F.col(chunk).desc())
    carry = summary.select(key, chunk, F.lag("_edge").over(w_chunks).alias("_carry"))

    joined = scanned.join(carry, [key, chunk], "left")
    out = joined
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}", F.when(F.col("_rn") == 1, F.col(f"_carry._v_{v}")).otherwise(F.col(f"_in_{v}"))
        )
    return out.drop("_rn", "_carry", *[f"_in_{v}" for v in values])


def running_max(
    df: DataFrame, key: str, chunk: str, order: list[str], value: str, out: str, include_current: bool = True
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` of the key up to this row
    (or, with ``include_current=False``, over the rows before it)."""
    last = 0 if include_current else -1
    w_in = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    scanned = df.withColumn("_in_max", F.max(value).over(w_in))
    summary = df.groupBy(key, chunk).agg(F.max(value).alias("_chunk_max"))
    w_before = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, chunk, F.max("_chunk_max").over(w_before).alias("_carry_max"))
    return (
        scanned.join(carry, [key, chunk], "left")
        .withColumn(out, F.greatest("_in_max", "_carry_max"))
        .drop("_in_max", "_carry_max")
    )
