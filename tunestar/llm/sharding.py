"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard bids for every record with a hash of the record's key and the
shard's number, scaled by the shard's weight; the best bid wins.  A bid
depends on nothing but the key and that shard, so adding a shard moves only
the records that the new shard wins, and no table of ranges has to be kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunestar.llm.corpus import documents

SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that wins ``key``; shard i receives a share in proportion to weights[i].

    A null key is a key like any other: all such records share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    bids = []
    for shard, weight in enumerate(weights):
        # 53 hash bits as a number strictly between 0 and 1
        drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        bids.append(F.struct((-F.log(drawn) / F.lit(float(weight))).alias("bid"), F.lit(shard).alias("shard")))
    return bids[0]["shard"] if len(bids) == 1 else F.least(*bids)["shard"]


def number_slots(records: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: each record's place in its shard, from 0 without gaps.

    Records are numbered within hash buckets of the first order column, and
    each bucket starts where the buckets before it end.  So no task ever sorts
    a whole shard, and only one count per shard and bucket is brought together.
    Records that are equal in all of ``order`` are numbered in either order.
    """
    bucketed = records.withColumn("_bucket", F.pmod(F.xxhash64(order[0]), F.lit(SLOT_BUCKETS)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy(shard, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(shard, "_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_place", F.row_number().over(within) - 1)
    return (
        numbered.join(starts, [shard, "_bucket"])
        .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_bucket", "_place", "_start")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """Shard and slot of every document, and its shard once one more shard of mean weight is added.

    ``size`` is the text's UTF-8 length plus one for its separator; a null
    text counts as empty.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, sum(weights) / len(weights)]).alias("grown_shard"),
    )
    slots = number_slots(placed, "shard", ["doc_id", "text_crc32", "size"])
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place the whole corpus on eight equal shards, ready to be written shard by shard."""
    return shard_documents(documents(spark, source_dir))
