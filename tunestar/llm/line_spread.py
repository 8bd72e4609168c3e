"""Removal of lines that many sites share.

Menus, licence notes and other boilerplate appear on many sites; what a site
repeats within itself may be its own content.  So a line is judged by its
spread, the number of distinct sites that have it:

1. count each line's occurrences; a line with fewer occurrences than the
   required sites cannot reach them,
2. merge a HyperLogLog sketch of sites per remaining line,
3. where the estimate lies near the threshold, count the sites exactly.

The occurrence in the document with the smallest id stays, so no passage is
lost from the corpus.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents, words_of
from tunestar.session import scratch_path

MIN_SITES = 10
MIN_WORDS = 3
SKETCH_BITS = 10  # relative error about 3 percent
NEAR = 0.2  # estimates this close to the threshold are replaced by exact counts


def lines_of(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, site, place, line): the lines with enough words, by hash of their trimmed text."""
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col("source"), F.lit("")).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    return rows.where(F.size(words_of(F.col("line"))) >= min_words).withColumn("line", F.xxhash64(F.trim("line")))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, sites, first): the lines on at least ``min_sites`` distinct sites, and where each is kept.

    ``sites`` is exact near the threshold and an estimate above it.
    """
    first = F.min(F.struct("doc_id", "text_hash", "place")).alias("first")
    frequent = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), first).where(F.col("n") >= min_sites)
    among = lines.join(frequent.select("line"), "line", "left_semi")
    estimated = among.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("estimate")
    )
    near = estimated.where(F.abs(F.col("estimate") - min_sites) <= max(1.0, NEAR * min_sites))
    exact = among.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("exact"))
    spread = estimated.join(exact, "line", "left").select(
        "line", F.coalesce("exact", "estimate").cast("long").alias("sites")
    )
    return spread.where(F.col("sites") >= min_sites).join(frequent.select("line", "first"), "line")


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the repeated occurrences of widespread lines; ``n_removed`` counts them.

    Every row of ``docs`` comes back.  Null texts stay null, a null source is
    one site of its own, and lines keep their order.
    """
    # read several times below, and far smaller than the texts
    path = scratch_path(docs.sparkSession, "lines")
    lines_of(docs, min_words).write.parquet(path)
    lines = docs.sparkSession.read.parquet(path)
    repeated = (
        lines.join(widespread_lines(lines, min_sites), "line")
        .where(F.struct("doc_id", "text_hash", "place") != F.col("first"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("_places"))
    )
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    matched = keyed.join(
        repeated.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}),
        F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")),
        "left",
    )
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_places", i))
    return (
        matched.withColumn("text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_removed", F.coalesce(F.size("_places"), F.lit(0)).cast("long"))
        .drop("_places", "_doc_id", "_text_hash", "text_hash")
    )


def shared_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole corpus without boilerplate that spreads over ten or more sites."""
    return remove_widespread_lines(documents(spark, source_dir)).select("doc_id", "source", "n_removed", "text")
