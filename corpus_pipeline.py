"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the stage before it kept, and its result is written as
Parquet and read again, so a lost executor or a restart costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import decontamination, line_spread, near_duplicates, packing, quality_rules
from tunestar.llm.corpus import documents, labels
from tunestar.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    terms = quality_rules.learn_abusive_terms(docs, labels(spark, sf_dir))
    return quality_rules.reject_low_quality(docs, terms=terms)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut boilerplate lines that many sites share; every document stays."""
    cleaned = line_spread.remove_widespread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.remove_contaminated(docs, decontamination.benchmark(spark, sf_dir))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, packing.default_tokenizer_dir())


STAGES = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near-duplicate removal", copies),
    ("benchmark decontamination", benchmark_leaks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
