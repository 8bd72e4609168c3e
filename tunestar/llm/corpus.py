"""The corpus tables, and text measures that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels of some documents: doc_id, quality, toxic."""
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and ``\\t\\n\\v\\f\\r``."""
    spaced = F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS))
    return F.array_remove(F.split(spaced, " "), "")
