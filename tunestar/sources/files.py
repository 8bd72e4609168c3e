"""Reading raw inputs either as Parquet tables of text or as JSON files.

A raw log location is either a Parquet table with (path, line_no, line) or
a folder of JSON-lines files; a raw catalog location is either a Parquet
table with (path, body) or a folder of one-object JSON files.  Folders are
read recursively.

Log files may be of any size: Spark splits them, and each split's lines are
numbered from the line counts of the splits before it.  A catalog file holds one
track and is read whole, so a pretty-printed one stays in one piece and an empty
one is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _is_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _as_scanned(path: Column) -> Column:
    """File listings and metadata write an empty authority ("file:///x") where scanned rows write "file:/x"."""
    return F.regexp_replace(path, "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def _whole_files(spark: SparkSession, location: str) -> DataFrame:
    """One row per file with its text decoded as UTF-8, empty files included.

    Bytes that are no UTF-8, as in a file cut off inside a letter, become the
    replacement character, so one damaged file does not stop the others.

    File scans skip zero-length files, so the file index's listing (which
    the driver holds for any file scan) adds them back with an empty body.
    """
    scanned = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
        .select(F.col("path"), F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    )
    listed = spark.createDataFrame([(p,) for p in scanned.inputFiles()], "path string").select(_as_scanned(F.col("path")).alias("path"))
    empty = listed.join(scanned.select("path"), "path", "left_anti").select("path", F.lit("").alias("body"))
    return scanned.unionByName(empty)


def _lines_of_files(spark: SparkSession, location: str) -> DataFrame:
    """Every line of the files below ``location``, numbered from 1 in its file.

    The rows of one split come in file order from one task, which gives each line
    its place in the split.  Counting the lines of each split takes a scan of its
    own.  Should Spark cut the files differently in the two scans, the job fails
    instead of numbering lines wrongly.
    """
    split = ["path", "_start", "_length"]
    scanned = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(location)
        .select(
            _as_scanned(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("_metadata.file_block_length").alias("_length"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value"),
        )
    )
    before = Window.partitionBy("path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = scanned.groupBy(*split).agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(*split).orderBy("_row"))
    moved = F.raise_error(F.lit("The log files were split differently while they were read; run the job again."))
    text = F.make_valid_utf8(F.regexp_replace("value", "\r$", ""))
    return (
        scanned.withColumn("_place", place)
        .join(splits, split, "left")
        .select("path", F.coalesce(F.col("_before") + F.col("_place"), moved.cast("long")).cast("int").alias("line_no"), text.alias("line"))
    )


def read_log_lines(spark: SparkSession, location: str) -> DataFrame:
    """Raw log lines: path, line_no (from 1), line."""
    if _is_table(location):
        return spark.read.parquet(location).select("path", "line_no", "line")
    return _lines_of_files(spark, location)


def read_song_bodies(spark: SparkSession, location: str) -> DataFrame:
    """Raw catalog files: path, body."""
    if _is_table(location):
        return spark.read.parquet(location).select("path", "body")
    return _whole_files(spark, location)
