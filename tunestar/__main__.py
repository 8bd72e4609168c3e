"""Command-line entry for cluster runs (also ``python -m tunestar`` locally), for example

    spark-submit --py-files tunestar.zip tunestar/__main__.py run_etl LOG_LOCATION SONG_LOCATION WAREHOUSE

The session takes its settings (master, executors, checkpoint folder) from
spark-submit; the job prints its report and exits non-zero on failure.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tunestar import pipeline, update


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tunestar")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("run_etl", help="reset, load raw logs and catalog, build and check the star")
    etl.add_argument("--append", action="store_true", help="load all files again without resetting the tables first")
    new = sub.add_parser("update", help="load only new raw files and bring the star up to date")
    for command in (etl, new):
        command.add_argument("log_location", help="Parquet table of log lines, or a folder of JSON-lines files")
        command.add_argument("song_location", help="Parquet table of catalog files, or a folder of JSON files")
        command.add_argument("warehouse_location", help="folder for the warehouse tables")
        command.add_argument("--log-paths", help='JSON file {"jsonpaths": [...]} with one path per column of stg_events')
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tunestar-{args.command}").getOrCreate()
    try:
        paths = None
        if args.log_paths:
            paths = pipeline.read_log_paths(spark, args.log_paths)
        locations = args.log_location, args.song_location, args.warehouse_location
        if args.command == "update":
            report = update.run_update(spark, *locations, paths)
        else:
            report = pipeline.run_etl(spark, *locations, paths, reset=not args.append)
        for row in report.collect():
            print(f"{row.table_name}\t{row.row_count}")
        return 0
    except Exception as exc:
        print(f"tunestar {args.command} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
