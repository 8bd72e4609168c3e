"""The warehouse: seven typed Parquet tables in one catalog database.

``Warehouse(spark, location)`` names a database whose tables live under
``location``.  It creates and drops the declared tables, appends query
results by column position, and stores each table in its declared layout:

* ``songplays`` is bucketed by ``artist_id`` and sorted by ``start_time``
  inside each file, so a later aggregation or join on the artist needs no
  shuffle.  Before the write, rows are rebalanced on ``artist_id`` (the
  same hash as the buckets, so a task writes few buckets); adaptive
  execution splits a hot artist — or the large group of unmatched plays
  with a null artist — over several tasks writing into its one bucket, and
  merges small partitions so small tables do not scatter into many files.
  Rows read from the table's own buckets are written back as they lie.
* the dimensions are written in the order of their sort key, which keeps
  Parquet min/max statistics tight for data skipping.
* what a load brings (staging rows, rejected documents, the list of its
  files) has a partition per load.  ``put`` replaces that partition, so a load
  that stopped part way and runs again leaves no row twice.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import scratch_path, shuffle_partitions
from tunestar.specs import BY_NAME, CREATE_ORDER, DROP_ORDER, LOAD_RECORDS, TableSpec

#: Tables that record finished tables of a build, and the loads that the star holds.
BUILD_LOG = "build_log"
STAR_LOADS = "star_loads"
LOAD = "load_id"


class Warehouse:
    def __init__(self, spark: SparkSession, location: str, database: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        digest = hashlib.sha1(self.location.encode()).hexdigest()[:16]
        self.database = database or f"tunestar_{digest}"
        self.buckets = buckets or shuffle_partitions(spark)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """A new, empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_path(spark, label))

    # ------------------------------------------------------------ catalog

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        """The table's declared columns."""
        stored = self.spark.table(self.qualified(name))
        return stored.drop(LOAD) if name in BY_NAME and BY_NAME[name].by_load else stored

    def loads(self, name: str) -> DataFrame:
        """A staging table or load record with the number of the load that brought each row."""
        if not self.exists(name):
            self.create(BY_NAME[name])
        return self.spark.table(self.qualified(name))

    def last_load(self, name: str) -> int:
        """The greatest load number in ``name``, 0 when it has none."""
        return self.loads(name).agg(F.max(LOAD)).first()[0] or 0

    def count(self, name: str) -> int:
        return self.table(name).count() if self.exists(name) else 0

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def create(self, spec: TableSpec) -> None:
        layout, ddl = "", spec.ddl
        if spec.by_load:
            layout, ddl = f" PARTITIONED BY ({LOAD})", f"{ddl}, {LOAD} bigint"
        if spec.distribute_by:
            layout = (
                f" CLUSTERED BY (`{spec.distribute_by}`) SORTED BY (`{spec.sort_by}`) INTO {self.buckets} BUCKETS"
            )
        self._create(spec.name, ddl, layout)

    def _create(self, name: str, ddl: str, layout: str = "") -> None:
        """Create a table, in a new folder when an earlier application left files in the usual one.

        A catalog that ends with its application forgets its tables but not
        their files.  Those files stay: only their owner can tell their worth.
        """
        statement = f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl}) USING parquet OPTIONS (compression 'zstd'){layout}"
        try:
            self.spark.sql(statement)
        except PySparkException as exc:
            if exc.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            self.spark.sql(f"{statement} LOCATION '{self.location}/{name}-{uuid.uuid4().hex[:12]}'")

    def create_all(self) -> None:
        for spec in CREATE_ORDER:
            self.create(spec)

    def reset(self) -> DataFrame:
        """Drop the seven tables (dependents first), create them empty (parents first).

        What earlier loads rejected and earlier builds recorded goes as well.
        """
        for name in (BUILD_LOG, STAR_LOADS, *[s.name for s in LOAD_RECORDS]):
            self.drop(name)
        for spec in DROP_ORDER:
            self.drop(spec.name)
        self.create_all()
        return self.report([s.name for s in CREATE_ORDER], with_presence=True)

    # ------------------------------------------------------------ writes

    def layout(self, name: str, df: DataFrame) -> DataFrame:
        """Arrange rows for the declared layout of table ``name``."""
        spec = BY_NAME.get(name)
        if spec is None:
            return df
        if spec.by_load:  # rows that no load brought count as load 0
            return df.select(*spec.names, LOAD if LOAD in df.columns else F.lit(0).cast("long").alias(LOAD))
        df = df.select(*spec.names)
        if spec.distribute_by:
            return df.hint("rebalance", spec.distribute_by)
        if spec.sort_by:
            return df.orderBy(spec.sort_by)
        return df

    def write(self, name: str, df: DataFrame, mode: str = "append", placed: bool = False) -> None:
        """Append (or overwrite) ``df`` into a declared table by column position.

        ``placed`` rows already lie together by the table's buckets and are not moved.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
        if not self.exists(name):
            self.create(BY_NAME[name])
        rows = df.select(*BY_NAME[name].names) if placed else self.layout(name, df)
        rows.write.insertInto(self.qualified(name), overwrite=(mode == "overwrite"))

    def put(self, name: str, df: DataFrame, load: int) -> None:
        """Make ``df`` the rows that load number ``load`` brought to a staging table or load record."""
        if not self.exists(name):
            self.create(BY_NAME[name])
        view = f"load_{uuid.uuid4().hex}"
        df.select(*BY_NAME[name].names).createOrReplaceTempView(view)
        try:
            df.sparkSession.sql(f"INSERT OVERWRITE {self.qualified(name)} PARTITION ({LOAD} = {int(load)}) SELECT * FROM {view}")
        finally:
            df.sparkSession.catalog.dropTempView(view)

    def append_missing(self, name: str, df: DataFrame, key: str, among: Column | None = None) -> None:
        """Append the rows whose ``key`` the table lacks, so that a repeated append adds nothing.

        ``among`` can name the only stored rows that may have these keys.
        """
        stored = self.table(name) if among is None else self.table(name).where(among)
        if not stored.isEmpty():  # else matching would shuffle all rows for nothing
            df = df.join(stored.select(key), key, "left_anti")
        self.write(name, df, mode="append")

    def save(self, name: str, df: DataFrame, mode: str = "append") -> None:
        """Write an undeclared table (quarantine, reports) by name."""
        if not self.exists(name):
            self._create(name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))
        df.write.mode(mode).format("parquet").saveAsTable(self.qualified(name))

    # ------------------------------------------------------------ reports

    def report(self, names: list[str], with_presence: bool = False) -> DataFrame:
        """One row per table: table_name, [present,] row_count."""
        rows = []
        for n in names:
            present = self.exists(n)
            rows.append((n, present, self.count(n) if present else 0))
        if with_presence:
            return self.spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint")
        return self.spark.createDataFrame([(n, c) for n, _, c in rows], "table_name string, row_count bigint")
