"""The nine layer tables as Parquet tables in a Spark catalog database.

Every table is partitioned by ``part`` and has a column ``origin``, which says where a
row came from; readers of ``table`` see neither.  Parts make small writes small:

* ``append`` adds rows, or writes one part whole, so that a repeated batch of a stream
  takes the place of its first attempt;
* ``replace_parts`` overwrites the parts that it has rows of, and no others.  Bronze
  feedback is dealt to parts by its key, so an upsert touches few of them;
* ``replace`` writes a new version of the whole table to a new folder and points the
  table at it with ``ALTER TABLE ... SET LOCATION``.

Rows of a silver or gold table are checked against its rules after they are written and
before readers see them: a write that breaks a rule raises ``RuleBroken``, and the table
stays as it was.  One writer per store is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from tillcraft import schemas
from tillcraft.config import fresh_location, session_setting
from tillcraft.operators import merge

# Parts of bronze feedback; a large store takes more, so that an upsert rewrites less.
BUCKETS = 16
# The part of rows that are in no part of their own.
REST = "rows"
# Spark keeps a list of a table's partitions in the catalog unless this is off; then it
# lists the folder, and a new location brings its own partitions.
PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class RuleBroken(ValueError):
    """A write of ``rows`` rows would break NOT NULL or UNIQUE rules; ``violations`` counts the rows per rule."""

    def __init__(self, table: str, violations: dict[str, int], rows: int):
        rules = ", ".join(f"{rule} ({count} rows)" for rule, count in sorted(violations.items()))
        super().__init__(f"{table} refuses the write: {rules}")
        self.violations, self.rows = violations, rows


class LayerStore:
    """Layer tables of one store, kept in database ``name`` under ``location``."""

    def __init__(self, spark: SparkSession, location: str | None = None, name: str | None = None,
                 buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.location = (location or fresh_location(spark, "store")).rstrip("/")
        self.name = name or f"tillcraft_{uuid.uuid4().hex[:12]}"
        self._adopted: dict[str, DataFrame] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{self.location}/_db'")

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def declare(self) -> list[str]:
        """Create every missing layer table, empty and typed; existing tables and
        their rows are left alone.  Returns the names created."""
        return [table for table in schemas.LAYER_TABLES if self._declare_one(table)]

    def _declare_one(self, table: str) -> bool:
        if self.exists(table):
            return False
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
                            for f in schemas.LAYER_TABLES[table].fields)
        with session_setting(self.spark, PARTITIONS_IN_CATALOG, "false"):
            self.spark.sql(f"CREATE TABLE {self.qualified(table)} ({columns}, origin string, part string) USING parquet "
                           f"PARTITIONED BY (part) LOCATION '{self.location}/{table}/v0'")
        return True

    def adopt(self, table: str, rows: DataFrame) -> None:
        """Start ``table`` from existing rows without copying them.

        The rows are read where they lie, and appended rows are written beside them.
        They are written into the store when the table is first replaced, so their
        source is never written to.
        """
        self._declare_one(table)
        self._adopted[table] = self._stored_form(table, rows)

    def is_adopted(self, table: str) -> bool:
        """Whether rows of ``table`` still lie outside the store."""
        return table in self._adopted

    def rows(self, table: str) -> DataFrame:
        """The rows of a table with their ``origin`` and ``part``."""
        stored = self.spark.table(self.qualified(table))
        return self._adopted[table].unionByName(stored) if table in self._adopted else stored

    def table(self, table: str) -> DataFrame:
        return self.rows(table).drop("origin", "part")

    def bucket(self) -> Column:
        """The part of a bronze feedback row: rows with one key share it, those without a
        whole key are spread by their comments."""
        key = schemas.TABLE_KEYS["feedback"]
        loose = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        return F.concat(F.lit("key-"), F.pmod(F.xxhash64(*key, F.when(loose, F.col("comment"))), F.lit(self.buckets)).cast("string"))

    def conform(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` with the table's columns, in order and types; absent ones are null."""
        schema = schemas.LAYER_TABLES[table]
        return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                           .cast(f.dataType).alias(f.name) for f in schema.fields])

    def _stored_form(self, table: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """``df`` as it is stored: conformed, with its origin and part.  Rows that have a part keep it."""
        if part is not None or "part" not in df.columns:
            df = df.withColumn("part", self.bucket() if part is None and table == "feedback" else F.lit(part or REST))
        origin = F.col("origin") if "origin" in df.columns else F.lit(None)
        names = [f.name for f in schemas.LAYER_TABLES[table].fields]
        whole = df.withColumns({name: F.lit(None) for name in names if name not in df.columns} | {"origin": origin.cast("string")})
        types = {f.name: f.dataType for f in schemas.LAYER_TABLES[table].fields}
        return whole.select(*[F.col(n).cast(types[n]).alias(n) for n in names], "origin", "part")

    def _counted(self, table: str, rows: DataFrame) -> tuple[DataFrame, Observation]:
        """The rows, counted by the write itself (no second read)."""
        seen = Observation(f"{table}-{uuid.uuid4().hex[:8]}")
        return rows.observe(seen, F.count(F.lit(1)).alias("rows")), seen

    def _write(self, table: str, rows: DataFrame, path: str) -> int:
        """Write stored rows to a folder of their own; returns their number."""
        # Files of a good size however many rows a part has.  Counted after that: Spark skips
        # what comes before a redistribution that turns out empty, and its counts with it.
        rows, seen = self._counted(table, rows.hint("rebalance", "part") if table == "feedback" else rows)
        (rows.write.partitionBy("part") if "part" in rows.columns else rows.write).parquet(path)
        return int(seen.get["rows"])

    def _read(self, table: str, path: str) -> DataFrame:
        return self.spark.read.schema(self.spark.table(self.qualified(table)).schema).parquet(path)

    def _audit(self, table: str, rows: DataFrame, count: int) -> None:
        if table in schemas.NOT_NULL:
            broken = {r["rule"]: r["violations"] for r in merge.table_violations(rows, table).collect() if r["violations"]}
            if broken:
                raise RuleBroken(table, broken, count)

    def _insert(self, table: str, rows: DataFrame, overwrite: bool) -> None:
        """Add rows, or put them in place of the parts that they belong to.

        The rows of a stream's batch have a session of their own: the setting must hold
        there, and this store's session must look for the new files.
        """
        with session_setting(rows.sparkSession, OVERWRITE_MODE, "dynamic"):
            rows.write.insertInto(self.qualified(table), overwrite=overwrite)
        self.spark.catalog.refreshTable(self.qualified(table))

    def append(self, table: str, df: DataFrame, part: str | None = None) -> int:
        """Append rows; returns the number appended.

        With ``part`` they become that part, in place of what it held: repeating the
        write changes nothing.
        """
        rows = self._stored_form(table, df, part)
        if table in schemas.NOT_NULL:
            staged = f"{self.location}/{table}/staged-{uuid.uuid4().hex[:12]}"
            count = self._write(table, rows, staged)
            rows = self._read(table, staged)
            others = self.rows(table) if part is None else self.rows(table).where(F.col("part") != part)
            key = schemas.TABLE_KEYS[table]
            same = reduce(lambda a, b: a & b, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in key])
            known = others.alias("old").join(rows.select(*key).alias("new"), same, "left_semi")
            self._audit(table, rows.unionByName(known), count)
            self._insert(table, rows, overwrite=part is not None)
            return count
        rows, seen = self._counted(table, rows)
        self._insert(table, rows, overwrite=part is not None)
        return int(seen.get["rows"])

    def replace_parts(self, table: str, df: DataFrame) -> int:
        """Overwrite the parts of bronze feedback that ``df`` has rows of, which must be all their rows.

        The rows are written beside the table first, so a failure while they are
        computed leaves it as it was.
        """
        staged = f"{self.location}/{table}/staged-{uuid.uuid4().hex[:12]}"
        count = self._write(table, self._stored_form(table, df), staged)
        self._insert(table, self._read(table, staged), overwrite=True)
        return count

    def replace(self, table: str, df: DataFrame) -> int:
        """Write ``df`` as the table's next version and check it before readers see it; returns its row count.

        A refused version is left in its folder, which nothing points to, for a look at
        its rows.
        """
        path = f"{self.location}/{table}/v{uuid.uuid4().hex[:12]}"
        rows = self._stored_form(table, df)
        if "part" in df.columns or table == "feedback":
            count = self._write(table, rows, path)
        else:
            # All rows are in one part: written to its folder, they need no sorting by part.
            count = self._write(table, rows.drop("part"), f"{path}/part={REST}")
        self._audit(table, self._read(table, path), count)
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.qualified(table))
        self._adopted.pop(table, None)
        return count

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) for every layer table, one aggregate per table."""
        counts = [self.table(t).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(t).alias("table_name"), "row_count") for t in schemas.LAYER_TABLES]
        return reduce(DataFrame.unionByName, counts)
