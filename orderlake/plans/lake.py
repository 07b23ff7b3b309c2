"""The lake as stored tables: a database of managed Parquet tables under one folder.

* ``batched_orders`` is a path-addressed dataset (overwritten, then appended to with a
  schema check).
* ``sales_reps``, ``orders``, ``line_items`` and ``products`` are managed tables of one
  database. ``orders`` is partitioned by month. Both fact tables carry a hidden last
  partition column ``_load_id`` (``history`` for batch loads, ``<query>-<batch>`` for
  each streamed micro-batch), so a replayed micro-batch overwrites exactly its own
  partitions and never adds rows twice. Readers hide that column.

The folder comes from the session: runs go under ``spark.checkpoint.dir``, the shared
location the cluster names for lineage cuts; only when it is unset (local runs and
tests) is a private temporary folder taken and set.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import HISTORY_LOAD, LOAD_ID, TABLE_SCHEMAS

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DROPPED_AT_ONCE = 500  # partitions in one statement

# Partition columns of each stored table, outermost first.
PARTITIONS: dict[str, list[str]] = {
    "sales_reps": [],
    "orders": ["submitted_yyyy_mm", LOAD_ID],
    "line_items": [LOAD_ID],
    "products": [],
    "batched_orders": [LOAD_ID],
    "record_files": [LOAD_ID],
}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a private temporary one when unset."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="orderlake-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class SchemaMismatch(ValueError):
    """An append whose columns do not fit the stored schema."""


def align_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Match an appended batch to a stored schema by column name.

    Names compare ignoring case. A column of another type, or one the target lacks,
    rejects the whole batch; columns the batch lacks become typed nulls; the result
    has the target's column order.
    """
    incoming = {f.name.lower(): f for f in df.schema.fields}
    wanted = {f.name.lower(): f for f in target.fields}
    extra = sorted(set(incoming) - set(wanted))
    if extra:
        raise SchemaMismatch(f"columns not in the target schema: {extra}")
    changed = [n for n, f in incoming.items() if f.dataType != wanted[n].dataType]
    if changed:
        raise SchemaMismatch(f"columns with another type than the target: {sorted(changed)}")
    return df.select(*[
        F.col(f"`{incoming[n].name}`").alias(f.name) if n in incoming
        else F.lit(None).cast(f.dataType).alias(f.name)
        for n, f in wanted.items()
    ])


# Tables that can be stored bucketed by order id, so joining them needs no shuffle.
ORDER_BUCKETED = ("orders", "line_items")


class Lake:
    """One database of lake tables stored under ``root``.

    With ``buckets`` set, ``orders`` and ``line_items`` are stored bucketed by
    ``order_id`` into that many buckets: the line-to-order join of every analytic over the
    stored tables (the largest join of the lake) then reads matching buckets side by side
    instead of shuffling both tables. Size the count so a bucket of the line table is a
    few hundred MB.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "order_lake",
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets

    @classmethod
    def create(cls, spark: SparkSession, database: str | None = None,
               buckets: int | None = None) -> "Lake":
        """A lake in a new run folder, with its own database name unless one is given."""
        root = new_run_folder(spark, "order-lake")
        name = database or f"order_lake_{uuid.uuid4().hex[:8]}"
        lake = cls(spark, root, name, buckets)
        lake.ensure_database()
        return lake

    @classmethod
    def open(cls, spark: SparkSession, root: str, buckets: int | None = None) -> "Lake":
        """The lake stored under ``root``, new if there is none yet.

        Its database is named after the folder, so the location is all that a later run has to know. The
        session's catalog must outlast the run (a metastore) for another session to find the tables.
        """
        root = root.rstrip("/")
        lake = cls(spark, root, f"order_lake_{hashlib.sha256(root.encode()).hexdigest()[:12]}", buckets)
        lake.ensure_database()
        return lake

    @classmethod
    def attach(cls, spark: SparkSession, root: str) -> "Lake":
        """The tables that another session has left under ``root``, for reading.

        Nothing but the folder is needed: the tables are registered where they lie, in a new database of this session's catalog, so
        one that does not outlast a session will do. To change a lake, :meth:`open` it with the catalog that it was written with.
        """
        lake = cls(spark, root, f"attached_lake_{uuid.uuid4().hex[:8]}")
        spark.sql(f"CREATE DATABASE `{lake.database}`")
        for table, schema in TABLE_SCHEMAS.items():
            by = PARTITIONS[table]
            columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema] + [f"`{LOAD_ID}` string"] * (LOAD_ID in by)
            parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in by)})" if by else ""
            spark.sql(f"CREATE TABLE {lake.qualified(table)} ({', '.join(columns)}) USING parquet {parts} LOCATION '{lake.root}/warehouse/{table}'")
            if by:
                spark.sql(f"ALTER TABLE {lake.qualified(table)} RECOVER PARTITIONS")
        return lake

    # -- names and places -------------------------------------------------------------
    def ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/warehouse'"
        )

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def dataset_path(self, name: str) -> str:
        return f"{self.root}/datasets/{name}"

    def checkpoint_path(self, query: str, generation: int = 0) -> str:
        return f"{self.root}/checkpoints/{query}/gen-{generation:04d}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # -- raw batch dataset ------------------------------------------------------------
    def overwrite_dataset(self, df: DataFrame, name: str) -> int:
        """Replace a path dataset's rows and schema; returns the rows now stored."""
        path = self.dataset_path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).count()

    def append_dataset(self, df: DataFrame, name: str, stored_rows: int | None = None) -> int:
        """Append to a path dataset after a schema check; returns the rows appended.

        ``stored_rows`` is the dataset's row count before the append when the caller
        already knows it (as after a previous load), which saves counting it again.
        """
        path = self.dataset_path(name)
        stored = self.spark.read.parquet(path)
        aligned = align_to_schema(df, stored.schema)
        before = stored.count() if stored_rows is None else stored_rows
        aligned.write.mode("append").parquet(path)
        return self.spark.read.parquet(path).count() - before

    def read_dataset(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.dataset_path(name))

    # -- managed tables ---------------------------------------------------------------
    def replace_table(self, df: DataFrame, table: str, load_id: str | Column = HISTORY_LOAD) -> None:
        """Drop and rebuild a managed table from ``df`` (published columns, in order); a column names each row's load."""
        parts = PARTITIONS.get(table, [])
        out = df
        if LOAD_ID in parts:
            out = out.withColumn(LOAD_ID, F.lit(load_id))
        if parts and parts[0] != LOAD_ID:
            # Few writer tasks per month instead of every task writing every month; the
            # rebalance splits a large month over several tasks at run time.
            out = out.hint("rebalance", parts[0])
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        writer = out.write.mode("overwrite").format("parquet")
        if parts:
            writer = writer.partitionBy(*parts)
        if self.buckets and table in ORDER_BUCKETED:
            writer = writer.bucketBy(self.buckets, "order_id")
        writer.saveAsTable(self.qualified(table))

    def replace_history(self, df: DataFrame, table: str) -> None:
        """Rebuild a table's batch history, keeping rows other loads (streams) added.

        A new table is created; an existing fact table has its history partitions
        dropped and rewritten, so rerunning a full load leaves streamed rows in place.
        """
        if not self.exists(table) or LOAD_ID not in PARTITIONS.get(table, []):
            self.replace_table(df, table)
            return
        self.drop_loads(table, HISTORY_LOAD)
        self.insert_rows(df, table, HISTORY_LOAD)

    def insert_rows(self, df: DataFrame, table: str, load_id: str | Column) -> None:
        """Write rows as load ``load_id`` of a fact table (a column: each row's own), replacing that load's partitions.

        Only partitions present in ``df`` for this load are replaced, so writing the same
        load twice stores its rows once. The dynamic overwrite mode is set on the given
        DataFrame's own session (a streaming query's private session inside
        ``foreachBatch``).
        """
        session = df.sparkSession
        cols = [c for c in self.spark.table(self.qualified(table)).columns]
        rows = df.withColumn(LOAD_ID, F.lit(load_id)).select(*cols)
        previous = session.conf.get("spark.sql.sources.partitionOverwriteMode")
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            rows.write.insertInto(self.qualified(table), overwrite=True)
        finally:
            session.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    def partitions(self, table: str) -> list[dict[str, str | None]]:
        """The table's partitions as {column: value} (null partitions as None)."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect():
            spec = {}
            for part in row[0].split("/"):
                k, v = part.split("=", 1)
                v = unquote(v)
                spec[k] = None if v == NULL_PARTITION else v
            out.append(spec)
        return out

    def drop_partitions(self, table: str, match: Callable[[dict], bool]) -> int:
        """Drop every partition whose full spec satisfies ``match``; returns how many."""
        specs = [s for s in self.partitions(table) if match(s)]
        for at in range(0, len(specs), DROPPED_AT_ONCE):
            clauses = ", ".join(
                "PARTITION (" + ", ".join(
                    f"`{k}` = {_sql_literal(v)}" for k, v in spec.items()) + ")"
                for spec in specs[at:at + DROPPED_AT_ONCE])
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {clauses}")
        return len(specs)

    def drop_loads(self, table: str, prefix: str) -> int:
        """Drop every partition of a fact table whose load id starts with ``prefix``."""
        return self.drop_partitions(table, lambda s: (s.get(LOAD_ID) or "").startswith(prefix))

    def read(self, table: str, include_load_id: bool = False) -> DataFrame:
        """A stored table in its published column order; the load id hidden by default."""
        df = self.spark.table(self.qualified(table))
        cols = list(TABLE_SCHEMAS[table].names) if table in TABLE_SCHEMAS else [
            c for c in df.columns if c != LOAD_ID]
        if include_load_id and LOAD_ID in df.columns:
            cols.append(LOAD_ID)
        return df.select(*cols)

    def refresh(self, tables: Iterable[str]) -> None:
        for t in tables:
            self.spark.catalog.refreshTable(self.qualified(t))

    def cache_view(self, df: DataFrame, name: str) -> DataFrame:
        """Name ``df`` as a view and cache it, so several extractions share one scan.

        Worth it for inputs that fit the cluster's storage memory; a columnar source read
        by column-pruned plans is usually cheaper at large scale. Release with
        :meth:`release_view`.
        """
        df.createOrReplaceTempView(name)
        self.spark.catalog.cacheTable(name)
        return self.spark.table(name)

    def release_view(self, name: str) -> None:
        self.spark.catalog.uncacheTable(name)
        self.spark.catalog.dropTempView(name)


def _sql_literal(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_complete(lake: Lake, path: str) -> DataFrame | None:
    """A staged Parquet folder if its write completed (it has a success marker)."""
    try:
        lake.spark.read.text(f"{path}/_SUCCESS").schema
        return lake.spark.read.parquet(path)
    except AnalysisException:
        return None
