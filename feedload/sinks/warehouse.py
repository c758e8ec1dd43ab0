"""Catalog tables as the warehouse: create, widen, append, and replace the rows of single files.

Every target table carries three reserved columns: ``_source_file`` (the
landed path each row came from), ``_load_id`` (the load that brought it) and
``_write`` (the run that wrote it). The last two are partition columns, so
every run writes partitions of its own and never touches another's rows.
Rows that an earlier run left for the same files are removed afterwards.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.plans.evolve import TargetColumn, ddl_type, spark_type_of_ddl, target_layouts
from feedload.session import new_run_id, quote_ident

SOURCE_FILE = "_source_file"
LOAD_ID = "_load_id"
WRITE = "_write"
RESERVED = (SOURCE_FILE, LOAD_ID, WRITE)
#: Joins the name of a write and that of the run which moved its remaining rows.
MOVED = "~"

LEDGER_SCHEMA = (
    "entry_id bigint, path string, target_table string, load_id string, "
    "status string, error string, at timestamp"
)
AUDIT_SCHEMA = (
    "msg_type string, timestamp timestamp, count bigint, error string, "
    "column string, fileName string, tableName string"
)


def audit_clock() -> datetime:
    """Audit time: now in UTC, cut to the minute."""
    return datetime.now(timezone.utc).replace(second=0, microsecond=0)


def _declared(name: str, ddl: str) -> str:
    """One column of a CREATE or ALTER statement; strings keep their declared width."""
    kind = ddl if ddl.upper().startswith("VARCHAR(") else spark_type_of_ddl(ddl).simpleString()
    return f"{quote_ident(name)} {kind}"


class Warehouse:
    """Target tables, ledger and audit tables of one catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        self._dynamic_depth = 0
        self._lock = threading.Lock()

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "feedload") -> "Warehouse":
        """A new, empty database for one run, under the session's warehouse folder."""
        name = f"{prefix}_{new_run_id()}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}")
        return cls(spark, name)

    @classmethod
    def named(cls, spark: SparkSession, database: str) -> "Warehouse":
        """The warehouse in a catalog database, which is created with its ledger and audit table where absent."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")
        warehouse = cls(spark, database)
        warehouse.ensure_ledger()
        warehouse.ensure_audit()
        return warehouse

    def qualified(self, table: str) -> str:
        return f"{quote_ident(self.database)}.{quote_ident(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{quote_ident(self.database)}.{quote_ident(table)}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    # -- target tables -------------------------------------------------

    def layout(self, table: str) -> list[TargetColumn]:
        """Declared (non-reserved) columns of a target table with their DDL types."""
        if not self.exists(table):
            return []
        return [
            TargetColumn(f.name, ddl_type(f.dataType) or f.dataType.simpleString())
            for f in self.table(table).schema.fields
            if f.name not in RESERVED
        ]

    def create_table(self, table: str, columns: list[tuple[str, str]]) -> None:
        """Create a target table from (name, DDL type) pairs plus the reserved columns."""
        cols = [_declared(n, d) for n, d in columns] + [f"{quote_ident(n)} string" for n in RESERVED]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({', '.join(cols)}) "
            f"USING parquet PARTITIONED BY ({quote_ident(LOAD_ID)}, {quote_ident(WRITE)})"
        )

    def create_from_catalog(self, target_columns: DataFrame) -> dict[str, list[TargetColumn]]:
        """Create every table the warehouse catalog lists, with its declared columns."""
        layouts = target_layouts(target_columns)
        for table, cols in layouts.items():
            self.create_table(table, [(c.name, c.ddl) for c in cols])
        return layouts

    def add_columns(self, table: str, columns: list[tuple[str, str]]) -> None:
        """Add all new columns of a table in one statement; every identifier is quoted."""
        if not columns:
            return
        spec = ", ".join(_declared(n, d) for n, d in columns)
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({spec})")

    def change_types(self, table: str, types: dict[str, str]) -> str:
        """Give columns (by lower-case name) new DDL types, all together or none; returns the name of the earlier table.

        A copy is written first and takes the table's place only when it is
        whole. The earlier table stays, to be dropped by its owner.
        """
        run = new_run_id()
        copy, earlier = f"{table}__new_{run}", f"{table}__before_{run}"
        self.create_table(copy, [(c.name, types.get(c.name.lower(), c.ddl)) for c in self.layout(table)])
        try:
            self.write_load(copy, self.table(table))
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(earlier)}")
        except Exception:
            self.spark.sql(f"DROP TABLE {self.qualified(copy)}")
            raise
        try:
            self.spark.sql(f"ALTER TABLE {self.qualified(copy)} RENAME TO {self.qualified(table)}")
        except Exception:
            self.spark.sql(f"ALTER TABLE {self.qualified(earlier)} RENAME TO {self.qualified(table)}")
            raise
        return earlier

    def write_load(self, table: str, batch: DataFrame) -> None:
        """Write a batch carrying the reserved columns into a target table.

        Columns are matched by name ignoring case and cast to the table's
        types; table columns the batch lacks are null. Only partitions of the
        batch's own load ids and writes are replaced.
        """
        target = self.table(table).schema
        by_lower = {c.lower(): c for c in batch.columns}
        out = []
        for f in target.fields:
            src = by_lower.get(f.name.lower())
            c = F.col(quote_ident(src)) if src is not None else F.lit(None)
            out.append(c.cast(f.dataType).alias(f.name))
        with self.dynamic_overwrite():
            batch.select(*out).write.mode("overwrite").insertInto(self.qualified(table))

    def writes(self, table: str) -> DataFrame:
        """(load_id, write) of every partition of a target table, from the catalog alone."""
        spec = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}")
        value = lambda i: F.url_decode(F.replace(F.split_part(F.split_part("partition", F.lit("/"), F.lit(i)), F.lit("="), F.lit(2)), F.lit("+"), F.lit("%2B")))
        return spec.select(value(1).alias("load_id"), value(2).alias("write"))

    def remove_earlier_rows(self, table: str, files: DataFrame, write: str) -> None:
        """Remove what loads brought for ``files`` (path, load_id) before the run ``write``.

        ``files`` names the loads that ever began with each path. Partitions
        that hold nothing else are dropped. Of others the remaining rows are
        first written anew; should the run end in between, the copy is void and
        dropped the next time.
        """
        if not self.exists(table):
            return
        known = self.writes(table)
        found = known.where(F.col("write") != write).join(files.select("load_id").distinct(), "load_id", "left_semi").collect()
        if not found:
            return
        have = {tuple(row) for row in known.join(files.select("load_id").distinct(), "load_id", "left_semi").collect()}
        for load_id, name in sorted(have):
            if MOVED in name and (load_id, name.rsplit(MOVED, 1)[0]) in have:
                self._drop_partition(table, load_id, name)
                have.discard((load_id, name))
        paths = files.select(F.col("path").alias(SOURCE_FILE)).distinct()
        for load_id, name in sorted(have):
            if name == write:
                continue
            rows = self.table(table).where((F.col(LOAD_ID) == load_id) & (F.col(WRITE) == name))
            others = rows.join(paths, SOURCE_FILE, "left_anti")
            if rows.join(paths, SOURCE_FILE, "left_semi").isEmpty():
                continue
            if not others.isEmpty():
                self.write_load(table, others.withColumn(WRITE, F.lit(f"{name}{MOVED}{write}")))
            self._drop_partition(table, load_id, name)

    def _drop_partition(self, table: str, load_id: str, write: str) -> None:
        load_id, write = (v.replace("\\", "\\\\").replace("'", "\\'") for v in (load_id, write))
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS PARTITION "
                       f"({quote_ident(LOAD_ID)} = '{load_id}', {quote_ident(WRITE)} = '{write}')")

    @contextmanager
    def dynamic_overwrite(self):
        """Overwrite only the partitions a write produces, for the duration of the block.

        Re-entrant and shared by concurrent writers: the session setting is
        applied by the outermost block and restored when it ends.
        """
        key = "spark.sql.sources.partitionOverwriteMode"
        with self._lock:
            if self._dynamic_depth == 0:
                self._previous_mode = self.spark.conf.get(key, None)
                self.spark.conf.set(key, "dynamic")
            self._dynamic_depth += 1
        try:
            yield
        finally:
            with self._lock:
                self._dynamic_depth -= 1
                if self._dynamic_depth == 0:
                    if self._previous_mode is None:
                        self.spark.conf.unset(key)
                    else:
                        self.spark.conf.set(key, self._previous_mode)

    # -- ledger and audit ------------------------------------------------

    def ensure_ledger(self, seed: DataFrame | None = None) -> None:
        """Create the ledger table, copying an earlier ledger into it once."""
        if self.exists("load_ledger"):
            return
        self.spark.sql(f"CREATE TABLE {self.qualified('load_ledger')} ({LEDGER_SCHEMA}) USING parquet")
        if seed is not None:
            self.append_ledger(seed)

    def append_ledger(self, rows: DataFrame) -> None:
        cols = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
        target = self.table("load_ledger").schema
        rows.select(*[F.col(c).cast(target[c].dataType) for c in cols]).write.insertInto(
            self.qualified("load_ledger")
        )

    def ensure_audit(self) -> None:
        if not self.exists("audit"):
            self.spark.sql(f"CREATE TABLE {self.qualified('audit')} ({AUDIT_SCHEMA}) USING parquet")

    def append_audit(self, rows: DataFrame) -> None:
        self.ensure_audit()
        target = self.table("audit").schema
        out = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
        rows.select(*out).write.insertInto(self.qualified("audit"))

    def append_rows(self, table: str, rows: DataFrame) -> None:
        """Append to a plain table, creating it from the rows' schema when absent."""
        if self.exists(table):
            rows.write.insertInto(self.qualified(table))
        else:
            rows.write.format("parquet").saveAsTable(self.qualified(table))
