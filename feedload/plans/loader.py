"""The load engine: route files, read them, normalize, judge, widen the target and append.

Work items are (path, target table) pairs with the listing's ``file_id``
and the route's format and transformers. All routes of one call are loaded
together in a fixed number of Spark passes, whatever the number of files:

1. One pass over the lines computes every JSON file's own inferred schema
   (``schema_of_variant_agg`` per file) and record counts.
2. Each distinct (route, file schema) pair is judged once on the driver
   (schemas are metadata): can it be read (no keys differing only in
   case), does the route's chain accept it, are the resulting names allowed
   and unique ignoring case, do the types fit the target's columns, and do
   new columns have a warehouse type.
3. One pass parses each route's passing files with the merge of their
   schemas, normalizes them and checks the data with one aggregate per
   file: string widths in UTF-8 bytes, and non-null counts of columns whose
   type does not fit (a column null in every row is accepted).
4. Each table gets the new columns of its loadable files in one
   ``ALTER TABLE`` (or is created), then the routes' rows are written
   concurrently, each run into partitions of its own. What earlier attempts
   left for the same files is removed after that.
5. ``started`` ledger rows are written before any table changes, and
   ``loaded`` / ``failed`` ledger rows plus audit rows after. A started row
   also claims its file: another load leaves the file alone until the claim
   ends or is older than ``lease``, when its load is taken to be dead.

A file is judged alone, exactly as if it were loaded by itself, so one bad
file never blocks the others and no bisection over file sets is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import timedelta
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.operators.presets import PRESETS, chain_schema, transformer_chain
from feedload.operators.projection import FlattenCollisionError, MissingColumnError
from feedload.operators.reshape import Transformer, apply_chain
from feedload.plans import evolve
from feedload.plans.ledger import FAILED, LOADED, STARTED
from feedload.session import freed_shuffles, new_run_id, quote_ident, release, stage
from feedload.sinks.warehouse import LOAD_ID, SOURCE_FILE, WRITE, Warehouse, audit_clock
from feedload.sources import csv_lines, json_lines
from feedload.sources.feeds import together
from feedload.sources.records import REASON, SOURCE_LINE
from feedload.sources.routing import latest_listing, route_files, unrouted_files

SKIPPED, UNROUTED, MISSING = "skipped", "unrouted", "missing"
OUTCOME_SCHEMA = (
    "path string, target_table string, status string, rows_loaded bigint, load_id string, error string"
)
# Concurrent table writes of one load call.
MAX_PARALLEL_WRITES = 8
FILE_KEY = "__feedload_file_id"
PATH_KEY = "__feedload_path"
#: Lines in one file of a load's working tables at most, so that small loads are spread over many tasks as well.
LINES_PER_PART = 20_000
#: Files whose lines a load brings together at a time when it reads them from storage; the shuffle of one lot goes before the next begins.
FILES_PER_LOT = 50_000
CSV_KEY = "csv"
Reader = Callable[[DataFrame], DataFrame]
#: Columns of a file that don't fit the target, with the type that the file's values have.
MISFITS = "array<struct<column:string,type:string>>"
CHECKED = f"route_key string, file_id bigint, rows bigint, data_error string, misfits {MISFITS}"
#: How long a load that began and has not ended is taken to be at work.
LEASE = timedelta(hours=12)


@dataclass
class SchemaVerdict:
    """Judgment of one distinct file schema for one route."""

    key: str
    normalized: T.StructType | None = None
    error: str | None = None
    conflicts: list[str] = field(default_factory=list)


@dataclass
class RoutePlan:
    """What one route loads: its items, chain and the normalized batches of its schema groups."""

    route_key: str
    table: str
    file_format: str
    chain: list
    items: DataFrame
    layout: list
    transformers: list = field(default_factory=list)
    verdicts: dict[str, SchemaVerdict] = field(default_factory=dict)
    parts: list[tuple[DataFrame, list[str]]] = field(default_factory=list)


def work_items(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Routed (path, target_table) pairs, each path by its latest listing."""
    latest = latest_listing(files.select("file_id", "path", "arrived_at"))
    routed = route_files(
        latest, routes, ["route_id", "dir", "target_table", "file_format", "transformers"]
    ).drop("dir")
    # Where several routes bring a path to one table, the first of them does.
    first = F.min_by(F.struct(*routed.columns), "route_id").alias("item")
    return routed.groupBy("path", "target_table").agg(first).select("item.*")


def unrouted_paths(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct listed paths no route picks up, as ``unrouted`` outcomes."""
    lost = unrouted_files(files.select("path"), routes).select("path").distinct()
    return lost.select(
        "path", F.lit(None).cast("string").alias("target_table"), F.lit(UNROUTED).alias("status"),
        F.lit(None).cast("long").alias("rows_loaded"), F.lit(None).cast("string").alias("load_id"),
        F.lit(None).cast("string").alias("error"),
    )


_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _widens(own: T.DataType, merged: T.DataType) -> bool:
    """Whether a file's own column values survive parsing with the merged type exactly.

    Same type, or integers read as a long or an integral decimal. An integer
    column is never read through a double, which would round beyond 2^53.
    """
    if own == merged:
        return True
    if isinstance(own, _INTEGRAL):
        return isinstance(merged, T.LongType) or (isinstance(merged, T.DecimalType) and merged.scale == 0)
    return False


def _column_union(a: T.DataType, b: T.DataType) -> T.DataType:
    """A column type holding the values of both: the wider number, else text."""
    if a == b:
        return a
    numbers = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType)
    if isinstance(a, numbers) and isinstance(b, numbers):
        if isinstance(a, (T.DoubleType, T.FloatType, T.DecimalType)) or isinstance(b, (T.DoubleType, T.FloatType, T.DecimalType)):
            return T.DoubleType()
        return T.LongType()
    return T.StringType()


def _route_key() -> Column:
    return F.concat_ws("|", "target_table", "file_format", F.to_json("transformers"))


@lru_cache(maxsize=4096)
def _schema_parts(key: str) -> tuple[T.DataType | None, bool]:
    variant_schema, corrupt = key.rsplit("|", 1)
    return json_lines.parse_variant_schema(variant_schema or None), corrupt == "true"


class Loader:
    """Loads work items into a warehouse, writing ledger and audit rows."""

    def __init__(
        self, spark: SparkSession, warehouse: Warehouse, lines: DataFrame | Callable[[DataFrame], DataFrame],
        clock=audit_clock, lease: timedelta = LEASE, transformers: dict[str, Transformer] | None = None,
        readers: dict[str, Reader] | None = None,
    ):
        """``lines`` holds (line_id, file_id, body), or gives these for a table of file ids.

        ``transformers`` are the caller's own, by the names that routes use,
        beside the presets. They take and return a DataFrame and must keep
        columns that they don't know.

        ``readers`` read file formats by a declared layout, by the names of the
        formats, and may replace the CSV reader. They take lines and return
        typed records with their file, line and the reason why a record can't
        be loaded. Such lines, and those with an over-wide string, go to the
        table ``rejected_lines``; the file's other lines load.
        """
        self.spark = spark
        self.wh = warehouse
        self.lines = lines
        self.clock = clock
        self.lease = lease
        self.transformers = transformers or {}
        self.readers = readers or {}
        self.formats = ["json", "csv", *self.readers]
        self.run_id = new_run_id()
        self._staged: list[DataFrame] = []
        self._kept: list[str] = []

    def _keep(self, df: DataFrame, *by: str) -> DataFrame:
        """Write a large intermediate as a compressed table, which the load drops when it ends."""
        return self._keep_lots([df], *by)

    def _keep_lots(self, lots: Iterable[DataFrame], *by: str) -> DataFrame:
        """Write lots of one intermediate into a table, each when the one before it is written."""
        name = f"load_{new_run_id()}"
        self._kept.append(name)
        for df in lots:
            writer = df.write.mode("append").format("parquet").option("compression", "zstd").option("maxRecordsPerFile", LINES_PER_PART)
            with freed_shuffles(self.spark):
                (writer.partitionBy(*by) if by else writer).saveAsTable(self.wh.qualified(name))
        return self.wh.table(name)

    def _clear(self) -> None:
        """Give up what this call staged and kept."""
        release(*self._staged)
        for name in self._kept:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.wh.qualified(name)}")
        self._staged, self._kept = [], []

    def _stage(self, df: DataFrame) -> DataFrame:
        staged = stage(df)
        self._staged.append(staged)
        return staged

    # -- public -----------------------------------------------------------

    def load(self, items: DataFrame, skip_loaded: bool = True) -> DataFrame:
        """Load work items; returns one outcome row per (path, target_table[, load_id]).

        ``items`` needs path, file_id, target_table, file_format and
        transformers; an optional ``load_id`` column keeps given load ids
        (used to finish interrupted loads), else one id per route and run.
        With ``skip_loaded`` files already loaded are left alone; those loaded
        under the given load id are reported as loaded. Without it they are
        loaded again, and a file that loads replaces its earlier rows. An
        unknown transformer is refused before anything is written.
        """
        try:
            return self._load(items, skip_loaded)
        finally:
            self._clear()

    def _load(self, items: DataFrame, skip_loaded: bool) -> DataFrame:
        route_key = _route_key()
        if "load_id" not in items.columns:
            own = F.lower(F.hex(F.xxhash64(route_key)))
            items = items.withColumn("load_id", F.concat_ws("-", F.lit(self.run_id), F.col("target_table"), own))
        items = self._stage(items.withColumn("route_key", route_key))
        for row in items.select(F.explode("transformers").alias("name")).distinct().collect():
            if row["name"] not in PRESETS and row["name"] not in self.transformers:
                raise ValueError(f"unknown transformer {row['name']!r}")
        outcomes = []
        if skip_loaded:
            done = self.wh.table("load_ledger").where(F.col("status") == LOADED).groupBy("path", "target_table").agg(
                F.collect_set("load_id").alias("loads"))
            outcomes.append(self._already_loaded(items.join(done, ["path", "target_table"])))
            items = self._stage(items.join(done, ["path", "target_table"], "left_anti"))
        held = self._stage(self._claimed_by_others(items))
        outcomes.append(self._outcome(items.join(held, ["path", "target_table"], "left_semi"), SKIPPED, "another load is at it"))
        items = self._stage(items.join(held, ["path", "target_table"], "left_anti"))
        self._earlier = self._stage(self.wh.table("load_ledger").join(items.select("path", "target_table"), ["path", "target_table"], "left_semi"))
        self._ledger(items.select("path", "target_table", "load_id", F.lit(STARTED).alias("status"),
                                  F.lit(None).cast("string").alias("error")))
        held = self._stage(self._claimed_by_others(items))
        if not held.isEmpty():
            both = "another load began at the same time"
            lost = self._stage(items.join(held, ["path", "target_table"], "left_semi"))
            self._ledger(lost.select("path", "target_table", "load_id", F.lit(FAILED).alias("status"), F.lit(both).alias("error")))
            outcomes.append(self._outcome(lost, FAILED, both))
            items = self._stage(items.join(held, ["path", "target_table"], "left_anti"))

        self._work_lines, self._keep_rejected = self._lines_of_load(items), True
        plans, unreadable = self._plans(items)
        verdict_parts = list(unreadable)
        added_parts = []
        if plans:
            judged = self._judge_routes(items, plans)
            added_parts, broken = self._evolve_and_write(plans, judged)
            for route_key, error in broken.items():
                hit = F.col("ok") & (F.col("route_key") == route_key)
                judged = judged.withColumns({"error": F.when(hit, F.lit(error)).otherwise(F.col("error")), "ok": F.col("ok") & ~hit})
            verdict_parts.append(judged)
            self._replace_earlier(plans, judged)
        if verdict_parts:
            outcomes.append(self._finish(verdict_parts, added_parts))
        out = outcomes[0] if outcomes else self.spark.createDataFrame([], OUTCOME_SCHEMA)
        for o in outcomes[1:]:
            out = out.unionByName(o)
        return stage(out)

    def judge(self, items: DataFrame) -> DataFrame:
        """What loading each item alone would meet, without writing anything or asking the ledger.

        One row per item with its error (null if it would load) and misfits
        (column, type): columns whose values don't fit the target's type.
        ``broken`` items break another rule as well.
        """
        try:
            return stage(self._judged(items))
        finally:
            self._clear()

    def _judged(self, items: DataFrame) -> DataFrame:
        items = self._stage(items.withColumns({"route_key": _route_key(), "load_id": F.lit("")}))
        self._work_lines, self._keep_rejected = self._lines_of_load(items), False
        plans, unreadable = self._plans(items)
        judged = self._judge_routes(items, plans).select("path", "target_table", "error", "broken", "misfits") if plans else None
        for part in unreadable:
            part = part.select("path", "target_table", "error", F.lit(True).alias("broken"), F.array().cast(MISFITS).alias("misfits"))
            judged = part if judged is None else judged.unionByName(part)
        if judged is None:
            judged = self.spark.createDataFrame([], f"path string, target_table string, error string, broken boolean, misfits {MISFITS}")
        return judged

    def _plans(self, items: DataFrame) -> tuple[list[RoutePlan], list[DataFrame]]:
        """A plan for each route that can be read, and failed outcomes of the others' items."""
        plans, unreadable = [], []
        for r in items.select("route_key", "target_table", "file_format", "transformers").distinct().collect():
            mine = items.where(F.col("route_key") == r.route_key)
            if r.file_format in self.formats:
                names = list(r.transformers or [])
                plans.append(RoutePlan(r.route_key, r.target_table, r.file_format, transformer_chain(names, self.transformers), mine,
                                       self.wh.layout(r.target_table), names))
            else:
                unreadable.append(self._unreadable(mine, f"no reader for file format {r.file_format!r}"))
        return plans, unreadable

    def _lines_of_load(self, items: DataFrame) -> DataFrame:
        """Lines of the files this load reads, by route and with their path, written once for all the passes below.

        A file's lines are brought together, so that each pass has few partial
        results per file; very large files are dealt out in parts. Files read
        from storage are taken in lots, so that only one lot is on disk twice.
        """
        readable = items.where(F.col("file_format").isin(self.formats)).select("route_key", "file_id", F.col("path").alias(PATH_KEY)).distinct()
        wanted = readable.select("file_id").distinct()
        if not callable(self.lines):
            return self._keep(self._with_route(self.lines.join(F.broadcast(wanted), "file_id", "left_semi"), readable), "route_key")
        n = 1 + wanted.count() // FILES_PER_LOT
        lots = (readable.where(F.pmod(F.xxhash64("file_id"), F.lit(n)) == lot) for lot in range(n))
        return self._keep_lots((self._with_route(self.lines(lot.select("file_id").distinct()), lot) for lot in lots), "route_key")

    def _with_route(self, lines: DataFrame, readable: DataFrame) -> DataFrame:
        known = [name for name in ("line_id", "file_id", "line_no", "body") if name in lines.columns]
        return together(lines.select(*known), readable)

    def _lines_of_route(self, plan: RoutePlan, files: DataFrame) -> DataFrame:
        """A route's lines of some files. Only their ids are sent to all tasks; the lines stay where they are."""
        lines = self._work_lines.where(F.col("route_key") == plan.route_key).drop("route_key")
        return lines.join(F.broadcast(files.select("file_id").distinct()), "file_id", "left_semi")

    # -- judging ------------------------------------------------------------

    def _judge_routes(self, items: DataFrame, plans: list[RoutePlan]) -> DataFrame:
        """One row per item: rows, error and ok, for every route that can be read."""
        json_plans = [p for p in plans if p.file_format == "json"]
        files = items.where(F.col("route_key").isin([p.route_key for p in plans])).select(
            "route_key", "path", "file_id", "target_table", "load_id")
        if json_plans:
            of_json = self._work_lines.where(F.col("route_key").isin([p.route_key for p in json_plans]))
            per_file = json_lines.infer_schemas(json_lines.variant_records(of_json, ["route_key", "file_id"]), ["route_key", "file_id"])
            corrupt = F.coalesce(F.col("corrupt_records"), F.lit(0)) > 0
            files = files.join(per_file, ["route_key", "file_id"], "left").select(
                "route_key", "path", "file_id", "target_table", "load_id",
                F.coalesce("records", F.lit(0)).alias("records"),
                F.concat_ws("|", F.coalesce("variant_schema", F.lit("")), corrupt.cast("string")).alias("schema_key"),
            )
        else:
            files = files.withColumn("records", F.lit(0)).withColumn("schema_key", F.lit(""))
        files = files.withColumn(
            "schema_key",
            F.when(F.col("route_key").isin([p.route_key for p in plans if p.file_format != "json"]), F.lit(CSV_KEY))
            .otherwise(F.col("schema_key")),
        )
        files = self._keep(files)

        pairs = files.where((F.col("records") > 0) | (F.col("schema_key") == CSV_KEY)).select(
            "route_key", "schema_key").distinct().collect()
        by_route: dict[str, list[str]] = {}
        for row in pairs:
            by_route.setdefault(row.route_key, []).append(row.schema_key)
        errors, checks = [], []
        for plan in plans:
            if plan.file_format == "json":
                for key in by_route.get(plan.route_key, []):
                    plan.verdicts[key] = self._judge(key, plan.transformers, plan.layout)
        for plan in plans:
            keys = by_route.get(plan.route_key, [])
            if plan.file_format == "json":
                ok_keys = [k for k, v in plan.verdicts.items() if v.error is None]
                for group in self._compatible_groups(ok_keys, plan):
                    checks.append(self._json_group(plan, group, files))
            elif keys:
                checks.append(self._csv_batch(plan, files))
            errors += [(plan.route_key, k, v.error) for k, v in plan.verdicts.items()]

        schema_errors = self.spark.createDataFrame(errors, "route_key string, schema_key string, schema_error string")
        judged = files.join(schema_errors, ["route_key", "schema_key"], "left")
        data = checks[0] if checks else self.spark.createDataFrame([], CHECKED)
        for c in checks[1:]:
            data = data.unionByName(c)
        judged = judged.join(data, ["route_key", "file_id"], "left").select(
            "route_key", "path", "file_id", "target_table", "load_id", "schema_key",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce("schema_error", "data_error", F.concat(
                F.lit("column '"), F.get("misfits", 0)["column"], F.lit("' does not fit the target type"))).alias("error"),
            F.coalesce("schema_error", "data_error").isNotNull().alias("broken"),
            F.coalesce("misfits", F.array().cast(MISFITS)).alias("misfits"),
        ).withColumn("ok", F.col("error").isNull())
        return self._keep(judged)

    def _judge(self, key: str, transformers: list[str], layout) -> SchemaVerdict:
        """Judge one file schema for a route, on the schema alone (no Spark job or analysis)."""
        v = SchemaVerdict(key)
        raw, has_corrupt = _schema_parts(key)
        reader = json_lines.reader_schema(raw, has_corrupt)
        clash = json_lines.case_conflicts(reader)
        if clash:
            v.error = f"keys differ only in case: {clash[0]}"
            return v
        try:
            v.normalized = self._chain_schema(transformers, reader)
        except (MissingColumnError, FlattenCollisionError, AnalysisException) as e:
            v.error = f"transformation failed: {e}"
            return v
        self._judge_columns(v, layout)
        return v

    def _chain_schema(self, names: list[str], schema: T.StructType) -> T.StructType:
        """Schema after a chain; only the caller's own transformers need Spark's analysis for it."""
        for name in names:
            own = self.transformers.get(name)
            schema = chain_schema([name], schema) if own is None else own(self.spark.createDataFrame([], schema)).schema
        return schema

    def _judge_columns(self, v: SchemaVerdict, layout) -> None:
        seen: dict[str, str] = {}
        for f in v.normalized.fields:
            low = f.name.lower()
            if low in seen:
                v.error = f"columns {seen[low]!r} and {f.name!r} collide ignoring case"
                return
            seen[low] = f.name
            if not evolve.sink_name_ok(f.name):
                v.error = f"column name not allowed by the sink: {f.name!r}"
                return
        for bf, tc in evolve.matched_columns(v.normalized, layout):
            if not evolve.fits(bf.dataType, tc.ddl):
                v.conflicts.append(bf.name)
        fresh = evolve.new_columns(v.normalized, layout) if layout else list(v.normalized.fields)
        for f in fresh:
            if evolve.ddl_type(f.dataType) is None:
                v.error = f"column {f.name!r} of type {f.dataType.simpleString()} has no warehouse type"
                return

    def _compatible_groups(self, keys: list[str], plan: RoutePlan) -> list[list[str]]:
        """Split a route's passing file schemas into groups that can be parsed together.

        Schemas join a group only if the merged schema is readable (no
        case-only key clash) and keeps every member's own normalized columns
        with the same type, or a wider numeric one. A file whose key holds
        an object where another file's holds a scalar therefore gets its own
        group, and is parsed and written exactly as it would be alone.
        """
        groups: list[list] = []
        for k in sorted(keys):
            raw, corrupt = _schema_parts(k)
            for g in groups:
                candidate = json_lines.merge_variant_types(g[1], raw)
                if self._merge_keeps_members(g[0] + [k], candidate, g[2] or corrupt, plan):
                    g[0].append(k)
                    g[1] = candidate
                    g[2] = g[2] or corrupt
                    break
            else:
                groups.append([[k], raw, corrupt])
        return [g[0] for g in groups]

    def _merge_keeps_members(self, members: list[str], merged_raw, corrupt: bool, plan: RoutePlan) -> bool:
        reader = json_lines.reader_schema(merged_raw, corrupt)
        if json_lines.case_conflicts(reader):
            return False
        try:
            merged = {f.name: f.dataType for f in self._chain_schema(plan.transformers, reader).fields}
        except (MissingColumnError, FlattenCollisionError, AnalysisException):
            return False
        for k in members:
            for f in plan.verdicts[k].normalized.fields:
                have = merged.get(f.name)
                if have is None or not _widens(f.dataType, have):
                    return False
        return True

    def _normalize(self, parsed: DataFrame, chain) -> DataFrame:
        """Apply the chain while carrying the file's id and path through as plain top-level columns."""
        out = apply_chain(parsed.withColumnRenamed("file_id", FILE_KEY), chain)
        if FILE_KEY not in out.columns or PATH_KEY not in out.columns:
            raise ValueError("the transformer chain dropped the file key")
        return out.withColumnRenamed(FILE_KEY, "file_id")

    def _json_group(self, plan: RoutePlan, group: list[str], files: DataFrame) -> DataFrame:
        """Parse, normalize and check one group of a route's passing file schemas."""
        raw, corrupt = None, False
        for k in group:
            r, c = _schema_parts(k)
            raw = json_lines.merge_variant_types(raw, r)
            corrupt = corrupt or c
        merged = json_lines.reader_schema(raw, corrupt)
        gfiles = files.where((F.col("route_key") == plan.route_key) & F.col("schema_key").isin(group)).select(
            "file_id", "schema_key")
        parsed = json_lines.parse_records(self._lines_of_route(plan, gfiles), merged, ["file_id", PATH_KEY]).drop("pos", "_corrupt")
        normalized = self._normalize(parsed, plan.chain)
        plan.parts.append((normalized, group))
        return self._data_checks(plan, normalized, group, gfiles)

    def _csv_batch(self, plan: RoutePlan, files: DataFrame) -> DataFrame:
        """Parse, normalize and check the files of a CSV or declared route as one batch."""
        ids = files.where(F.col("route_key") == plan.route_key).select("file_id", "schema_key")
        lines = self._lines_of_route(plan, ids)
        if plan.file_format in self.readers:
            parsed = self._declared_records(plan, lines)
        else:
            parsed = csv_lines.parse_csv_lines(lines, csv_lines.csv_width(lines), ["file_id", PATH_KEY])
        normalized = self._normalize(parsed, plan.chain)
        v = SchemaVerdict(CSV_KEY, normalized=T.StructType([f for f in normalized.schema.fields if f.name not in ("file_id", PATH_KEY)]))
        self._judge_columns(v, plan.layout)
        plan.verdicts[CSV_KEY] = v
        if v.error is not None:
            return self.spark.createDataFrame([], CHECKED)
        plan.parts.append((normalized, [CSV_KEY]))
        return self._data_checks(plan, normalized, [CSV_KEY], ids)

    def _declared_records(self, plan: RoutePlan, lines: DataFrame) -> DataFrame:
        """Records of a route with a reader of its own, read once; lines that can't be loaded are set aside."""
        records = self.readers[plan.file_format](lines.drop(PATH_KEY))
        limit = evolve.STRING_WIDTH_BYTES
        wide = [F.when(F.octet_length(F.col(quote_ident(f.name))) > limit, F.lit(f"{f.name} is over {limit} bytes"))
                for f in records.schema.fields if isinstance(f.dataType, T.StringType) and f.name != REASON]
        records = self._stage(records.withColumn(REASON, F.coalesce(F.col(REASON), *wide)))
        if self._keep_rejected:
            bad = records.where(F.col(REASON).isNotNull()).select("file_id", F.col(SOURCE_LINE).alias("line_id"), F.col(REASON).alias("reason"))
            rejected = bad.join(lines.select("file_id", "line_id", "body"), ["file_id", "line_id"]).join(plan.items, "file_id")
            self.wh.append_rows("rejected_lines", rejected.select("path", "target_table", "load_id", "line_id", "body", "reason"))
        paths = plan.items.select("file_id", F.col("path").alias(PATH_KEY)).distinct()
        return records.where(F.col(REASON).isNull()).drop(REASON).join(paths, "file_id")

    def _data_checks(self, plan: RoutePlan, normalized: DataFrame, group, gfiles: DataFrame) -> DataFrame:
        """Per file: rows, and the first broken data rule (over-wide string, non-null misfit).

        A column that does not fit the target only fails the files whose own
        schema has the conflict, so the test is keyed by each file's schema.
        """
        strings = [f.name for f in normalized.schema.fields
                   if isinstance(f.dataType, T.StringType) and f.name not in ("file_id", PATH_KEY)]
        conflict_cols = sorted({c for k in group for c in plan.verdicts[k].conflicts if c in normalized.columns})
        aggs = [F.count(F.lit(1)).alias("rows")]
        widths = [F.octet_length(F.col(quote_ident(s))) for s in strings]
        widest = F.greatest(*widths) if len(widths) > 1 else widths[0] if widths else F.lit(0)
        aggs.append(F.max(widest).alias("max_bytes"))
        aggs += [F.count(F.col(quote_ident(c))).alias(f"nn{i}") for i, c in enumerate(conflict_cols)]
        per = normalized.groupBy("file_id").agg(*aggs).join(gfiles, "file_id")
        limit = evolve.STRING_WIDTH_BYTES
        reasons = [F.when(F.col("max_bytes") > limit, F.concat(
            F.lit(f"string value over {limit} bytes: "), F.col("max_bytes").cast("string"), F.lit(" bytes")))]
        misfits = []
        for i, c in enumerate(conflict_cols):
            types = {}
            for k in group:
                if c in plan.verdicts[k].conflicts:
                    types.setdefault(plan.verdicts[k].normalized[c].dataType.simpleString(), []).append(k)
            for name, owners in types.items():
                misfits.append(F.when(F.col("schema_key").isin(owners) & (F.col(f"nn{i}") > 0), F.struct(
                    F.lit(c).alias("column"), F.lit(name).alias("type"))))
        return per.select(
            F.lit(plan.route_key).alias("route_key"), "file_id", F.col("rows").cast("long").alias("rows"),
            F.coalesce(*reasons, F.lit(None).cast("string")).alias("data_error"),
            F.array_compact(F.array(*misfits)).cast(MISFITS).alias("misfits"),
        )

    # -- widening and writing -------------------------------------------------

    def _evolve_and_write(self, plans: list[RoutePlan], judged: DataFrame) -> tuple[list[DataFrame], dict[str, str]]:
        """Change each table once, then write all routes' loadable rows concurrently.

        Returns audit rows of added columns, and the error of each route whose
        table could not be changed or written; the other routes go on.
        """
        # One row per (route, file schema): bounded by schema variety, not by the number of files.
        ok = judged.where("ok").groupBy("route_key", "schema_key").agg(F.max("rows").alias("rows")).collect()
        ok_keys: dict[str, set[str]] = {}
        has_rows: set[str] = set()
        for r in ok:
            ok_keys.setdefault(r.route_key, set()).add(r.schema_key)
            if r.rows and r.rows > 0:
                has_rows.add(r.route_key)
        added, writes, broken = [], [], {}
        for plan in plans:
            keys = ok_keys.get(plan.route_key, set()) & set(plan.verdicts)
            if not keys:
                continue
            try:
                audit = self._evolve(plan, keys, judged)
            except PySparkException as error:
                broken[plan.route_key] = f"cannot change the table: {error}"
                continue
            if audit is not None:
                added.append(audit)
            if plan.route_key in has_rows:
                writes.append(plan)
        with self.wh.dynamic_overwrite(), ThreadPoolExecutor(max_workers=MAX_PARALLEL_WRITES) as pool:
            for plan, done in [(p, pool.submit(self._write, p, judged)) for p in writes]:
                error = done.exception()
                if isinstance(error, (PySparkException, Py4JJavaError)):
                    broken[plan.route_key] = f"cannot write the table: {error}"
                elif error is not None:
                    raise error
        return added, broken

    def _evolve(self, plan: RoutePlan, keys: set[str], judged: DataFrame) -> DataFrame | None:
        """Add the new columns of a route's loadable files in one change; return (column, file) audit rows."""
        types: dict[str, tuple[str, T.DataType]] = {}
        for normalized, group in plan.parts:
            members = [k for k in group if k in keys]
            for f in normalized.schema.fields:
                if f.name not in ("file_id", PATH_KEY) and any(f.name in plan.verdicts[k].normalized.fieldNames() for k in members):
                    low = f.name.lower()
                    name, seen = types.get(low, (f.name, None))
                    types[low] = (name, f.dataType if seen is None else _column_union(seen, f.dataType))
        if not self.wh.exists(plan.table):
            self.wh.create_table(plan.table, [(n, evolve.ddl_type(t)) for n, t in types.values()])
            plan.layout = self.wh.layout(plan.table)
            return None
        current = {c.name.lower() for c in self.wh.layout(plan.table)}
        new = [(n, evolve.ddl_type(t)) for low, (n, t) in types.items() if low not in current]
        if not new:
            return None
        self.wh.add_columns(plan.table, new)
        pairs = [(k, n.lower()) for k in keys for n, _ in new
                 if n.lower() in {f.name.lower() for f in plan.verdicts[k].normalized.fields}]
        pair_df = self.spark.createDataFrame(pairs, "schema_key string, column string")
        return (
            judged.where(F.col("ok") & (F.col("route_key") == plan.route_key)).join(pair_df, "schema_key")
            .groupBy("column").agg(F.min("path").alias("fileName"))
            .withColumn("tableName", F.lit(plan.table))
        )

    def _write(self, plan: RoutePlan, judged: DataFrame) -> None:
        ok_files = judged.where(F.col("ok") & (F.col("route_key") == plan.route_key)).select(
            "file_id", F.col("load_id").alias(LOAD_ID), F.lit(self.run_id).alias(WRITE))
        batch = None
        for normalized, _ in plan.parts:
            part = normalized.join(F.broadcast(ok_files), "file_id").drop("file_id").withColumnRenamed(PATH_KEY, SOURCE_FILE)
            batch = part if batch is None else batch.unionByName(part, allowMissingColumns=True)
        if batch is not None:
            self.wh.write_load(plan.table, batch)

    # -- outcomes, ledger and audit ---------------------------------------------

    def _claimed_by_others(self, items: DataFrame) -> DataFrame:
        """(path, target_table) of items that another load began within the lease and has not ended."""
        now = F.lit(self.clock()).cast("timestamp")
        lease = F.make_dt_interval(secs=F.lit(self.lease.total_seconds()))
        own = items.select("path", "target_table", F.col("load_id").alias("_own"))
        claims = self.wh.table("load_ledger").join(own, ["path", "target_table"]).where("load_id != _own")
        ended, since = F.max(F.col("status") != STARTED), F.max("at")
        live = claims.groupBy("path", "target_table", "load_id").agg(ended.alias("ended"), since.alias("since")).where(
            ~F.col("ended") & (F.col("since") > now - lease) & (F.col("since") <= now + F.expr("interval 1 hour")))
        return live.select("path", "target_table").distinct()

    def _replace_earlier(self, plans: list[RoutePlan], judged: DataFrame) -> None:
        """Remove what earlier attempts left for the files of this load.

        A file that failed now keeps its rows if an earlier load had ended well.
        """
        if self._earlier.isEmpty():
            return
        fine = self._earlier.groupBy("path", "target_table").agg(F.max(F.col("status") == LOADED).alias("fine"))
        gone = judged.join(fine, ["path", "target_table"]).where("ok or not fine").select("path", "target_table")
        gone = self._stage(self._earlier.select("path", "target_table", "load_id").distinct().join(gone, ["path", "target_table"], "left_semi"))
        for table in sorted({plan.table for plan in plans}):
            self.wh.remove_earlier_rows(table, gone.where(F.col("target_table") == table), self.run_id)

    def _outcome(self, items: DataFrame, status: str, error: str | None = None) -> DataFrame:
        return items.select(
            "path", "target_table", F.lit(status).alias("status"), F.lit(None).cast("long").alias("rows_loaded"),
            "load_id", F.lit(error).cast("string").alias("error"),
        )

    def _already_loaded(self, items: DataFrame) -> DataFrame:
        """Skipped items, but those that were loaded under their own load id with their rows."""
        own = self._stage(items.where(F.array_contains("loads", F.col("load_id"))))
        outcomes = self._outcome(items.where(~F.array_contains("loads", F.col("load_id"))), SKIPPED)
        for row in own.select("target_table").distinct().collect():
            mine = own.where(F.col("target_table") == row["target_table"])
            told = self._outcome(mine, LOADED)
            if self.wh.exists(row["target_table"]):
                rows = self.wh.table(row["target_table"]).select(F.col(SOURCE_FILE).alias("path"), F.col(LOAD_ID).alias("load_id"))
                counts = rows.join(mine.select("load_id").distinct(), "load_id", "left_semi").groupBy("path", "load_id").agg(F.count("*").alias("n"))
                told = told.join(counts, ["path", "load_id"], "left").withColumn("rows_loaded", F.col("n"))
            outcomes = outcomes.unionByName(told.select(outcomes.columns).fillna(0, ["rows_loaded"]))
        return outcomes

    def _unreadable(self, items: DataFrame, error: str) -> DataFrame:
        """Fail every item of a route whose format has no reader."""
        return items.select(
            "path", "target_table", "load_id", F.lit(None).cast("long").alias("rows"),
            F.lit(error).alias("error"), F.lit(False).alias("ok"),
        )

    def _ledger(self, rows: DataFrame) -> None:
        base = self.wh.table("load_ledger").agg(F.max("entry_id")).first()[0] or 0
        entries = rows.select(
            (F.monotonically_increasing_id() + F.lit(base + 1)).alias("entry_id"),
            "path", "target_table", "load_id", "status", "error",
            F.lit(self.clock()).cast("timestamp").alias("at"),
        )
        self.wh.append_ledger(entries)

    def _finish(self, verdict_parts: list[DataFrame], added_parts: list[DataFrame]) -> DataFrame:
        """Append ended ledger rows and audit rows; return outcomes."""
        cols = ["path", "target_table", "load_id", "rows", "error", "ok"]
        verdicts = verdict_parts[0].select(*cols)
        for v in verdict_parts[1:]:
            verdicts = verdicts.unionByName(v.select(*cols))
        verdicts = self._stage(verdicts)
        self._ledger(verdicts.select(
            "path", "target_table", "load_id",
            F.when(F.col("ok"), F.lit(LOADED)).otherwise(F.lit(FAILED)).alias("status"),
            F.when(~F.col("ok"), F.col("error")).alias("error"),
        ))
        ts = F.lit(self.clock()).cast("timestamp")
        audits = verdicts.select(
            F.when(F.col("ok"), F.lit("load")).otherwise(F.lit("error")).alias("msg_type"),
            ts.alias("timestamp"),
            F.when(F.col("ok"), F.col("rows")).alias("count"),
            F.when(~F.col("ok"), F.col("error")).alias("error"),
            F.col("path").alias("fileName"), F.col("target_table").alias("tableName"),
        )
        for added in added_parts:
            audits = audits.unionByName(
                added.select(F.lit("missing_column").alias("msg_type"), ts.alias("timestamp"),
                             "column", "fileName", "tableName"),
                allowMissingColumns=True,
            )
        self.wh.append_audit(audits)
        return verdicts.select(
            "path", "target_table",
            F.when(F.col("ok"), F.lit(LOADED)).otherwise(F.lit(FAILED)).alias("status"),
            F.when(F.col("ok"), F.col("rows")).cast("long").alias("rows_loaded"),
            "load_id", F.when(~F.col("ok"), F.col("error")).alias("error"),
        )
