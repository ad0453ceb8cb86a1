"""Job outputs as versioned Parquet folders.

Parquet cannot be changed in place, so every rewrite of a table goes to a
fresh folder and readers are pointed at it.  An append adds a new folder to
the table's list of segments instead of rewriting what is there, so adding a
batch to a very large table costs the size of the batch.  A table may also
adopt an existing folder or file (such as a raw feed) as its first segment
without copying it.  Old folders stay readable until they are purged, so a
refused or failed write never damages the previous state.

The store keeps which segments make up each table, refuses changes that break
a declared link between tables, and registers the views defined over its
tables again whenever one of them changes.

A named store also lists its tables in Spark's catalog, each as a view over its
segments, so they can be queried by name, and a later session (any session of the
cluster, where the catalog is a metastore) goes on from the state it finds there.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from typing import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytables.operators.integrity import foreign_key_violations
from paytables.session import store_root


class WriteRefused(RuntimeError):
    """A checked write found violations and wrote nothing."""

    def __init__(self, table: str, reason: str, violations: DataFrame | None = None):
        super().__init__(f"write of {table} refused: {reason}")
        self.table = table
        self.reason = reason
        self.violations = violations


@dataclass
class _View:
    name: str
    tables: tuple[str, ...]
    build: Callable[..., DataFrame]


@dataclass(frozen=True)
class Link:
    """Non-NULL values of table.column must be among the ids that keys(parent) gives."""

    table: str
    column: str
    parent: str
    keys: Callable[[DataFrame], DataFrame]


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    segments: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    views: dict[str, _View] = field(default_factory=dict)
    links: list[Link] = field(default_factory=list)
    made: dict[str, list[str]] = field(default_factory=dict)
    database: str | None = None

    @classmethod
    def for_session(cls, spark: SparkSession, run_name: str | None = None) -> "TableStore":
        """A store in a run folder of its own under the session's store root."""
        run = run_name or f"run-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{store_root(spark)}/{run}")

    @classmethod
    def named(cls, spark: SparkSession, database: str, links: Iterable[Link] = ()) -> "TableStore":
        """The store of that name, with the tables and declared links it was left with.

        links are the links that may have been declared; a name alone can't say
        what a link compares.
        """
        store = cls(spark, f"{store_root(spark)}/{database}", database=database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{store.root}'")
        for table in spark.sql(f"SHOW VIEWS IN `{database}`").where("NOT isTemporary").collect():
            name = f"`{database}`.`{table.viewName}`"
            kept = {r.key: json.loads(r.value) for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
            store.segments[table.viewName] = kept["segments"]
            store.schemas[table.viewName] = T.StructType.fromJson(kept["schema"])
            store.links += [k for k in links if k.table == table.viewName and [k.column, k.parent] in kept["links"]]
        return store

    def _list_table(self, name: str) -> None:
        """Replace the table's entry in the catalog, in one step."""
        schema = self.schemas[name]
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        # The store's own folders for the table stand side by side, so one path pattern names them all.
        own = [path.rsplit("/", 1)[1] for path in self.segments[name] if path.startswith(f"{self.root}/{name}/v-")]
        paths = [path for path in self.segments[name] if not path.startswith(f"{self.root}/{name}/v-")]
        paths += [f"{self.root}/{name}/{{{','.join(own)}}}"] if own else []
        parts = [f"SELECT {columns} FROM parquet.`{path}`" for path in paths]
        kept = {
            "segments": self.segments[name], "schema": schema.jsonValue(),
            "links": [[k.column, k.parent] for k in self.links if k.table == name],
        }
        quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        properties = ", ".join(f"{quoted(key)} = {quoted(json.dumps(value))}" for key, value in kept.items())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` TBLPROPERTIES ({properties}) AS " + " UNION ALL ".join(parts)
        )

    def declare(self, link: Link) -> None:
        """Refuse from now on what would break the link."""
        if link not in self.links:
            self.links.append(link)
            if self.database:
                self._list_table(link.table)

    def _new_folder(self, name: str) -> str:
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        self.made.setdefault(name, []).append(path)
        return path

    def _publish(self, name: str, segments: list[str], schema: T.StructType) -> None:
        """Make the segments the table's state, unless that breaks a declared link."""
        old, old_schema = self.segments.get(name), self.schemas.get(name)
        self.segments[name], self.schemas[name] = segments, schema
        added = [path for path in segments if path not in (old or [])]
        for link in self.links:
            if name == link.table:
                rows = self.spark.read.schema(schema).parquet(*added) if added else None
            elif name == link.parent and not set(old or []) <= set(segments):
                rows = self.read(link.table)
            else:
                continue  # parents were only added
            if rows is not None and not self.broken_rows(link, rows).isEmpty():
                del self.segments[name], self.schemas[name]
                if old is not None:
                    self.segments[name], self.schemas[name] = old, old_schema
                self.purge(name, added)
                raise WriteRefused(name, f"{link.table}.{link.column} would lack rows in {link.parent}")
        if self.database:
            self._list_table(name)
        for view in self.views.values():
            if name in view.tables and all(self.has(t) for t in view.tables):
                self._register(view)

    def broken_rows(self, link: Link, rows: DataFrame | None = None) -> DataFrame:
        """Rows of the link's table (or those given) whose key has no parent."""
        rows = self.read(link.table) if rows is None else rows
        return foreign_key_violations(rows, link.column, link.keys(self.read(link.parent)), "id")

    def purge(self, name: str, folders: list[str] | None = None) -> int:
        """Delete folders of table name that no table uses any more.

        Only folders that this store made itself are deleted, never adopted
        ones.  DataFrames read before the last change can no longer be used.
        Returns how many folders were deleted.
        """
        used = {path for segments in self.segments.values() for path in segments}
        mine = self.made.get(name, [])
        unused = [path for path in mine if path not in used and (folders is None or path in folders)]
        for path in unused:
            self._remove_own_folder(path)
        self.made[name] = [path for path in mine if path not in unused]
        return len(unused)

    def _register(self, view: _View) -> None:
        view.build(*(self.read(t) for t in view.tables)).createOrReplaceTempView(view.name)

    def adopt(self, name: str, path: str, schema: T.StructType) -> None:
        """Make an existing Parquet file or folder the table's only segment."""
        self._publish(name, [path], T.StructType(list(schema.fields)))

    def keep_lists(self, job: str, lists: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store what a job lists besides its result, as tables <job>_<list>."""
        for name, rows in lists.items():
            self.overwrite(f"{job}_{name}", rows)
        return {name: self.read(f"{job}_{name}") for name in lists}

    def overwrite(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> int:
        """Write df as the new state of table name; returns rows written."""
        path = self._new_folder(name)
        observed = Observation(f"write_{name}_{uuid.uuid4().hex[:8]}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists"
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._publish(name, [path], df.schema)
        return int(observed.get["rows"])

    def overwrite_unless(self, name: str, df: DataFrame, blocked: str) -> tuple[int, int]:
        """Write df as the new state of name unless a row is blocked.

        ``blocked`` names a boolean column of df that marks rows that must
        stop the write; it is counted while the rows are written (one pass)
        and is not stored.  The new folder is published only when no row is
        blocked; otherwise it is removed and the table keeps its old state.
        Returns (rows written, rows blocked).
        """
        path = self._new_folder(name)
        observed = Observation(f"checked_{name}_{uuid.uuid4().hex[:8]}")
        counted = df.observe(
            observed,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(F.col(blocked), F.lit(False))).alias("blocked"),
        ).drop(blocked)
        counted.write.mode("errorifexists").parquet(path)
        rows, stopped = int(observed.get["rows"]), int(observed.get["blocked"])
        if stopped:
            self.purge(name, [path])
            return 0, stopped
        self._publish(name, [path], counted.schema)
        return rows, 0

    def _remove_own_folder(self, path: str) -> None:
        """Delete a folder this store created in this run and never published."""
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)

    def segments_holding(self, name: str, key: str, keys: DataFrame) -> list[str]:
        """The segments of table name that hold a row whose key is in keys."""
        wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
        return self.segments_matching(name, lambda rows: rows.join(wanted, key, "left_semi"))

    def segments_matching(self, name: str, choose: Callable[[DataFrame], DataFrame]) -> list[str]:
        """The segments of table name of which choose, a filter, keeps a row.

        Only the columns that choose looks at and the file names are read; one
        name for each segment with a match reaches the driver.
        """
        # The folder's name, or nothing in an adopted segment, of which there is one at most.
        pattern = r"/(v-[0-9a-f]{12})/[^/]*$"
        folder = F.regexp_extract("_metadata.file_path", pattern, 1)
        found = choose(self.read(name).withColumn("__folder", folder)).select("__folder").distinct()
        names = {row[0] for row in found.collect()}
        named = {path: re.search(pattern, f"{path}/") for path in self.segments[name]}
        return [path for path, match in named.items() if (match[1] if match else "") in names]

    def rewrite_segments(
        self, name: str, touched: list[str], change: Callable[[DataFrame], DataFrame]
    ) -> tuple[int, int]:
        """Replace the touched segments of name by change(their rows).

        The other segments are kept as they are, so a change that hits few
        segments costs their size, not the table's.  Returns (rows read from
        the touched segments, rows written in their place).
        """
        if not touched:
            return 0, 0
        read_seen = Observation(f"segments_read_{uuid.uuid4().hex[:8]}")
        written_seen = Observation(f"segments_written_{uuid.uuid4().hex[:8]}")
        rows = self.spark.read.schema(self.schemas[name]).parquet(*touched)
        counted = rows.observe(read_seen, F.count(F.lit(1)).alias("rows"))
        out = change(counted).select(*[f.name for f in self.schemas[name].fields])
        path = self._new_folder(name)
        out.observe(written_seen, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists"
        ).parquet(path)
        kept = [s for s in self.segments[name] if s not in touched]
        self._publish(name, [*kept, path], self.schemas[name])
        return int(read_seen.get["rows"]), int(written_seen.get["rows"])

    def set_apart(self, name: str, key: str, keys: DataFrame) -> None:
        """Give the rows of table name whose key is in keys a segment of their own.

        Later changes of these rows then rewrite that segment only.  The rows of
        the table stay the same.
        """
        wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
        touched = self.segments_holding(name, key, wanted)
        if not touched:
            return
        rows = self.spark.read.schema(self.schemas[name]).parquet(*touched)
        columns, parts = [f.name for f in self.schemas[name].fields], []
        for which in ("left_anti", "left_semi"):
            parts.append(self._new_folder(name))
            rows.join(wanted, key, which).select(*columns).write.mode("errorifexists").parquet(parts[-1])
        kept = [s for s in self.segments[name] if s not in touched]
        self._publish(name, [*kept, *parts], self.schemas[name])

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows to table name as a new segment; returns rows written."""
        if name not in self.segments:
            return self.overwrite(name, df)
        schema = self.schemas[name]
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        path = self._new_folder(name)
        observed = Observation(f"append_{name}_{uuid.uuid4().hex[:8]}")
        rows.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode(
            "errorifexists"
        ).parquet(path)
        self._publish(name, [*self.segments[name], path], schema)
        return int(observed.get["rows"])

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(*self.segments[name])

    def paths(self, name: str) -> list[str]:
        return list(self.segments[name])

    def has(self, name: str) -> bool:
        return name in self.segments

    def define_view(
        self, name: str, tables: tuple[str, ...], build: Callable[..., DataFrame]
    ) -> None:
        """Register view name over the store's tables and keep it current.

        build receives the tables' current DataFrames in the order given.
        A view registered from a DataFrame keeps its old plan, so the store
        rebuilds it each time one of its tables is rewritten or appended to.
        """
        view = _View(name, tuple(tables), build)
        self.views[name] = view
        if all(self.has(t) for t in view.tables):
            self._register(view)
