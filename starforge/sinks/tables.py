"""A folder of named Parquet tables registered in the session catalog.

Every write of a table goes to a new version folder.  Only after Spark has
committed that folder is the catalog entry pointed at it, so a failed or
interrupted write leaves the previous version readable and a reader never
sees a half-written table.  Older versions are left in place for readers
that are still scanning them.

The folder also lists which version of each table is current, so a new
process, whose catalog may be empty, finds the tables and continues them.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Column that holds the hash of all key parts in a keyed table.
KEY_HASH = "key_hash"
#: Codec of stored tables: about a quarter smaller than Spark's default.
COMPRESSION = "zstd"
#: One line for each change: the table's (or view's) definition, or the folder of one partition.
_CHANGES = "change long, name string, kind string, definition string, location string"


def database_name(prefix: str, root: str) -> str:
    """A catalog database name unique to the folder ``root``: readable tail plus a hash of the full path."""
    tail = re.sub(r"[^0-9a-zA-Z]", "_", root.rstrip("/").rsplit("/", 1)[-1])[:40]
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{prefix}_{tail}_{digest}"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@contextmanager
def _partitions_from_files(spark: SparkSession) -> Iterator[None]:
    """Tables created meanwhile find their partitions in their folder, not in the catalog."""
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@dataclass(frozen=True)
class Keyed:
    """Layout of a table for lookups by ``key``: one value of it lies in one of ``buckets`` files, sorted by ``key`` and ``order``.

    Spark finds the bucket of one column only, so a hash of all key parts is
    stored and bucketed; a busy user's sessions thus lie in many buckets.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    buckets: int


def _key_hash(*parts: Column) -> Column:
    return F.xxhash64(*parts)


class TableStore:
    """Named, versioned Parquet tables under ``root``, catalogued in ``database``.

    A published table finds its partitions in the folder of its current
    version.  A table built by ``replace_partitions`` has a catalog entry for
    each partition instead, so that single ones can be repointed.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or database_name("sf", self.root)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} "
                  f"LOCATION '{self.root}/_catalog'")
        self._written: dict[str, list[str]] = {}
        self._erased: set[str] = set()
        self._changes = 0
        self._restore()

    def _restore(self) -> None:
        """Add the folder's tables to the catalog where it lacks them or has another version."""
        try:
            changes = self.spark.read.schema(_CHANGES).json(f"{self.root}/_changes").orderBy("change").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        tables, partitions, views = {}, {}, {}
        for c in changes:
            self._changes = max(self._changes, c["change"])
            if c["kind"] == "table":
                tables[c["name"]], partitions[c["name"]] = c, {}
            elif c["kind"] == "partition":
                partitions[c["name"]][c["definition"]] = c["location"]
            else:
                views[c["name"]] = c["definition"]
        for name, c in tables.items():
            if self.exists(name) and self.location(name).rstrip("/").endswith(c["location"].split(":", 1)[-1]):
                continue
            self.drop(name)
            self._create(name, c["location"], c["definition"], single_partitions=bool(partitions[name]))
            if partitions[name]:
                self._point_partitions(name, partitions[name])
        for name, text in views.items():
            if not self.exists(name):
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {text}")

    def _record(self, name: str, kind: str, lines: dict[str, str | None]) -> None:
        """List a change of ``name``: a definition (or partition) and its folder on each line, all at once."""
        self._changes = max(self._changes + 1, int(time.time() * 1000))
        rows = [(self._changes, name, kind, definition, location) for definition, location in lines.items()]
        self.spark.createDataFrame(rows, _CHANGES).coalesce(1).write.mode("append").json(f"{self.root}/_changes")

    def _new_version(self, name: str) -> str:
        version = f"{self.root}/{name}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        self._written.setdefault(name, []).append(version)
        return version

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``, with its declared schema."""
        return self.spark.table(self.qualified(name))

    def read_if_exists(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def _details(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        return {r["col_name"]: r["data_type"] for r in rows}

    def location(self, name: str) -> str:
        return self._details(name)["Location"]

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.qualified(name)) if c.isPartition]

    def publish(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                schema: StructType | None = None, keyed: Keyed | None = None, small_folders: bool = False) -> str:
        """Write ``df`` as the new version of ``name`` and make it current; returns its folder.

        With ``keyed`` the table is laid out for :meth:`lookup`.  With
        ``small_folders`` the partitions are many and of few rows each: making
        their folders takes longer than writing the rows, so tasks share the
        folders evenly, however few bytes they hold.
        """
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        version = self._new_version(name)
        if keyed:
            df = self._write_keyed(name, df, keyed, version)
        elif partition_by:
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartition(tasks, *partition_by) if small_folders else df.hint("rebalance", *partition_by)
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(version, compression=COMPRESSION)
        else:
            df.write.mode("errorifexists").parquet(version, compression=COMPRESSION)
        definition = self._definition(df.schema, partition_by, keyed)
        self._record(name, "table", {definition: version})
        if self.exists(name) and not (keyed is None and self._same_layout(name, df.schema, partition_by)):
            self.drop(name)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{version}'")
        else:
            self._create(name, version, definition)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return version

    def _write_keyed(self, name: str, df: DataFrame, keyed: Keyed, version: str) -> DataFrame:
        """Write bucketed files, which Spark does only through a catalog entry of their own."""
        df = df.withColumn(KEY_HASH, _key_hash(*[F.col(k) for k in keyed.key]))
        entry = f"{_quote(self.database)}.{_quote(name + '_' + version[-8:])}"
        (df.repartition(keyed.buckets, KEY_HASH).write.mode("errorifexists").format("parquet").option("path", version)
         .bucketBy(keyed.buckets, KEY_HASH).sortBy(*keyed.key, *keyed.order).saveAsTable(entry))
        self.spark.sql(f"DROP TABLE {entry}")
        return df

    def lookup(self, name: str, **key: object) -> DataFrame:
        """Rows of the keyed table ``name`` whose key parts equal ``key``; only their bucket is read.

        A null part matches nothing.
        """
        rows = self.read(name)
        parts = {k: F.lit(v).cast(rows.schema[k].dataType) for k, v in key.items()}
        rows = rows.where(F.col(KEY_HASH) == _key_hash(*parts.values()))
        for k, v in parts.items():
            rows = rows.where(F.col(k) == v)
        return rows.drop(KEY_HASH)

    def _same_layout(self, name: str, schema: StructType, partition_by: Sequence[str]) -> bool:
        """Whether the catalog entry of ``name`` can serve a version with this schema and these partitions."""
        kinds = [{f.name: f.dataType.simpleString() for f in s.fields} for s in (self.read(name).schema, schema)]
        return (kinds[0] == kinds[1] and self.partition_columns(name) == list(partition_by)
                and not {"Partition Provider", "Num Buckets"} & set(self._details(name)))

    @staticmethod
    def _definition(schema: StructType, partition_by: Sequence[str] = (), keyed: Keyed | None = None) -> str:
        """Columns and layout as a CREATE TABLE statement names them."""
        data = [f for f in schema.fields if f.name not in partition_by]
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in data + [schema[p] for p in partition_by])
        clause = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
        if keyed:
            order = ", ".join(_quote(c) for c in (*keyed.key, *keyed.order))
            clause = f" CLUSTERED BY ({KEY_HASH}) SORTED BY ({order}) INTO {keyed.buckets} BUCKETS"
        return f"({cols}) USING parquet{clause}"

    def _create(self, name: str, version: str, definition: str, single_partitions: bool = False) -> None:
        statement = f"CREATE TABLE {self.qualified(name)} {definition} LOCATION '{version}'"
        if single_partitions:
            self.spark.sql(statement)
        else:
            with _partitions_from_files(self.spark):
                self.spark.sql(statement)

    def _point_partitions(self, name: str, folders: dict[str, str]) -> None:
        table = self.qualified(name)
        known = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        moved = {p: f for p, f in folders.items() if p.split("= '", 1)[1][:-1] in known}
        added = " ".join(f"PARTITION ({p}) LOCATION '{f}'" for p, f in folders.items() if p not in moved)
        if added:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
        for partition, folder in moved.items():
            self.spark.sql(f"ALTER TABLE {table} PARTITION ({partition}) SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {table}")

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: Sequence[object]) -> str:
        """Replace only the partitions ``column = v`` for ``v`` in ``values`` with the rows of ``df``.

        ``df`` must hold the complete new content of exactly those partitions.
        The rows are written to a new version folder; then each listed
        partition is pointed at its new folder, one catalog change per
        partition.  Partitions not listed keep their files and location, so a
        batch costs the size of the partitions it touches, not of the table.
        If a run stops between two repoints, some partitions already show the
        new content and the rest the old; merging the same batch again then
        yields the same final state.
        """
        version = self._new_version(name)
        df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(version, compression=COMPRESSION)
        if not self.exists(name):
            definition = self._definition(df.schema, [column])
            self._record(name, "table", {definition: version})
            self._create(name, version, definition, single_partitions=True)
        folders = {f"{_quote(column)} = '{v}'": f"{version}/{column}={v}" for v in values}
        self._record(name, "partition", folders)
        self._point_partitions(name, folders)
        return version

    def define_view(self, name: str, source: str, columns: Sequence[str]) -> None:
        """Expose ``columns`` of table ``source`` as view ``name`` (always its current version)."""
        text = f"SELECT {', '.join(_quote(c) for c in columns)} FROM {self.qualified(source)}"
        self._record(name, "view", {text: None})
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {text}")

    def reset(self, tables: dict[str, StructType]) -> None:
        """Make each named table current and empty with its declared schema (idempotent).

        A partitioned table keeps those of its partition columns that the schema has.
        """
        for name, schema in tables.items():
            parts = self.partition_columns(name) if self.exists(name) else []
            self.publish(name, self.spark.createDataFrame([], schema),
                         partition_by=[p for p in parts if p in schema.fieldNames()])

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to table ``name`` by column position, cast to the table's types.

        Only the new rows are written, as further files of the current version.
        Spark shows them once all tasks have finished, so an append whose tasks
        fail leaves the table as it was.  Not for tables built by
        ``replace_partitions``.
        """
        if "Partition Provider" in self._details(name):
            raise ValueError(f"the partitions of {name} are replaced one by one")
        current = self.read(name)
        fields = current.schema.fields
        if len(df.columns) != len(fields):
            raise ValueError(f"{name} has {len(fields)} columns, the rows have {len(df.columns)}")
        cast = df.select(*[df[c].try_cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)])
        parts = self.partition_columns(name)
        if parts:
            cast = cast.hint("rebalance", *parts)
        cast.write.insertInto(self.qualified(name))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")

    def erase_old_versions(self, name: str) -> list[str]:
        """Empty all folders of ``name`` that this store wrote before the current version.

        For content that must not outlive its deletion.  Returns the folders of
        earlier runs that may still hold it: a store removes nothing that it did
        not write itself.
        """
        versions = self.spark.read.schema(_CHANGES).json(f"{self.root}/_changes").where((F.col("name") == name) & (F.col("kind") == "table"))
        current = self.location(name).rstrip("/")
        listed = {r["location"] for r in versions.select("location").distinct().collect()} | set(self._written.get(name, []))
        old = {v for v in listed if not current.endswith(v.split(":", 1)[-1])} - self._erased
        own = old & set(self._written.get(name, []))
        for version in own:
            self.read(name).limit(0).write.mode("overwrite").parquet(version)
        self._erased |= own
        return sorted(old - own)

    def drop(self, name: str) -> None:
        """Forget the catalog entry (files stay where they are)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
