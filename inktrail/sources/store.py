"""A transactional store of Parquet tables with atomic multi-table commits.

    <root>/data/<table>/<random name>/   immutable Parquet files
    <root>/commits/<version>.json        the directory of each partition of each table

A transaction rewrites the affected partitions, such as a few id ranges, and then writes one
commit file. Readers scan the directories listed in the latest commit file, so they never see
partial or failed transactions. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.operators.joins import join_null_safe
from inktrail.schemas import Table
from inktrail.sources.files import Folder
from inktrail.sources.tables import empty_table

# Key in `marks` for the commit count of the store that this one was bootstrapped from.
EARLIER_COMMITS = "earlier_commits"

# Placeholder partition name for an unpartitioned table.
_ALL_PARTITIONS = "*"

# Small row groups bound memory use: a scan batches thousands of rows regardless of their size,
# but never more than one row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 10,
}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This transaction was not committed; retry it."""


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in table.types.items())
    )


def _partition_value(table: Table) -> Column:
    return F.expr(f"coalesce(CAST({table.part} AS STRING), 'none')")


def _cluster_by_partition(table: Table, df: DataFrame) -> DataFrame:
    """Cast to the table schema and cluster by partition to avoid a file per task and partition."""
    df = _cast_to_schema(table, df)
    if not table.part:
        return df
    return (
        df.withColumn("part", _partition_value(table))
        .hint("rebalance", "part")
        .drop("part")
    )


@dataclass(frozen=True)
class Store:
    """The store at `root`. If the directory is empty or missing, all tables read as empty."""

    spark: SparkSession
    root: str

    @property
    def commits(self) -> Folder:
        return Folder(self.spark, f"{self.root}/commits")

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Versions are consecutive from 1, so binary search avoids a directory listing.
        """
        commits = self.commits
        low, high = 0, 1
        while commits.contains(_commit_filename(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            if commits.contains(_commit_filename(middle)):
                low = middle
            else:
                high = middle
        return low

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables as of the latest commit."""
        version = self.latest_version()
        if version == 0:
            return Snapshot(self, version)
        return Snapshot(
            self,
            version,
            **json.loads(self.commits.read_text(_commit_filename(version))),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table. Use a snapshot for consistent multi-table reads."""
        return self.snapshot().read(table)

    def begin(self) -> "Transaction":
        """Begin a transaction on top of the latest commit."""
        current = self.snapshot()
        return Transaction(self, current.version + 1, current.parts, current.marks)

    def begin_first(self) -> "Transaction":
        """Begin the first transaction of a new store; fail if the store already has commits."""
        if self.latest_version():
            raise FileExistsError(f"{self.root} holds a store already")
        return Transaction(self, version=1)


@dataclass
class Snapshot:
    """One version of a store: each table's partition directories and each job's progress."""

    store: Store
    version: int
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The commit number, including commits of any store this one was bootstrapped from."""
        return self.marks.get(EARLIER_COMMITS, 0) + self.version

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return table.name in self.parts

    def folders(self, table: Table) -> dict[str, str]:
        """Map each partition of the table to its path."""
        return {
            partition: f"{self.store.root}/{path}" if path.startswith("data/") else path
            for partition, path in self.parts.get(table.name, {}).items()
        }

    def read(self, table: Table) -> DataFrame:
        """Read the table with a plain Parquet scan."""
        return self._scan(table, self.folders(table).values())

    def _scan(self, table: Table, locations: Iterable[str]) -> DataFrame:
        spark, paths = self.store.spark, list(locations)
        return (
            spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else empty_table(spark, table)
        )


class Transaction(Snapshot):
    """An uncommitted store version. It reads its own writes; others see them after `commit`."""

    def adopt(self, table: Table, locations: str | dict[str, str]) -> None:
        """Register a Parquet table or another store's partition `locations` without copying."""
        paths = (
            {_ALL_PARTITIONS: locations} if isinstance(locations, str) else locations
        )
        spark = self.store.spark
        self.parts[table.name] = {
            name: Folder(spark, path).uri() for name, path in paths.items()
        }

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self.parts[table.name] = self._write(table, _cluster_by_partition(table, df))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to an unpartitioned log as a new segment and return the written rows."""
        segments = self.parts.setdefault(table.name, {})
        segment_id = str(len(segments))
        segments[segment_id] = self._write(table, _cast_to_schema(table, df))[
            _ALL_PARTITIONS
        ]
        return self._scan(table, [self.folders(table)[segment_id]])

    def merge(
        self, table: Table, df: DataFrame, affected: DataFrame | None = None
    ) -> None:
        """Upsert `df`, removing the existing rows that share a key with `affected`.

        `affected` covers all rows added or removed, defaults to `df`, and is read twice. It needs
        only the key and partition columns. Unaffected partitions are not rewritten.
        """
        affected = df if affected is None else affected
        locations = self.folders(table)
        df, affected_partitions = _cluster_by_partition(table, df), set(locations)
        if len(locations) > 1:
            affected_partitions = set(
                affected.agg(F.collect_set(_partition_value(table))).first()[0]
            )
        if paths := [locations[p] for p in affected_partitions & locations.keys()]:
            existing = self._scan(table, paths)
            retained = join_null_safe(
                existing, affected.select(*table.key), table.key, "anti"
            )
            needs_clustering = (
                _ALL_PARTITIONS in locations and len(existing.inputFiles()) > 1
            )
            df = df.union(
                _cluster_by_partition(table, retained) if needs_clustering else retained
            )
        unchanged = {
            p: self.parts[table.name][p] for p in locations.keys() - affected_partitions
        }
        self.parts[table.name] = unchanged | self._write(table, df)

    def commit(self) -> Snapshot:
        """Atomically publish all writes in this transaction."""
        manifest = json.dumps(
            {"parts": self.parts, "marks": self.marks}, indent=2, sort_keys=True
        )
        try:
            self.store.commits.create_text(_commit_filename(self.version), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was committed by another writer"
            ) from error
        return Snapshot(self.store, self.version, **json.loads(manifest))

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        relative_path = f"data/{table.name}/{uuid.uuid4().hex}"
        path = f"{self.store.root}/{relative_path}"
        options = _SMALL_ROW_GROUP_OPTIONS if table.has_large_rows else {}
        if not table.part:
            df.write.options(**options).parquet(path)
            return {_ALL_PARTITIONS: relative_path}
        df = df.withColumn("part", _partition_value(table))
        df.write.options(**options).partitionBy("part").parquet(path)
        partition_dirs = (
            name for name in Folder(self.store.spark, path).names() if "=" in name
        )
        return {
            name.removeprefix("part="): f"{relative_path}/{name}"
            for name in partition_dirs
        }
