"""Versioned, merge-on-read Parquet tables with atomic commits.

Each version is a new folder of changes that is committed only once Spark writes its `_SUCCESS`
marker, so readers never see partial writes. Recommitting a version is a no-op, which makes batch
replays idempotent. A full snapshot is written periodically to bound the number of folders merged
per read. Files are clustered by the first key column, so looking up a few keys does not require a
full scan.

Assumes a single writer. A table instance lists its folder once and then tracks only its own
commits; create a new instance to see commits made by another. Files are never deleted: folders
older than the latest snapshot may be expired externally.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from platewise.plans.clustering import SLOT, build_slot_filter, hash_slot
from platewise.plans.joins import lookup
from platewise.plans.sizing import fits_broadcast
from platewise.sources import filesystem

VERSIONS_PER_SNAPSHOT = 16

_DELETED = "_deleted"
_CHANGES, _SNAPSHOT = "changes", "snapshot"
_FOLDER_NAME = re.compile(rf"v(\d+)-({_CHANGES}|{_SNAPSHOT})-\w+")


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class VersionedTable(ABC):
    """Base class that manages a table's commits. Subclasses define how changes are merged."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._schema = None

    @abstractmethod
    def _combine(self, base: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        """Return all stored rows after applying `change_sets`, oldest first, to `base`."""

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return next((commit.version for commit in self._newest_first()), -1)

    @cached_property
    def _attempts(self) -> list[_Commit]:
        """All commit attempts, including incomplete ones, oldest first."""
        matches = map(
            _FOLDER_NAME.fullmatch, filesystem.child_names(self.spark, self.folder)
        )
        return [_Commit(int(m[1]), m[2], f"{self.folder}/{m[0]}") for m in matches if m]

    def _newest_first(self) -> Iterator[_Commit]:
        return (
            c
            for c in reversed(self._attempts)
            if filesystem.is_complete(self.spark, c.folder)
        )

    def _parts_of(self, version: int | None) -> list[_Commit]:
        """Return the commits that make up `version`, oldest first, from its latest snapshot on."""
        commits = []
        for commit in self._newest_first():
            if version is None or commit.version <= version:
                commits.insert(0, commit)
                if commit.kind == _SNAPSHOT:
                    break
        if not commits:
            raise FileNotFoundError(f"no committed version in {self.folder}")
        return commits

    def _change_sets(self, first: int, last: int) -> list[_Commit]:
        commits = list(
            takewhile(lambda commit: commit.version >= first, self._newest_first())
        )
        return [
            c for c in reversed(commits) if c.kind == _CHANGES and c.version <= last
        ]

    def _read(self, commits: list[_Commit], only: DataFrame | None = None) -> DataFrame:
        self._schema = self._schema or self.spark.read.parquet(commits[0].folder).schema
        dfs = [
            self.spark.read.schema(self._schema).parquet(commit.folder)
            for commit in commits
        ]
        clustering_key = self.keys[:1]
        if only is not None and not all(map(fits_broadcast, dfs)):
            slot_filter = build_slot_filter(only, clustering_key)
            dfs = [df.filter(slot_filter) for df in dfs]
        base, *change_sets = (df.drop(SLOT) for df in dfs)
        merged = self._combine(base, change_sets) if change_sets else base
        if only is None:
            return merged
        return lookup(
            merged, only.select(clustering_key).distinct(), clustering_key, "left_semi"
        )

    def _commit(self, changes: DataFrame, version: int | None) -> None:
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._write(changes, version, _CHANGES)
        commits = self._parts_of(version)
        if len(commits) > VERSIONS_PER_SNAPSHOT:
            self._write(self._read(commits), version, _SNAPSHOT)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        df = df.withColumn(SLOT, hash_slot(self.keys[:1]))
        sort_by = df.orderBy if kind == _SNAPSHOT else df.sortWithinPartitions
        commit = _Commit(
            version, kind, f"{self.folder}/v{version:012d}-{kind}-{uuid4().hex}"
        )
        sort_by(SLOT, *self.keys).write.parquet(commit.folder)
        self._attempts.append(commit)
        self._schema = self._schema or df.schema


class KeyedTable(VersionedTable):
    """A table with one row per key and last-write-wins upserts. Keys must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        keep_deleted: bool = False,
    ):
        super().__init__(spark, folder, keys)
        self._keep_deleted = keep_deleted

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest.

        If `only` is given, return just the rows that match it on the first key column.
        """
        return (
            self._read(self._parts_of(version), only)
            .filter(~col(_DELETED))
            .drop(_DELETED)
        )

    def read_with_deleted(self) -> DataFrame:
        """Return the latest row per key, including soft-deleted rows. Requires `keep_deleted`."""
        return self._read(self._parts_of(None)).drop(_DELETED)

    def written_by(self, version: int) -> DataFrame:
        """Return the rows upserted in `version`."""
        changes = self._read(self._change_sets(version, version))
        return changes.filter(~col(_DELETED)).drop(_DELETED)

    def merge(
        self,
        updates: DataFrame,
        version: int | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Upsert `updates`, deleting the keys of rows that match `delete_when`."""
        is_deleted = lit(False) if delete_when is None else delete_when
        self._commit(updates.withColumn(_DELETED, is_deleted), version)

    def _combine(self, base: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        sequenced = (
            df.withColumn("_step", lit(step)) for step, df in enumerate(change_sets)
        )
        changes = reduce(DataFrame.unionByName, sequenced)
        unchanged = base.join(changes.select(self.keys), self.keys, "left_anti")
        if len(change_sets) > 1:
            row_num = row_number().over(
                Window.partitionBy(self.keys).orderBy(desc("_step"))
            )
            changes = changes.withColumn("_age", row_num).filter("_age = 1")
        merged = changes.select(base.columns).unionByName(unchanged)
        return merged if self._keep_deleted else merged.filter(~col(_DELETED))


class CounterTable(VersionedTable):
    """A table with one counter per key. Increments are committed without reading stored counts."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], counter: str
    ):
        super().__init__(spark, folder, keys)
        self.counter = counter

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the non-zero counts. See `KeyedTable.read` for `version` and `only`."""
        return self._read(self._parts_of(version), only)

    def increments_after(self, version: int) -> DataFrame:
        """Return the net change in each count since `version`, omitting unchanged counts."""
        change_sets = self._change_sets(version + 1, self.version)
        return self._read(change_sets) if change_sets else self.read().limit(0)

    def add(self, increments: DataFrame, version: int | None = None) -> None:
        """Add one increment per key. Increments may be negative."""
        deltas = increments.select(*self.keys, self.counter)
        self._commit(deltas.filter(col(self.counter) != 0), version)

    def _combine(self, base: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        combined = reduce(DataFrame.unionByName, change_sets, base)
        totals = combined.groupBy(self.keys).agg(
            F.sum(self.counter).alias(self.counter)
        )
        return totals.filter(col(self.counter) != 0)
