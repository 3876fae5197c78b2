"""Versioned Parquet tables with atomic commits."""

import datetime as dt
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from footfall.functions.measures import column_named
from footfall.plans.joins import join_null_safe
from footfall.plans.sizing import estimate_size_bytes
from footfall.sinks.folders import write_table
from footfall.storage.paths import HadoopPath

_DELETED = "_deleted"
_CHANGES_PER_REVIEW = 50


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    progress: int


class VersionedTable:
    """A merge-on-read table: a snapshot plus subsequent changes, each in a ``version=<n>`` folder.

    A write is committed once its marker exists in ``_commits``. An interrupted write leaves the previous
    version intact, and the next write overwrites the uncommitted folder. The marker also records the
    writer's ``progress``, an increasing number such as a day or a batch id. Upserts are idempotent: one
    whose progress is already committed is skipped.

    Write cost scales with the size of the change, not of the table. Committed folders are immutable, so
    readers need no lock. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ) -> None:
        """``keys`` are the columns that uniquely identify a row. They may contain nulls."""
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._markers = HadoopPath(spark, f"{path}/_commits")
        self._seen: tuple[_Commit, ...] = ()

    def progress(self) -> int | None:
        """Return the progress of the latest commit, or ``None`` if there are no commits."""
        commits = self._commits()
        return commits[-1].progress if commits else None

    def has_reached(self, progress: int) -> bool:
        committed_progress = self.progress()
        return committed_progress is not None and committed_progress >= progress

    def replace(self, rows: DataFrame, progress: int) -> None:
        """Overwrite the table by committing ``rows`` as a new snapshot."""
        self._write(rows, progress, is_snapshot=True)

    def upsert(
        self, rows: DataFrame, progress: int, delete_if: Column | None = None
    ) -> None:
        """Insert, update or delete rows by key. If the table has no keys, rows are appended."""
        if not self.has_reached(progress):
            is_deleted = (
                F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
            )
            self._write(
                rows.withColumn(_DELETED, is_deleted), progress, is_snapshot=False
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state as of an earlier progress value."""
        commits = self._live_commits(as_of)
        snapshot = commits.pop(0) if commits and commits[0].is_snapshot else None
        if snapshot and not commits:
            return self._read_snapshot(snapshot)

        changes_df = self._read_changes(commits)
        latest_df = (
            self._newest_per_key(changes_df)
            if self._keys and len(commits) > 1
            else changes_df
        )
        latest_df = latest_df.filter(~F.col(_DELETED)).to(self.schema)
        if snapshot is None:
            return latest_df
        snapshot_df = self._read_snapshot(snapshot)
        if self._keys:
            snapshot_df = join_null_safe(
                snapshot_df, changes_df.select(*self._keys), self._keys, "left_anti"
            )
        return snapshot_df.union(latest_df)

    def changes_since(self, progress: int) -> DataFrame:
        """Return the rows upserted or deleted after the given progress value."""
        commits = [
            c for c in self._commits() if c.progress > progress and not c.is_snapshot
        ]
        return self._read_changes(commits).to(self.schema)

    def compact(self) -> None:
        """Merge the changes into a new snapshot so that reads are plain scans again."""
        live_commits = self._live_commits()
        if len(live_commits) > 1:
            self.replace(self.read(), live_commits[-1].progress)

    def compact_if_due(self) -> None:
        """Compact if the changes are at least as large as the snapshot, checked every ``_CHANGES_PER_REVIEW`` commits.

        This bounds write amplification: compaction costs at most twice as much as writing the changes,
        regardless of table size.
        """
        base_commit, *change_commits = self._live_commits() or [None]
        if change_commits and len(change_commits) % _CHANGES_PER_REVIEW == 0:
            snapshot_bytes = (
                estimate_size_bytes(self._read_snapshot(base_commit))
                if base_commit.is_snapshot
                else 0
            )
            if (
                estimate_size_bytes(self._read_changes(change_commits))
                >= snapshot_bytes
            ):
                self.compact()

    def superseded_folders(self, retention: dt.timedelta = dt.timedelta()) -> list[str]:
        """Return the folders that no version within the retention period needs, so they can be cleaned up."""
        cutoff = time.time() - retention.total_seconds()
        markers = (
            name
            for name in self._markers.names("*.snapshot.*")
            if (self._markers / name).modified() <= cutoff
        )
        min_retained_version = max(
            (int(name.partition(".")[0]) for name in markers), default=0
        )
        versions = (
            int(name.partition("=")[2])
            for name in HadoopPath(self.spark, self.path).find("version=*")
        )
        return [
            self._folder(version)
            for version in sorted(versions)
            if version < min_retained_version
        ]

    def _write(self, rows: DataFrame, progress: int, is_snapshot: bool) -> None:
        version = max((commit.version for commit in self._commits()), default=0) + 1
        write_table(rows, self._folder(version))
        (
            self._markers
            / f"{version:08d}.{'snapshot' if is_snapshot else 'change'}.{progress}"
        ).touch()

    def _commits(self) -> list[_Commit]:
        """Return all commits. They are immutable and cached, so a long-running stream only fetches new ones."""
        commits = list(self._seen)
        while new_markers := self._markers.names(
            f"{commits[-1].version + 1:08d}.*" if commits else "[0-9]*"
        ):
            for version, commit_type, progress in (
                name.split(".") for name in new_markers
            ):
                commits.append(
                    _Commit(int(version), commit_type == "snapshot", int(progress))
                )
        self._seen = tuple(commits)
        return commits

    def _live_commits(self, as_of: int | None = None) -> list[_Commit]:
        """Return the latest snapshot commit, if any, and the change commits after it."""
        commits = [
            commit
            for commit in self._commits()
            if as_of is None or commit.progress <= as_of
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.is_snapshot), default=0
        )
        return commits[start:]

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _read_snapshot(self, commit: _Commit) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._folder(commit.version))
            .to(self.schema)
        )

    def _read_changes(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_DELETED, BooleanType())])
        reader = self.spark.read.schema(schema)
        if commits:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(self._folder(commit.version) for commit in commits))

    def _newest_per_key(self, changes_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in changes_df.columns if name not in (*self._keys, "version")
        ]
        latest_values = (
            F.max_by(column_named(name), "version").alias(name) for name in value_cols
        )
        return changes_df.groupBy(*self._keys).agg(*latest_values)
