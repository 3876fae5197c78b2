"""Partitioned Parquet tables with atomic append, partition overwrite and partition drop."""

import datetime as dt
import json
import time
import uuid
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.sinks.folders import spread_by
from footfall.sources.tables import read_partitions
from footfall.storage.paths import HadoopPath

# The partition value that Spark uses for nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table partitioned by a date or integer column, stored in ``<column>=<value>/write=<id>`` folders.

    Partitions are identified by their values as strings. Each write creates new folders, then commits a
    manifest of all live folders and the writer's ``progress``. Write cost therefore scales with the affected
    partitions, reads are plain scans, and an interrupted write leaves the previous version intact.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, column: str
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._root = HadoopPath(spark, path)
        self._column = column
        self._made: set[str] = set()

    def progress(self) -> int | None:
        """Return the progress of the latest commit, or ``None`` if there are no commits."""
        return self._manifest(self._version())["progress"]

    def partitions(self) -> list[str]:
        """Return the sorted values of the non-empty partitions."""
        return sorted(set(map(_parse_partition_value, self._live())))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``. Collects only one row per partition folder."""
        values_df = (
            df.select(self._column)
            .distinct()
            .select(F.col(self._column).cast("string"))
        )
        return sorted(
            NULL_PARTITION if value is None else value
            for (value,) in values_df.collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions are pruned before file listing."""
        selected = None if partitions is None else set(partitions)
        folders = [
            folder
            for folder in self._live()
            if selected is None or _parse_partition_value(folder) in selected
        ]
        schema = StructType([*self.schema, StructField("write", StringType())])
        return read_partitions(self._spark, str(self._root), schema, folders).to(
            self.schema
        )

    def append(
        self, df: DataFrame, progress: int, apart_by: Column | None = None
    ) -> None:
        """Append ``df`` as new files, writing separate files for each value of ``apart_by``."""
        self._commit([*self._live(), *self._write(df, apart_by)], progress)

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame | None,
        progress: int,
        rows_per_file: int = 0,
    ) -> None:
        """Overwrite the given partitions with ``df``, or drop them if ``df`` is ``None``.

        If ``rows_per_file`` is set, ``df`` is written with the caller's partitioning instead of being repartitioned.
        """
        replaced = set(partitions)
        retained_folders = [
            folder
            for folder in self._live()
            if _parse_partition_value(folder) not in replaced
        ]
        self._commit(
            retained_folders
            + ([] if df is None else self._write(df, None, rows_per_file)),
            progress,
        )

    def files_on_disk(self) -> Counter[str]:
        """Count the data files in each partition, including superseded files."""
        return Counter(
            map(
                _parse_partition_value,
                self._root.find(f"{self._column}=*/write=*/part-*"),
            )
        )

    def superseded_folders(self, retention: dt.timedelta = dt.timedelta()) -> list[str]:
        """Return the folders that were not live within the retention period, including uncommitted ones."""
        return [f"{self._root}/{folder}" for folder in self._superseded(retention)]

    def purge(self, retention: dt.timedelta = dt.timedelta()) -> list[str]:
        """Delete the ``superseded_folders`` written by this instance and return the remaining ones.

        Folders from earlier runs are never deleted here; cleaning them up is left to the storage owner.
        """
        superseded = self._superseded(retention)
        remaining_folders = [
            f"{self._root}/{folder}"
            for folder in superseded
            if folder not in self._made
        ]
        self._discard([folder for folder in superseded if folder in self._made])
        return remaining_folders

    def _write(
        self, df: DataFrame, apart_by: Column | None, rows_per_file: int = 0
    ) -> list[str]:
        write_id = uuid.uuid4().hex
        partition_cols = [self._column, "write"]
        label = (
            F.lit(write_id)
            if apart_by is None
            else F.concat_ws("-", F.lit(write_id), apart_by)
        )
        labelled_df = df.withColumn("write", label).to(
            StructType([*self.schema, StructField("write", StringType())])
        )
        existing_paths = set(self._root.find("*"))
        with spread_by(
            labelled_df, () if rows_per_file else partition_cols
        ) as partitioned_df:
            writer = partitioned_df.write.mode("append").option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.partitionBy(partition_cols).parquet(str(self._root))
        new_folders = self._root.find(f"{self._column}=*/write={write_id}*")
        self._made.update(
            new_folders,
            {folder.partition("/")[0] for folder in new_folders} - existing_paths,
        )
        return new_folders

    def _commit(self, folders: list[str], progress: int) -> None:
        commit_name = f"{self._version() + 1:08d}"
        manifest = {
            "progress": progress,
            "time": time.time(),
            "folders": sorted(folders),
        }
        (self._root / f"_manifests/{commit_name}.json").write_bytes(
            json.dumps(manifest).encode()
        )
        (self._root / f"_commits/{commit_name}").touch()

    def _version(self) -> int:
        return max(map(int, (self._root / "_commits").find("[0-9]*")), default=0)

    def _manifest(self, version: int) -> dict:
        if not version:
            return {"progress": None, "time": 0, "folders": []}
        return json.loads((self._root / f"_manifests/{version:08d}.json").read_bytes())

    def _live(self) -> list[str]:
        return self._manifest(self._version())["folders"]

    def _superseded(self, retention: dt.timedelta) -> list[str]:
        referenced = set()
        cutoff = time.time() - retention.total_seconds()
        for manifest in map(self._manifest, range(self._version(), 0, -1)):
            referenced.update(manifest["folders"])
            if not retention or manifest["time"] <= cutoff:
                break
        unreferenced = (
            folder
            for folder in self._root.find(f"{self._column}=*/write=*")
            if folder not in referenced
        )
        # A recently modified folder may belong to a write that has not been committed yet.
        return [
            folder
            for folder in unreferenced
            if not retention or (self._root / folder).modified() <= cutoff
        ]

    def _discard(self, folders: list[str]) -> None:
        for folder in folders:
            (self._root / folder).remove(with_contents=True)
        non_empty_parents = {path.partition("/")[0] for path in self._root.find("*/*")}
        for parent in {
            folder.partition("/")[0] for folder in folders
        } & self._made - non_empty_parents:
            (self._root / parent).remove(with_contents=False)


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[0].partition("=")[2]
