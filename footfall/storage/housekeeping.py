"""Discovery of superseded table data that is eligible for cleanup."""

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from footfall.storage.partitioned import PartitionedTable
from footfall.storage.paths import HadoopPath
from footfall.storage.versioned import VersionedTable


def superseded_folders(
    spark: SparkSession, store_path: str, retention: dt.timedelta
) -> list[str]:
    """List superseded directories that are past the retention period, across all tables in a job's store."""
    root = HadoopPath(spark, store_path)
    superseded_dirs = []
    for commits_dir in (
        match for depth in range(3) for match in root.find("*/" * depth + "_commits")
    ):
        table_dir = root / commits_dir.removesuffix("_commits")
        if (table_dir / "_manifests").exists():
            superseded_dirs += PartitionedTable(
                spark, str(table_dir), StructType(), column="*"
            ).superseded_folders(retention)
        else:
            superseded_dirs += VersionedTable(
                spark, str(table_dir), StructType()
            ).superseded_folders(retention)
    return superseded_dirs
