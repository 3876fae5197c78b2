"""Working folders on shared storage that all executors can access and that survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession


def working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory.

    Lazily evaluated results keep reading from it, so cleanup is left to that directory's retention policy.
    """
    return f"{_shared_root(spark).rstrip('/')}/footfall/{prefix}-{uuid.uuid4().hex}"


def generate_temp_table_name(prefix: str) -> str:
    """Return a unique name for a catalog table stored in a working folder."""
    return f"footfall_{prefix}_{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="footfall-")
