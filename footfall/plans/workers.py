"""Environment setup for Python workers on the executors."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH``, in case it is neither installed nor in ``--py-files``."""
    source_root = str(Path(__file__).absolute().parents[2])
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if source_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, source_root]))
