"""Paths on any file system that Spark can access: HDFS, an object store or a shared mount."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A ``pathlib``-style wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def modified(self) -> float:
        """Return the modification time in seconds since the Unix epoch."""
        return self._fs.getFileStatus(self._path).getModificationTime() / 1000

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if this folder does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path, glob_filter)
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern such as ``*/part-*``, relative to this folder."""
        escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))
        hadoop = getattr(
            self._spark._jvm, "org.apache.spark.deploy.SparkHadoopUtil"
        ).get()
        # Fetch all paths in a single JVM call.
        listing = hadoop.globPath(
            self._fs, HadoopPath(self._spark, f"{escaped}/{pattern}")._path
        ).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in listing.splitlines()
        )

    def read_bytes(self, max_bytes: int = (1 << 31) - 1) -> bytes:
        """Read up to ``max_bytes`` into memory. Intended for small files or the start of a large one."""
        with closing(self._fs.open(self._path)) as source:
            return bytes(source.readNBytes(max_bytes))

    def write_bytes(
        self, content: bytes, followed_by: Iterable[HadoopPath] = (), skip: int = 0
    ) -> None:
        """Write ``content``, then append each file in ``followed_by`` without its first ``skip`` bytes.

        Appended files are streamed through a fixed-size buffer.
        """
        copy_bytes = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._path)) as target:
            target.write(content)
            for file in followed_by:
                with closing(file._fs.open(file._path)) as source:
                    source.readNBytes(skip)
                    copy_bytes(source, target, 1 << 20)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file. Creation is atomic, so the file is safe to use as a marker."""
        self._fs.create(self._path).close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename a file or folder. May overwrite an existing file, but never a folder."""
        if target.is_folder():
            raise IsADirectoryError(str(target))
        if not target.exists():
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"could not move {self} to {target}")
            return
        # Only FileContext can rename over an existing file.
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path, target._path, options)

    def remove(self, with_contents: bool) -> None:
        """Delete a folder. Callers must only delete folders they created in the current run."""
        self._fs.delete(self._path, with_contents)

    @contextmanager
    def staging_folder(self) -> Iterator[HadoopPath]:
        """Yield a new hidden staging subfolder and delete it on exit."""
        staging = self / f".staging-{uuid.uuid4().hex}"
        staging.make_folder()
        try:
            yield staging
        finally:
            staging.remove(with_contents=True)
