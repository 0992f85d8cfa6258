"""Directory operations and atomic writes on any Hadoop-compatible file system.

Output is staged under a hidden name and then renamed, so the file system must support atomic
directory renames, as HDFS, POSIX mounts and object stores with a hierarchical namespace do.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def absolute_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._handle).toString()

    def create(self) -> None:
        self._files.mkdirs(self._handle)

    def new_temporary(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.create()
        self._files.deleteOnExit(folder._handle)
        return folder

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or ``[]`` if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, because one Py4J call per entry is slow for large listings.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._handle)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._handle).getLength()

    def rename(self, target: "Folder") -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file in the directory."""
        stream = self._files.open((self / name)._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in the directory."""
        stream = self._files.create((self / name)._handle, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a new hidden staging directory, which is deleted on exit unless it was renamed."""
        staging_root = self / f".draft-{uuid.uuid4().hex}"
        try:
            yield staging_root / "content"
        finally:
            self._files.delete(staging_root._handle, True)

    @contextmanager
    def edition(self, name: str) -> Iterator[str]:
        """Yield a staging path and publish it as the subdirectory ``name`` on success.

        Any previous version with that name is moved to ``_replaced``.
        """
        with self.draft() as staging_dir:
            yield staging_dir.path
            target = self / name
            if target.exists():
                backup_dir = self / "_replaced"
                backup_dir.create()
                target.rename(backup_dir / f"{name}-{uuid.uuid4().hex}")
            staging_dir.rename(target)
