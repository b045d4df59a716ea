"""Path utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one string, because a Py4J call per entry would be slow for large directories.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.path} to {target.path}.")


class ManagedDirectory(HadoopPath):
    """A new directory owned by the current run. A run may only delete directories that it owns."""

    def __init__(self, parent: HadoopPath, name: str):
        super().__init__(parent.spark, (parent / name).path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory, which must already exist, for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
