"""File system helpers for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def absolute(self) -> str:
        """Return the fully qualified path, as Spark's file readers and writers resolve it."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or ``[]`` if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        if not entries:
            return []
        # Format the listing as "{path,path}" in the JVM to avoid one Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:])

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self / name)

    def publish_as(self, target: HadoopPath) -> None:
        """Commit a completed write by renaming this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} was published by another writer")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir.path

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[str]:
        """Like :meth:`temporary_folder`, but delete the directory when the context exits."""
        temp_dir = HadoopPath(self.spark, self.temporary_folder(prefix))
        try:
            yield temp_dir.path
        finally:
            self._fs.delete(temp_dir._path, True)
            self._fs.cancelDeleteOnExit(temp_dir._path)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
