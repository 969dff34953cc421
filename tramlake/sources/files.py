"""Metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def path_of(self, name: str) -> str:
        """Return the full path of ``name`` for use with Spark readers and writers."""
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._file_system.exists(self._resolve(name))

    def is_folder(self, name: str = "") -> bool:
        """Return whether ``name`` is a folder. The path must exist."""
        return self._file_system.getFileStatus(self._resolve(name)).isDirectory()

    def scheme(self) -> str:
        """Return the file system's URI scheme, such as ``file``, ``hdfs`` or ``s3a``."""
        return self._file_system.getUri().getScheme()

    def children(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden names in a subfolder, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = self._file_system.listStatus(self._resolve(name))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def first_line(self, name: str = "") -> str:
        """Return the first non-blank line of a UTF-8 file, or an empty string if there is none."""
        java_io = self._jvm.java.io
        stream_reader = java_io.InputStreamReader(
            self._file_system.open(self._resolve(name)), "UTF-8"
        )
        with closing(java_io.BufferedReader(stream_reader)) as reader:
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), ""
            )

    def create(self, name: str, line: str) -> None:
        """Write a new one-line file. Fail if the file already exists."""
        with closing(self._file_system.create(self._resolve(name), False)) as stream:
            stream.write(f"{line}\n".encode())

    def rename(self, name: str, new_name: str) -> bool:
        """Rename in a single operation unless ``new_name`` exists. Return whether it succeeded."""
        if self.exists(new_name):
            return False
        target = self._resolve(new_name)
        self._file_system.mkdirs(target.getParent())
        return self._file_system.rename(self._resolve(name), target)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path_of(name))
