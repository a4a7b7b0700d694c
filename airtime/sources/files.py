"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system resolved from its path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        return self._system.isDirectory(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def make_temporary(self) -> "TemporaryFolder":
        """Create a temporary subdirectory with a unique random name."""
        return TemporaryFolder(self._system, self._child(f"airtime-{uuid.uuid4().hex}"))


class TemporaryFolder:
    """A temporary directory owned by this run, deleted by ``discard`` or when the application exits."""

    def __init__(self, fs, path):
        self._system, self._path = fs, path
        self.uri = path.toString()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
