"""Small-file I/O through the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        """List the entry names in this directory. Intended for small directories only."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        return not self.exists() and self._system.rename(temp_path, self._path)


class TemporaryFolder(SharedPath):
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier.

    This is the only kind of path that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/stationflow-{uuid.uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
