"""File operations that the DataFrame API does not cover, implemented with the Hadoop FileSystem API."""

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths under this folder that match a glob pattern."""
        matches = self._system.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching base name in sort order, or None, without fetching the others from the JVM."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._new_path(self.path))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently across nodes and for non-Hadoop readers."""
        return (
            self._system.makeQualified(self._new_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.draft")
        target_path = self._child(name)
        stream = self._system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.path}/{name} was written by another job in the meantime"
            )

    def temporary_child(self, name: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        child_path = self._child(name)
        if self._system.exists(child_path):
            raise FileExistsError(f"{self.path}/{name} exists already")
        self._system.mkdirs(child_path)
        self._system.deleteOnExit(child_path)
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
