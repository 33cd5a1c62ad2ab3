"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename ``source``. If ``target`` is an existing directory, ``source`` is moved into it."""
        return self._hadoop.rename(self._path(source), self._path(target))

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Callers pass only uniquely named directories they created in this run."""
        self._hadoop.delete(self._path(path), True)
