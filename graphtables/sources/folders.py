"""Path operations on any file system that Spark supports (HDFS, object stores, local)."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for use on any node and outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the qualified path for Spark readers, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Only use if the caller created it in this run."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if `path` is missing, so it is not mistaken for empty input."""
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"input {path} does not exist")
