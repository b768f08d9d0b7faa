"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A file system path accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def find(self, pattern: str, skip: int = 0) -> list[str]:
        """Return the sorted relative paths that match a glob pattern, omitting the first `skip`."""
        statuses = self._glob(pattern)
        return [self._relative(statuses[index]) for index in range(skip, len(statuses))]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern, keyed by relative path."""
        return {
            self._relative(status): status.getLen() for status in self._glob(pattern)
        }

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this folder, failing if it already exists."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.location} to {target.location}")

    def _glob(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []

    def _relative(self, status) -> str:
        return status.getPath().toString()[len(self.location) + 1 :]


class TemporaryFolder(Folder):
    """A uniquely named folder, created on initialization and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
