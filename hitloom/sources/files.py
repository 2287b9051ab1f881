"""Basic file operations on any Spark-supported file system, via the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Location:
    """A path to a file or directory, which may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def count(self) -> int:
        """Return the number of entries in this directory."""
        return len(self._entries())

    def create(self, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise RuntimeError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def _entries(self):
        return (
            self._system.listStatus(self._path)
            if self._system.exists(self._path)
            else []
        )
