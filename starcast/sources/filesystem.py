"""File and directory operations on any shared storage, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(self._path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def name_count(self) -> int:
        """Count the directory's entries. This is much faster than fetching them with `names`."""
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_empty(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class ManagedDirectory(Location):
    """A directory created by this process, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)
