"""Hadoop FileSystem operations that the DataFrame API does not expose."""

import uuid

from pyspark.sql import SparkSession

# Zstandard halves the size of tables dominated by hex keys and is as fast as Snappy. _SUCCESS
# markers are disabled because nothing here depends on them.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Directories created by this process. Paths outside them are never deleted.
_owned_directories: set[str] = set()


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden directory entry, keyed and sorted by name."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        sizes = sorted(
            (status.getPath().getName(), status.getLen()) for status in statuses
        )
        return {name: size for name, size in sizes if not name.startswith(("_", "."))}

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        return list(self.sizes())

    def last_match(self) -> "Location | None":
        """Treat this path as a glob pattern and return the last match by name, or None if nothing matches."""
        matches = self._files.globStatus(self._path)
        return (
            Location(self._spark, matches[-1].getPath().toString()) if matches else None
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. It must not already exist."""
        temp_file = Location(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, raising `FileExistsError` if the target exists."""
        if target.exists():
            raise FileExistsError(target._path.toString())
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not create {target._path.toString()}")

    def remove_if_own(self) -> bool:
        """Delete this path if it is at or under a `UniqueDirectory` this process owns. Return whether it was owned."""
        segments = self.uri().split("/")
        if _owned_directories.isdisjoint(
            "/".join(segments[:length]) for length in range(len(segments) + 1)
        ):
            return False
        self._files.delete(self._path, True)
        _owned_directories.discard("/".join(segments))
        return True


class UniqueDirectory(Location):
    """A uniquely named directory owned by this process."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        _owned_directories.add(self.uri())


class TemporaryDirectory(UniqueDirectory):
    """A unique directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, f"tripmill-{label}-")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._files.cancelDeleteOnExit(self._path)
        self.remove_if_own()
