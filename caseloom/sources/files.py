"""File listing and small text file I/O on any file system Spark is configured for."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or glob on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._open()
        return fs.exists(path)

    def matches(self) -> list["Location"]:
        """List this glob's matches in lexicographic order, excluding paths Spark treats as hidden."""
        fs, pattern = self._open()
        paths = sorted(
            status.getPath().toString() for status in fs.globStatus(pattern) or ()
        )
        locations = (Location(self.spark, path) for path in paths)
        return [match for match in locations if not match.name.startswith(("_", "."))]

    def last_match(self) -> "Location | None":
        """Return the last match in sort order, without fetching the others from the JVM."""
        fs, pattern = self._open()
        statuses = fs.globStatus(pattern)
        return (
            Location(self.spark, statuses[-1].getPath().toString())
            if statuses
            else None
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def stamp(self) -> tuple[int, int]:
        """Return the total size and modification time, for change detection."""
        fs, path = self._open()
        return self.size(), fs.getFileStatus(path).getModificationTime()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        fs, path = self._open()
        temp_path = path.getParent().suffix(f"/_draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.path)

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
