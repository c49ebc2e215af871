"""Folder operations on any file system Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._made_here = self._made_here
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toString()

    def is_local(self) -> bool:
        """Return whether the folder is on a mounted file system, not HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """List the names of the entries in this folder."""
        if not self._files.exists(self._location):
            return []
        statuses = self._files.listStatus(self._location)
        # Fetching one joined string from the JVM is much faster than one Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in joined_paths.split("\n") if path]

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in this folder."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file, which becomes visible to readers atomically."""
        self.write_text(name, "")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file. Fails if the file already exists."""
        stream = self._files.create(self._location.suffix(f"/{name}"), False)
        with closing(stream):
            stream.write(content)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._location.suffix(f"/{name}"))
        with closing(stream):
            return stream.readAllBytes().decode()

    def new_child(self, name: str) -> Folder:
        """Return a not-yet-created subfolder. Only these and their contents can be deleted."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        child = self / name
        child._made_here = True
        return child

    def remove(self) -> None:
        """Recursively delete a folder obtained from ``new_child``."""
        self._require_own()
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark a folder obtained from ``new_child`` for deletion on application exit."""
        self._require_own()
        self._files.deleteOnExit(self._location)

    def _require_own(self) -> None:
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
