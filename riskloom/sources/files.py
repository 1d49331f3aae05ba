"""Minimal file system helpers, built on the Hadoop FileSystem API to support any URI scheme."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The directory's normalized, fully qualified URI."""
        return self._system.makeQualified(self._at()).toString()

    @property
    def is_file(self) -> bool:
        """Whether the path points to a file."""
        return self._system.isFile(self._at())

    def has(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists. Defaults to checking the directory itself."""
        return self._system.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not (self._system.isDirectory(self._at()) and self.has(subdir)):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._at(f"{name}/../.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")


class ManagedPaths:
    """Tracks the paths it creates under a parent directory. Only this instance may delete them."""

    def __init__(self, parent: Folder) -> None:
        self._parent = parent
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Generate and track a unique directory name under the parent."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def create_text(self, name: str, content: str) -> None:
        """Create and track a small text file; see ``Folder.create_text``."""
        self._parent.create_text(name, content)
        self._made.add(name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staging directory from ``new`` to ``name``, which must not already exist."""
        parent, fs = self._parent, self._parent._system
        fs.mkdirs(parent._at(name).getParent())
        if parent.has(name) or not fs.rename(
            parent._at(staging_name), parent._at(name)
        ):
            raise FileExistsError(f"{parent.path}/{name}")

    def remove_if_own(self, name: str) -> bool:
        """Delete ``name`` if this instance created it or its top-level directory.

        Returns whether the delete was issued.
        """
        if self._made.isdisjoint((name, name.split("/")[0])) or ".." in name.split("/"):
            return False
        self._parent._system.delete(self._parent._at(name), True)
        self._made.discard(name)
        return True
