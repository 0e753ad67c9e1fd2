"""File operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = location
        self._root = self._path_class(location)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str):
        return self._path_class(f"{self._location}/{name}")

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern))
        if not statuses:
            return []
        # A JVM call costs more than listing a file, so fetch all paths as a single string: {a,b,c}.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        base_path = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{listing[1:-1]}".split(f",{base_path}/")[1:])

    def has_any(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._path(pattern)))

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._files.makeQualified(self._root).depth()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def touch(self, name: str) -> None:
        self._files.create(self._path(name)).close()

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._path(name))

    def write(self, name: str, content: bytes) -> None:
        """Write a new file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.partial"
        with closing(self._files.create(self._path(temp_name))) as stream:
            stream.write(content)
        if self.exists(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"Could not add {name} to {self._location}")

    def read(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_written(self, name: str, text: str) -> str:
        """Write `text` to a small file unless it already exists, and return the file's contents."""
        if not self.exists(name):
            self.write(name, text.encode())
        return self.read(name)

    def delete_on_exit(self) -> None:
        """Create the folder and mark it for deletion on application exit. Use only with a new, unique path."""
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def keep(self) -> None:
        """Undo `delete_on_exit`."""
        self._files.cancelDeleteOnExit(self._root)

    def delete(self) -> None:
        """Delete the folder now, but only if this application marked it with `delete_on_exit`."""
        if self._files.cancelDeleteOnExit(self._root):
            self._files.delete(self._root, True)
