"""File system utilities for operations other than reading and writing tables."""

import io
import json
import posixpath
import zipfile
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from sirenlog.errors import StorageConflict
from sirenlog.session import checkpoint_root

_LIBRARY = Path(__file__).parent
_LIBRARY_ARCHIVE = "sirenlog-tasks.zip"


class Folder:
    """A folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/") or "/"
        self._java_class = partial(getattr, spark._jvm)
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str = ""):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the entry `name` (by default, the folder itself) exists."""
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entry names in this folder or subfolder `name`; empty if it is missing."""
        if not self.exists(name):
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
        statuses = self._system.listStatus(self._at(name))
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._java_class("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        return sorted(
            posixpath.basename(path) for path in joined_paths.split("\0") if path
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def read_note(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, overwriting any existing file."""
        stream = self._system.create(self._at(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, payload: dict) -> None:
        """Write a small JSON file, overwriting any existing file."""
        self.write_bytes(name, json.dumps(payload).encode())

    def publish_note(self, name: str, payload: dict) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_note(temp_name, payload)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `StorageConflict` if `new_name` exists or the rename fails."""
        self._system.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise StorageConflict(f"another job has already written {self / new_name}")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return self / name


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path on shared storage, deleted when the application exits."""
    return f"{Folder(spark, checkpoint_root(spark)).make_temporary('sirenlog')}/{name}"


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once, for jobs whose tasks run its Python code."""
    sc = spark.sparkContext
    if _LIBRARY.is_dir() and not any(
        name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _LIBRARY.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_LIBRARY.parent)), source.read_bytes()
                )
        folder = Folder(spark, scratch_path(spark, "library"))
        folder.write_bytes(_LIBRARY_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder / _LIBRARY_ARCHIVE)
