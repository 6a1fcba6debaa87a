"""File and directory operations on any Hadoop-compatible file system."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

T = TypeVar("T")

_MOST_THREADS, _PATHS_PER_THREAD = 16, 32

# Name prefix for the files and directories that this process creates and may later delete.
_RUN_ID = uuid4().hex[:12]


def process_scoped_name(label: str) -> str:
    """Return a file or directory name prefixed with this process's run ID."""
    return f"{_RUN_ID}-{label}"


def generate_unique_name(label: str) -> str:
    """Return a process-scoped name with a unique suffix."""
    return process_scoped_name(f"{label}-{uuid4().hex[:12]}")


def is_own(path: str) -> bool:
    """Return whether this process created the file or directory, based on its name prefix."""
    return path.rpartition("/")[2].startswith(process_scoped_name(""))


def map_paths(operation: Callable[[str], T], paths: Sequence[str]) -> list[T]:
    """Apply a file operation to each path. Calls are I/O-bound, so large batches use a thread pool."""
    num_threads = min(_MOST_THREADS, len(paths) // _PATHS_PER_THREAD)
    if num_threads < 2:
        return list(map(operation, paths))
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(operation, paths))


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, rel_path: str = "") -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{rel_path}" if rel_path else self.location

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def exists(self, rel_path: str = "") -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._resolve(rel_path))

    def is_file(self) -> bool:
        """Return whether the location is a single file rather than a directory."""
        return self._fs.isFile(self._resolve(""))

    def create(self, rel_path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._resolve(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return sorted entry names, excluding those hidden from Spark. A missing directory is treated as empty."""
        return sorted(self._entries(rel_path))

    def sizes(self, rel_path: str = "") -> dict[str, int]:
        """Return the size in bytes of each entry listed by ``names``."""
        return {
            name: status.getLen() for name, status in self._entries(rel_path).items()
        }

    def total_size(self, rel_path: str) -> int:
        """Return the recursive size of a directory in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._resolve(rel_path)).getLength()
            if self.exists(rel_path)
            else 0
        )

    def move(self, source: str, target: str) -> None:
        """Rename an entry to a path that must not exist. A missing source is a no-op, so retries are idempotent."""
        source_path = self._resolve(source)
        target_path = self._resolve(target)
        if not self._fs.exists(source_path):
            return
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(source_path, target_path):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def read_text(self, rel_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Atomically write a new, small UTF-8 file."""
        self.write_bytes(rel_path, text.encode())

    def write_bytes(self, rel_path: str, content: bytes) -> None:
        """Atomically write a new, small file by renaming a temporary file."""
        parent, separator, _ = rel_path.rpartition("/")
        temp_path = f"{parent}{separator}_{generate_unique_name('draft')}"
        stream = self._fs.create(self._resolve(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, rel_path)

    def remove_own(self, rel_path: str) -> None:
        """Recursively delete a path created by this process. Raise ``ValueError`` for any other path."""
        self._fs.delete(self._resolve_own(rel_path), True)

    def remove_own_at_exit(self, rel_path: str) -> None:
        """Register a path created by this process for deletion on application exit."""
        self._fs.deleteOnExit(self._resolve_own(rel_path))

    def _entries(self, rel_path: str) -> dict:
        dir_path = self._resolve(rel_path)
        statuses = self._fs.listStatus(dir_path) if self._fs.exists(dir_path) else []
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }

    def _resolve(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))

    def _resolve_own(self, rel_path: str):
        if not is_own(rel_path):
            raise ValueError(f"{self.path(rel_path)} was not made by this run")
        return self._resolve(rel_path)
