"""File operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work wherever Spark itself can read and write.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

CONCURRENT_CALLS = 16


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Entry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    modified_ms: int
    size: int


class ManagedFolder:
    """A directory created by this run. Nothing else can be deleted through this module."""

    def __init__(self, system: Any, location: Any) -> None:
        if system.exists(location) or not system.mkdirs(location):
            raise FileExistsError(f"Could not create {location} as a new folder")
        self._system = system
        self._location = location

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._location)


class FileStore:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def each_exists(self, paths: Iterable[str]) -> list[bool]:
        """Check concurrently whether each path exists."""
        with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
            return list(pool.map(self.exists, paths))

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute form of ``path``."""
        return self._system.makeQualified(self._path(path)).depth()

    def entries(self, directory: str) -> list[Entry]:
        """List a directory's direct children, if it exists, skipping names that Spark hides."""
        statuses = self._list(directory)
        return sorted(
            Entry(name, status.getModificationTime(), status.getLen())
            for name, status in statuses
        )

    def names(self, directory: str) -> list[str]:
        """Return the names of a directory's ``entries``."""
        return sorted(name for name, _ in self._list(directory))

    def _list(self, directory: str) -> Iterator[tuple[str, Any]]:
        if self.exists(directory):
            for status in self._system.listStatus(self._path(directory)):
                name = status.getPath().getName()
                if not name.startswith((".", "_")):
                    yield name, status

    def create_folder(self, path: str) -> ManagedFolder:
        """Create a directory, failing if it already exists."""
        return ManagedFolder(self._system, self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        if self.move_all({source: target}):
            raise FileExistsError(target)

    def move_all(self, targets: Mapping[str, str]) -> list[str]:
        """Move each source to its target, and return those skipped because the target exists."""
        for parent_dir in {target.rpartition("/")[0] for target in targets.values()}:
            self._system.mkdirs(self._path(parent_dir))
        with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
            results = list(pool.map(self.move_if_free, targets, targets.values()))
        return [
            source for source, moved in zip(targets, results, strict=True) if not moved
        ]

    def move_if_free(self, source: str, target: str) -> bool:
        """Move a file or directory unless the target exists. The target's parent must exist."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            return False
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")
        return True

    def update_all(self, replacements: Mapping[str, str]) -> None:
        """Overwrite each file with its replacement, concurrently."""
        with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
            list(pool.map(self.update, replacements, replacements.values()))

    def update(self, path: str, replacement_path: str) -> None:
        """Overwrite ``path`` by renaming the fully written file at ``replacement_path``."""
        file_context, rename_options = self._overwriting
        file_context.rename(
            self._path(replacement_path), self._path(path), rename_options
        )

    @cached_property
    def _overwriting(self) -> tuple[Any, Any]:
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        fs = self._system
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        return hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()), options

    def read_text(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        return self.read_bytes(path).decode() if self.exists(path) else None

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file using ``write_bytes``."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. A new file becomes visible only once it is fully written."""
        write_path = path if self.exists(path) else f"{path}.draft"
        stream = self._system.create(self._path(write_path), True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if write_path != path:
            self.move(write_path, path)
