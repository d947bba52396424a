"""Path utilities and a JSON journal for any Hadoop-compatible file system."""

import json
from collections.abc import Collection, Iterator
from typing import Any
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


def plain_path(uri: str) -> str:
    """Normalize and percent-decode a file URI, since Spark reports paths in several forms."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> "Location":
        """Return this location with a fully qualified path, normalized by ``plain_path``."""
        uri = self._files.makeQualified(self._path).toUri().toString()
        return Location(self.spark, plain_path(uri))

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self, pattern: str) -> int:
        """Count the entries under this directory that match a glob pattern."""
        return len(self._files.globStatus((self / pattern)._path) or ())

    def all_but(self, excluded_paths: Collection[str]) -> Iterator["Location"]:
        """Yield the minimal set of locations covering all data here except ``excluded_paths``.

        Only ancestor directories of the excluded paths are listed.
        """
        if self.path in excluded_paths:
            return
        if excluded_descendants := {
            path for path in excluded_paths if path.startswith(f"{self.path}/")
        }:
            for name in self.names():
                if not name.startswith(("_", ".")):
                    yield from (self / name).all_but(excluded_descendants)
        else:
            yield self

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A directory with a unique random name. The library deletes no other kind of directory."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_all_but(self, paths_to_keep: Collection[str]) -> None:
        """Delete all data in the directory except ``paths_to_keep``."""
        for location in self.all_but(paths_to_keep):
            self._files.delete(location._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)


class Journal:
    """An append-only log of numbered, immutable JSON records, each written atomically."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._length = 0

    def __len__(self) -> int:
        """Count records by exponential search from the cached length, which suits long journals."""
        length, step = self._length, 1
        while step:
            if self._file(length + step).exists():
                length, step = length + step, step * 2
            else:
                step //= 2
        self._length = length
        return length

    def record(self, sequence_no: int) -> dict[str, Any]:
        """Return the record with the given 1-based sequence number."""
        return json.loads(self._file(sequence_no).read_text())

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first."""
        return [self.record(sequence_no) for sequence_no in range(1, len(self) + 1)]

    def latest(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if the journal is empty."""
        length = len(self)
        return self.record(length) if length else {}

    def add(self, record: dict[str, Any], sequence_no: int | None = None) -> None:
        """Append a record. Raises ``FileExistsError`` if another writer used ``sequence_no``."""
        temp_file = self.folder / f"{uuid4().hex}.draft"
        temp_file.write_text(json.dumps(record, default=str))
        temp_file.move_to(self._file(sequence_no or len(self) + 1))

    def _file(self, sequence_no: int) -> Location:
        return self.folder / f"{sequence_no:08d}.json"
