"""Path utilities for any file system that Spark supports: local, HDFS or object storage."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


class FileEntry(NamedTuple):
    """File metadata from a directory listing. ``modified`` is in epoch milliseconds."""

    path: str
    length: int
    modified: int


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, join_path(self.path, name))

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in listings."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def files(self) -> Iterator[FileEntry]:
        """Recursively yield all files under this directory, including hidden files."""
        fs, path = self._resolve()
        for status in fs.listStatus(path):
            child_path = status.getPath().toString()
            if status.isDirectory():
                yield from Location(self.spark, child_path).files()
            else:
                yield FileEntry(
                    child_path, status.getLen(), status.getModificationTime()
                )

    def move_to(self, destination: "Location") -> None:
        fs, path = self._resolve()
        if not fs.rename(path, destination._resolve()[1]):
            raise OSError(f"{self.path} could not be moved to {destination.path}.")

    def require_only_output(self, file_format: str) -> None:
        """Raise ``FileExistsError`` if an overwrite would delete anything but previous output."""
        output_pattern = (
            rf"part-.*\.{file_format}|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*"
        )
        unexpected = [
            name
            for name in self.child_names()
            if not re.fullmatch(output_pattern, name)
        ]
        if unexpected and not (
            self.is_file() and self.path.endswith(f".{file_format}")
        ):
            raise FileExistsError(
                f"{self.path} holds {unexpected[0]}, so it will not be replaced."
            )

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def new_work_folder(self, prefix: str) -> "WorkFolder":
        """Create a uniquely named subdirectory."""
        folder = WorkFolder(self.spark, join_path(self.path, f"{prefix}-{uuid4().hex}"))
        folder.make_folder()
        return folder


class WorkFolder(Location):
    """A working directory created by this run. No other location type supports deletion."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


@dataclass(frozen=True)
class ProgressMarker:
    """A marker file that lets later runs detect an operation that started but did not finish."""

    file: Location

    @contextmanager
    def in_progress(self) -> Iterator[None]:
        self.file.write_text("started")
        yield
        self.file.write_text("finished")

    def is_unfinished(self) -> bool:
        return self.file.exists() and self.file.read_text() != "finished"


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON entries. The latest complete entry is the current state.

    Entries are immutable, so updates appear atomic to readers on any file system, even if the
    writer fails mid-write.
    """

    folder: Location

    def latest(self) -> dict | None:
        for name in reversed(self.folder.child_names()):
            with suppress(json.JSONDecodeError):
                return json.loads((self.folder / name).read_text())
        return None

    def append(self, entry: dict) -> None:
        names = self.folder.child_names()
        sequence_number = int(names[-1].removesuffix(".json")) + 1 if names else 0
        (self.folder / f"{sequence_number:012}.json").write_text(json.dumps(entry))
