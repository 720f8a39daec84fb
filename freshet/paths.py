"""Path utilities for the cluster's shared Hadoop-compatible file system."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Object stores that implement rename as a copy, so readers could see a partially moved directory.
_NON_ATOMIC_RENAME_SCHEMES = {
    "cos",
    "gs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
}


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration.

    This class only handles listings and small JSON metadata files. Spark reads and writes the data.
    """

    def __init__(self, spark: SparkSession, path: str | HadoopPath):
        self._text = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        return child

    @property
    def _path(self):
        return self._path_class(self._text)

    def qualified(self) -> HadoopPath:
        """Return the fully qualified absolute path, including its scheme."""
        qualified_path = copy.copy(self)
        qualified_path._text = self._fs.makeQualified(self._path).toString()
        return qualified_path

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def is_partitioned(self) -> bool:
        """Return whether this directory has Hive-style `column=value` partitions."""
        return len(self._fs.globStatus((self / "*=*")._path) or ()) > 0

    def make_folder(self) -> HadoopPath:
        self._fs.mkdirs(self._path)
        return self

    def unique_child(self, prefix: str) -> HadoopPath:
        """Return a child path that is unique across runs."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def make_scratch_folder(self, prefix: str) -> HadoopPath:
        """Create a unique subdirectory that is deleted when the application exits."""
        scratch_dir = self.unique_child(prefix).make_folder()
        self._fs.deleteOnExit(scratch_dir._path)
        return scratch_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[HadoopPath]:
        """Create a unique subdirectory that is deleted when the context exits."""
        temp_dir = self.unique_child(prefix).make_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def remove_empty_folder(self) -> None:
        """Delete an empty directory created by this run. Fails if the directory is not empty."""
        self._fs.delete(self._path, False)

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding hidden entries as Spark does."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def skipped_files(self, parent_hidden: bool = False) -> Iterator[tuple[str, bool]]:
        """Recursively yield `(path, is_hidden)` for each file that Spark's readers skip.

        A file is skipped if it is hidden, is inside a hidden directory, or is empty.
        """
        for status in self._fs.listStatus(self._path):
            name = status.getPath().getName()
            is_hidden = parent_hidden or name.startswith(("_", "."))
            if status.isDirectory():
                yield from (self / name).skipped_files(is_hidden)
            elif is_hidden or not status.getLen():
                yield status.getPath().toString(), is_hidden

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this directory and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, target: HadoopPath) -> None:
        """Atomically rename this path to `target`, which must not exist yet."""
        if urlsplit(str(target.qualified())).scheme in _NON_ATOMIC_RENAME_SCHEMES:
            raise OSError(f"{target} is on a store without atomic renames")
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_note(self, name: str) -> Any:
        """Read the JSON file `name` in this directory, or return None if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            return None
        stream = self._fs.open(file_path._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Atomically write a JSON file to this directory. Fails if the file already exists."""
        temp_path = self.unique_child("_draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_path.move_to(self / name)
