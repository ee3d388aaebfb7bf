"""File system utilities for any storage accessible to the Spark session."""

import copy
import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A file or folder, accessed with the same Hadoop client and credentials as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._new_path(path)
        self._fs = unqualified_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(unqualified_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme, without URL encoding."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def child(self, name: str) -> "StoragePath":
        """Resolve ``name`` against this folder, reusing the same Hadoop client."""
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether this folder is missing or has no entries."""
        return (
            not self.exists() or not self._fs.listStatusIterator(self._path).hasNext()
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "StoragePath") -> None:
        """Move this file or folder to ``target`` on the same file system. Fails if it exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    @contextmanager
    def scratch_folder(self) -> Iterator["StoragePath"]:
        """Create a temporary subfolder, hidden from readers and deleted when the context exits."""
        scratch = self.child(f"_scratch-{uuid.uuid4().hex}")
        scratch.make_folder()
        try:
            yield scratch
        finally:
            self._fs.delete(scratch._path, True)

    def remove_on_exit(self) -> None:
        """Delete this folder when the application exits. Use only on scratch folders it created."""
        self._fs.deleteOnExit(self._path)

    def glob(self, pattern: str) -> Iterator[str]:
        """Yield the names of entries under this folder matching ``pattern``, in reverse path order."""
        matches = self._fs.globStatus(
            self._new_path(f"{escape_glob(str(self))}/{pattern}")
        )
        for status in reversed(matches or ()):
            yield status.getPath().getName()

    def contains(self, pattern: str) -> bool:
        return next(self.glob(pattern), None) is not None

    def opens_with_pyarrow(self) -> bool:
        """Return whether this is a folder that Python workers can access directly with PyArrow."""
        try:
            filesystem, path = fs.FileSystem.from_uri(self.uri)
            return filesystem.get_file_info(path).type == fs.FileType.Directory
        except (pa.ArrowException, OSError):
            return False

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically write ``text`` to a new file."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))


class Journal:
    """An append-only log of small JSON documents in a folder, versioned from 1. Appends are atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = StoragePath(spark, folder)
        self._seen = 0

    def latest(self) -> dict[str, Any] | None:
        """Return the latest document, including its ``version``, or None if the log is empty."""
        version = self.latest_version()
        return json.loads(self._file(version).read_text()) if version else None

    def add(self, document: Mapping[str, Any]) -> None:
        version = self.latest_version() + 1
        self._file(version).create_text(json.dumps({**document, "version": version}))

    def latest_version(self) -> int:
        """Return the latest version, listing the folder once and then probing only for newer ones."""
        if not self._seen:
            self._seen = int(
                next(self._folder.glob("[0-9]*.json"), "0").removesuffix(".json")
            )
        while self._file(self._seen + 1).exists():
            self._seen += 1
        return self._seen

    def _file(self, version: int) -> StoragePath:
        return self._folder.child(f"{version:010}.json")
