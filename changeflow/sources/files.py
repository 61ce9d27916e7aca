"""Helpers for small metadata files and file streams on any file system configured in Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, a file stream ignores files more than a week older than the latest one it has seen.
_UNLIMITED_FILE_AGE = "1000000d"
TEMP_PREFIX = "temporary-"


class Folder:
    """A Hadoop file system directory that may not exist yet. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._new_path(path)).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._new_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in ascending order."""
        matches = (
            self._fs.globStatus(self._new_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return [
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by staging it and then renaming it."""
        staged_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(staged_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staged_name, f"{self.path}/{name}")

    def move(self, name: str, path: str) -> None:
        """Move a file or subdirectory to a new path on the same file system."""
        target = self._new_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{path} was written by someone else")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path and delete it on exit."""
        subfolder = self._child(f"{TEMP_PREFIX}{uuid.uuid4().hex}")
        self._fs.mkdirs(subfolder)
        try:
            yield subfolder.toString()
        finally:
            self._fs.delete(subfolder, True)

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader with no file age limit.

    Micro-batches are capped by ``max_files`` if set, otherwise by ``max_bytes``.
    """
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so the text is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)
