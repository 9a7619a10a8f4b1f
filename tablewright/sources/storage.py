"""File system utilities for any Hadoop URI, using credentials from the Spark configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tablewright.runtime import get_shared_folder

# Glob patterns for the files left by an interrupted write or a saved pipeline.
_SPARK_OUTPUT_PATTERNS = (
    "_temporary",
    "part-[0-9]*",
    "metadata/{_temporary,part-[0-9]*}",
)

_WITHDRAWN = "_WITHDRAWN"


def _resolve(spark: SparkSession, uri: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, including its scheme."""
    fs, path = _resolve(spark, uri)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve(spark, uri)
    return fs.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder holds a completed Spark write that has not been soft-deleted."""
    return exists(spark, f"{folder}/_SUCCESS") and not is_withdrawn(spark, folder)


def withdraw(spark: SparkSession, folder: str) -> None:
    """Mark a folder as soft-deleted until it is overwritten. No files are removed."""
    if exists(spark, folder):
        write_note(spark, f"{folder}/{_WITHDRAWN}")


def is_withdrawn(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has been soft-deleted by ``withdraw``."""
    return exists(spark, f"{folder}/{_WITHDRAWN}")


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters so the URI is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", uri)


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    fs, path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(path) or ()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted URIs under a folder that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list files that Spark ignores because their names start with ``_`` or ``.``.

    Excludes ``_SUCCESS`` markers and the contents of hidden folders.
    """
    hidden_files, prefix = [], ""
    while not prefix or _glob(spark, folder, f"{prefix}*"):
        statuses = _glob(spark, folder, f"{prefix}[_.]*")
        hidden_files += [
            status.getPath().toString() for status in statuses if status.isFile()
        ]
        prefix += "[^_.]*/"
    return sorted(uri for uri in hidden_files if not uri.endswith("/_SUCCESS"))


def read_first_bytes(spark: SparkSession, uri: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, decompressing it based on its extension."""
    fs, path = _resolve(spark, uri)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(path)
    stream = fs.open(path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` unless the folder is missing, empty or earlier Spark output.

    Overwriting deletes a folder's contents first, so this guards against a mistyped path.
    """
    if not exists(spark, folder) or is_complete(spark, folder):
        return
    fs, path = _resolve(spark, folder)
    is_spark_output = any(
        find(spark, folder, pattern) for pattern in _SPARK_OUTPUT_PATTERNS
    )
    if not is_spark_output and len(fs.listStatus(path)):
        raise FileExistsError(
            f"{folder} holds other files than the output of an earlier run"
        )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, failing if the target already exists."""
    fs, path = _resolve(spark, source)
    if exists(spark, target) or not fs.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


class ManagedFolder:
    """A folder created by the current run. The library only ever deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.name = f"{purpose}-{uuid.uuid4().hex}"
        self.uri = f"{parent}/{self.name}"
        self._system, self._path = _resolve(spark, self.uri)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = ManagedFolder(spark, get_shared_folder(spark), purpose)
    try:
        yield folder.uri
    finally:
        folder.remove()


def write_note(spark: SparkSession, uri: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    fs, path = _resolve(spark, uri)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_text_file(spark: SparkSession, uri: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, path = _resolve(spark, uri)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
