"""A versioned commit log that tracks which Parquet directories make up a table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Any

from pyspark.sql import SparkSession

from tablewright.sources import storage


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state. Commit 0 is the empty table."""

    number: int = 0
    state: Mapping[str, Any] = field(default_factory=dict)


class CommitLog:
    """A single-writer transaction log for atomic, idempotent table updates.

    Each attempt writes to a unique data directory, which becomes visible only once a commit
    references it. A commit is a small JSON file published by a rename. Its file name includes a
    hash of the batch ID, so a job that fails at any point can safely retry the same batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = storage.qualify_uri(spark, path)
        self._notes = f"{self._path}/commits"
        self._own: dict[str, storage.ManagedFolder] = {}

    def latest(self) -> Commit:
        """Return the latest commit, or commit 0 if the log is empty."""
        commit_files = storage.find(self._spark, self._notes, "*.json")
        if not commit_files:
            return Commit()
        return Commit(
            **json.loads(storage.read_small_text_file(self._spark, commit_files[-1]))
        )

    def holds(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        return bool(
            storage.find(self._spark, self._notes, f"*-{_hash_batch_id(batch_id)}.json")
        )

    def new_folder(self) -> str:
        """Allocate a unique data directory and return its path relative to the table root."""
        managed_folder = storage.ManagedFolder(self._spark, self._path, "data")
        self._own[folder := f"{managed_folder.name}/rows"] = managed_folder
        return folder

    def expire(self, active_folders: Collection[str]) -> list[str]:
        """Delete the data directories allocated by this instance that are not in ``active_folders``.

        Returns the URIs of unreferenced directories left by other runs, which are never deleted.
        """
        for folder in set(self._own).difference(active_folders):
            self._own.pop(folder).remove()
        data_uris = storage.find(self._spark, self._path, "data-*/rows")
        return [uri for uri in data_uris if not uri.endswith(tuple(active_folders))]

    def location(self, folder: str) -> str:
        """Return the URI of a data directory."""
        return f"{self._path}/{folder}"

    def commit(
        self, parent: Commit, state: Mapping[str, Any], batch_id: str | None = None
    ) -> Commit:
        """Commit ``state`` on top of ``parent``; fail if ``parent`` is no longer the latest commit."""
        if self.latest().number != parent.number:
            raise RuntimeError(f"another writer has changed {self._path}")
        new_commit = Commit(parent.number + 1, state)
        temp_path = f"{self._notes}/{uuid.uuid4().hex}.draft"
        storage.write_note(self._spark, temp_path, json.dumps(vars(new_commit)))
        suffix = "upkeep" if batch_id is None else _hash_batch_id(batch_id)
        storage.rename(
            self._spark,
            temp_path,
            f"{self._notes}/{new_commit.number:010}-{suffix}.json",
        )
        return new_commit


def _hash_batch_id(batch_id: str) -> str:
    return sha256(batch_id.encode()).hexdigest()[:32]
