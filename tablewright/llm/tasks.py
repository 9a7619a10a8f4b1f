"""Utilities for passing models and size-bounded batches of text to Python tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")

CHUNK_BYTES = 2**19

_MAX_UTF8_CHAR_BYTES = 4


class WorkerCachedModel(Generic[Value]):
    """A broadcast model that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Value:
        """The process-local copy of the model, deserialized on first access."""
        cache = self._box.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache.pop("packed"))
        return cache["unpacked"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only once no task needs the model."""
        self._box.destroy()


def chunk_text(text: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Split UTF-8 text into chunks of at most ``size`` bytes, at whitespace where possible."""
    start = 0
    while len(text) - start > size:
        limit = start + size
        stop = max(text.rfind(separator, start, limit) for separator in b" \t\n\r") + 1
        if not stop:
            candidates = range(limit, limit - _MAX_UTF8_CHAR_BYTES, -1)
            stop = next((pos for pos in candidates if text[pos] & 0xC0 != 0x80), limit)
        yield text[start:stop]
        start = stop
    yield text[start:]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat data and offsets; the inverse of ``flatten_binary_array``.

    ``offsets`` are in bytes regardless of the dtype of ``data``.
    """
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def blocks(
    batches: Iterable[pa.RecordBatch], col_name: str = "text", size: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a binary column holds at most ``size`` bytes or one oversized value."""
    for batch in filter(len, batches):
        for start, stop in chunk_ranges(flatten_binary_array(batch[col_name])[1], size):
            yield batch.slice(start, stop - start)


def chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive items that span at most ``size`` or one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield start, stop
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows.

    Rows with the same key are never split across tables.
    """
    pending: list[pa.RecordBatch] = []
    rows_since_flush = 0
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            pending.append(batch.slice(start, target_rows))
            rows_since_flush += len(pending[-1])
            if rows_since_flush >= target_rows:
                table = pa.Table.from_batches(pending)
                keys = table[key].to_numpy()
                last_group_start = int(np.searchsorted(keys, keys[-1]))
                if last_group_start:
                    yield table.slice(0, last_group_start)
                pending = table.slice(last_group_start).to_batches()
                rows_since_flush = 0
    if pending:
        yield pa.Table.from_batches(pending)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]
