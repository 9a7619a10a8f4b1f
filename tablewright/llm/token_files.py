"""Read and write token ids as flat binary files with Elias-Fano encoded document offsets.

A shard file is little-endian and contains, in order:

1. the concatenated token ids of its documents, 16-bit if the vocabulary fits and 32-bit otherwise,
   so that a trainer can memory-map the start of the file as one array;
2. the Elias-Fano encoded start offset of each document, plus the end offset of the last one;
3. the Elias-Fano encoded document ids, relative to the first id;
4. a footer with the first document id, the sizes of the three sections and the token id width.

The Parquet table ``manifest`` lists the shards with their global token offsets. Each task attempt
writes unique file names and only successful attempts are listed, so retries add no duplicates.
"""

from __future__ import annotations

import re
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import elias_fano
from tablewright.llm.columns import utf8_bytes
from tablewright.llm.tasks import (
    WorkerCachedModel,
    build_binary_array,
    blocks,
    chunk_ranges,
)
from tablewright.llm.tokenizing import Tokenizer
from tablewright.operators.ordering import RunningAggregate, with_running_aggregates
from tablewright.sources import storage

MAGIC = b"TOKENS1"
TOKENS_PER_BATCH = 2**20

_FOOTER_FORMAT = "<qQQQB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_SHARD_SCHEMA = "task INT, number INT, file STRING, first_doc_id LONG, last_doc_id LONG, n_tokens LONG"


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to an Arrow filesystem and path."""
    if not re.match(r"\w+:/", uri):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


class ShardReader:
    """Random-access reader for the documents in one shard file. Use it as a context manager."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_file_system(uri)
        self._file = filesystem.open_input_file(path)
        footer = self._file.read_at(
            _FOOTER_BYTES, max(self._file.size() - _FOOTER_BYTES, 0)
        )
        if not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token shard")
        self._first, token_bytes, offset_bytes, doc_id_bytes, width, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._type = np.dtype(f"<u{width}")
        self.bounds = elias_fano.EliasFano(
            self._file.read_at(offset_bytes, token_bytes)
        )
        self._names = elias_fano.EliasFano(
            self._file.read_at(doc_id_bytes, token_bytes + offset_bytes)
        )

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in the shard."""
        return self.tokens(*self.bounds.select(index, index + 2))

    def find(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, or raise ``KeyError``."""
        index = bisect_left(self._names, doc_id - self._first)
        if index == len(self) or self._names[index] != doc_id - self._first:
            raise KeyError(doc_id)
        return self[index]

    def doc_ids(self, start: int, stop: int) -> np.ndarray:
        """Return the document ids in the index range ``[start, stop)``."""
        return self._names.select(start, stop).view(np.int64) + self._first

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``, ignoring document boundaries."""
        width = self._type.itemsize
        data = self._file.read_at(int(stop - start) * width, int(start) * width)
        return np.frombuffer(data, self._type)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: WorkerCachedModel[Tokenizer],
    folder: str,
    end_id: int,
    width: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    batch_iter = blocks(batches)
    for shard_index, first_batch in enumerate(batch_iter):
        filename = f"{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.tokens"
        doc_id_chunks = []
        end_offsets = []
        n_tokens = 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{filename}") as file:
            for batch in chain([first_batch], batch_iter):
                token_ids, offsets = tokenizer.value.encode(batch["text"])
                file.write(
                    np.insert(
                        token_ids.astype(f"<u{width}"), offsets[1:], end_id
                    ).tobytes()
                )
                doc_id_chunks.append(batch["doc_id"].to_numpy().copy())
                end_offsets.append(n_tokens + offsets[1:] + np.arange(1, len(offsets)))
                n_tokens = int(end_offsets[-1][-1])
                if n_tokens >= shard_tokens:
                    break
            doc_ids = np.concatenate(doc_id_chunks)
            index_sections = [
                elias_fano.encode(np.concatenate([[0], *end_offsets])),
                elias_fano.encode((doc_ids - doc_ids[0]).view(np.uint64)),
            ]
            footer = struct.pack(
                _FOOTER_FORMAT,
                doc_ids[0],
                n_tokens * width,
                *map(len, index_sections),
                width,
                MAGIC,
            )
            file.write(b"".join([*index_sections, footer]))
        yield pa.record_batch(
            {
                "task": np.int32([partition_id]),
                "number": np.int32([shard_index]),
                "file": [filename],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_tokens": [n_tokens],
            }
        )


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    end_id: int,
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns the manifest: each shard's ``file``, ``first_doc_id``, ``last_doc_id``, ``n_tokens``
    and ``start``, its global token offset. Each task streams its range partition into shards of
    about ``shard_tokens`` tokens. ``path`` must be accessible to Arrow on the executors and must
    not already contain a manifest.

    NULL or empty text is stored as just ``end_id``. Rows with a duplicate ``doc_id`` are all kept,
    sorted by text. Rows with a NULL ``doc_id`` cannot be ordered and are dropped. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    path = storage.qualify_uri(spark, path)
    if storage.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    write_partition = partial(
        _write_shards,
        tokenizer=WorkerCachedModel(spark, tokenizer),
        folder=f"{path}/shards",
        end_id=end_id,
        width=2 if max(tokenizer.size - 1, end_id) < 2**16 else 4,
        shard_tokens=shard_tokens,
    )
    shards_df = (
        docs.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    offsets_df = with_running_aggregates(
        shards_df, ["task", "number"], end=RunningAggregate("sum", "n_tokens")
    )
    manifest_df = offsets_df.withColumn("start", F.expr("end - n_tokens")).drop(
        "task", "number", "end"
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ShardReader(f"{folder}/{entry['file']}") as shard:
            offsets = shard.bounds.select(0, len(shard) + 1).view(np.int64)
            for start, stop in chunk_ranges(offsets, TOKENS_PER_BATCH):
                batch_offsets = offsets[start : stop + 1]
                token_ids = shard.tokens(batch_offsets[0], batch_offsets[-1]).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "start": entry["start"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": build_binary_array(
                            token_ids, 4 * (batch_offsets - batch_offsets[0])
                        ),
                    }
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each stored document.

    ``ids`` holds the token ids as little-endian uint32 values, including the end-of-document id.
    """
    path = storage.qualify_uri(spark, path)
    manifest_df = spark.read.parquet(f"{path}/manifest").select("file", "start")
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        partial(_read_shards, folder=f"{path}/shards"),
        "doc_id LONG, start LONG, n_tokens LONG, ids BINARY",
    )
