"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens. Each prefix therefore has exactly one valid last token: the
one that ends there and is compatible with the last token of the preceding prefix. A table of these
tokens, built left to right, stores the encoding of every prefix. Appending only adds entries, and
an edit only changes entries from the edit offset until they converge with the previous ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.columns import utf8_bytes
from tablewright.llm.pieces import PreTokenizer
from tablewright.llm.tasks import (
    WorkerCachedModel,
    build_binary_array,
    blocks,
    flatten_binary_array,
)
from tablewright.llm.tokenizing import Tokenizer, parse_ranks, word_starts

PAIR_CACHE_SIZE = 340_000

# Sentinel for the last token of the empty prefix.
START = -1

_NO_MERGE = sys.maxsize

# ``word_starts`` classifies each byte using that byte and the three preceding ones.
_CUT_CONTEXT = 3


class BytePairCodec(Tokenizer):
    """BPE codec backed by a rank file. Produces the same ids as lowest-rank-first merging."""

    def __init__(self, path: str | Path) -> None:
        super().__init__(path)
        self._split = PreTokenizer()

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from token bytes to token id."""
        ranks = parse_ranks(self._content)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        return ranks

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        """Mapping from token id to token bytes."""
        return {START: b""} | {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def longest(self) -> int:
        """Maximum token length in bytes."""
        return max(map(len, self.ranks))

    @cached_property
    def size(self) -> int:
        return max(self.tokens) + 1

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        matcher.make_automaton()
        return matcher

    @cached_property
    def _verdicts(self) -> dict[int, bool]:
        return {}

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(map(self.tokens.get, range(self.size)), pa.large_binary())

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether encoding two tokens' concatenated bytes yields the same tokens."""
        get_rank = self.ranks.get
        first = self.tokens[left]
        second = self.tokens[right]
        data = first + second
        parts = [data[i : i + 1] for i in range(len(data))]
        merge_ranks = [
            get_rank(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) != _NO_MERGE:
            i = merge_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del merge_ranks[i]
            if i:
                merge_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(merge_ranks):
                merge_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts == ([first, second] if first else [second])

    def extend(self, data: bytes | bytearray, last_tokens: list[int]) -> None:
        """Extend the prefix table in place so that entry n is the last token of ``data[:n]``."""
        pair_cache = self._verdicts
        vocab_size = self.size
        end = len(last_tokens)
        scan_start = max(end - self.longest, 0)
        target_pos = end - scan_start - 1
        for pos, (token, length) in self._matcher.iter(
            data[scan_start:].decode("latin-1")
        ):
            if pos == target_pos:
                prev_token = last_tokens[end - length]
                valid = pair_cache.get(pair_key := prev_token * vocab_size + token)
                if valid is None:
                    if len(pair_cache) >= PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    valid = pair_cache[pair_key] = self._may_follow(prev_token, token)
                if valid:
                    last_tokens.append(token)
                    end += 1
                    target_pos += 1

    def trace(self, last_tokens: Sequence[int], end: int) -> list[int]:
        """Backtrack through the prefix table to get the token ids of the first ``end`` bytes."""
        ids, tokens = [], self.tokens
        while end:
            ids.append(last_tokens[end])
            end -= len(tokens[last_tokens[end]])
        return ids[::-1]

    def encode_text(self, text: str) -> list[int]:
        """Pre-tokenize the text and encode each piece. Pieces in the vocabulary are not split."""
        ids = []
        for piece in map(str.encode, self._split(text)):
            if piece in self.ranks:
                ids.append(self.ranks[piece])
            else:
                self.extend(piece, last_tokens := [START])
                ids += self.trace(last_tokens, len(piece))
        return ids

    def _encode_each(self, texts: list[str]) -> Iterable[Sequence[int]]:
        return map(self.encode_text, texts)

    def decode(self, ids: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids into concatenated bytes and the offsets of the token boundaries."""
        token_bytes = self._spellings.take(ids)
        if token_bytes.null_count:
            raise IndexError("an id is missing or not in the vocabulary")
        return flatten_binary_array(token_bytes)

    def edit(
        self, ids: np.ndarray, start: int, stop: int, replacement: bytes
    ) -> np.ndarray:
        """Return the token ids after replacing the byte range ``[start, stop)``.

        Only the words affected by the edit are re-encoded.
        """
        data, offsets = self.decode(ids)
        start = min(max(start, 0), len(data))
        stop = min(max(stop, start), len(data))
        word_offsets = np.flatnonzero(word_starts(data))
        left = word_offsets[word_offsets < start].max(initial=0)
        right = word_offsets[word_offsets >= stop + _CUT_CONTEXT].min(initial=len(data))
        edited_span = (
            data[left:start].tobytes() + replacement + data[stop:right].tobytes()
        )
        new_ids = np.array(
            self.encode_text(edited_span.decode(errors="replace")), ids.dtype
        )
        token_start, token_stop = np.searchsorted(offsets, [left, right])
        return np.concatenate([ids[:token_start], new_ids, ids[token_stop:]])


class PrefixTable:
    """Incremental BPE encoding of a mutable byte string, without pre-tokenization."""

    def __init__(self, codec: BytePairCodec, data: bytes = b"") -> None:
        self._codec = codec
        self._data = bytearray()
        self._last = [START]
        self.append(data)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the first ``length`` bytes (all bytes by default)."""
        return self._codec.trace(
            self._last, len(self._data) if length is None else length
        )

    def append(self, data: bytes) -> None:
        """Append bytes in time independent of the existing length."""
        self._data += data
        self._codec.extend(self._data, self._last)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace a byte range and return the number of table entries computed."""
        tail = self._data[stop:]
        old_entries = self._last[stop + 1 :]
        max_token_len = self._codec.longest
        del self._data[start:], self._last[start + 1 :]
        self.append(data)
        offset = 0
        while offset < len(tail):
            self.append(tail[offset : offset + max_token_len])
            offset += max_token_len
            # Stop on convergence: an entry depends on at most ``max_token_len`` preceding entries.
            if (
                self._last[-max_token_len:]
                == old_entries[offset - max_token_len : offset]
            ):
                break
        self._data += tail[offset:]
        self._last += old_entries[offset:]
        return len(data) + min(offset, len(tail))


def _encoded(
    batches: Iterator[pa.RecordBatch],
    codec: WorkerCachedModel[BytePairCodec],
    packed: bool,
    decoded: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        ids, offsets = codec.value.encode(batch["text"])
        columns = {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
        if packed:
            columns["ids"] = build_binary_array(
                ids.astype("<u4", copy=False), 4 * offsets
            )
        else:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
        if decoded:
            data, byte_offsets = codec.value.decode(ids)
            columns["decoded"] = build_binary_array(data, byte_offsets[offsets])
            columns["lossless"] = pc.equal(columns["decoded"], batch["text"])
        yield pa.record_batch(columns)


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary column of little-endian uint32 values if ``packed`` is set.
    If ``decoded`` is set, the same pass adds the decoded bytes as ``decoded`` and a ``lossless``
    flag indicating whether they match the original text.

    NULL or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, including those with a NULL or duplicate ``doc_id``. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    schema = f"doc_id LONG, n_tokens LONG, ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return docs.select(
        F.col("doc_id").cast("long"), utf8_bytes().alias("text")
    ).mapInArrow(
        partial(
            _encoded,
            codec=WorkerCachedModel(docs.sparkSession, codec),
            packed=packed,
            decoded=decoded,
        ),
        f"{schema}, decoded BINARY, lossless BOOLEAN" if decoded else schema,
    )


def _drop_null_ids(ids: Column) -> Column:
    return F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")


def decode_ids(spark: SparkSession, codec: BytePairCodec, ids: Column) -> Column:
    """Decode an array of token ids to bytes. NULLs are skipped; unknown ids raise an error."""
    cached_codec = WorkerCachedModel(spark, codec)

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        data, byte_offsets = cached_codec.value.decode(arrays.flatten())
        offsets = arrays.offsets.to_numpy()
        return build_binary_array(data, byte_offsets[offsets - offsets[0]])

    return decode(_drop_null_ids(ids))


def edit_ids(
    spark: SparkSession,
    codec: BytePairCodec,
    ids: Column,
    start: Column,
    stop: Column,
    replacement: Column,
) -> Column:
    """Return the token ids after replacing the byte range ``[start, stop)`` with ``replacement``.

    Offsets are zero-based and clamped to the text. A NULL ``start`` appends, a NULL ``stop``
    deletes nothing, and a NULL ``replacement`` inserts nothing.
    """
    cached_codec = WorkerCachedModel(spark, codec)

    @F.arrow_udf("array<int>")
    def edit(
        arrays: pa.Array, starts: pa.Array, stops: pa.Array, replacements: pa.Array
    ) -> pa.Array:
        rows = zip(
            arrays, starts.to_pylist(), stops.to_pylist(), replacements.to_pylist()
        )
        edited = [
            cached_codec.value.edit(old_ids.values.to_numpy(), *edit_args)
            for old_ids, *edit_args in rows
        ]
        return pa.array(edited, pa.list_(pa.int32()))

    return edit(
        _drop_null_ids(ids),
        F.coalesce(start, F.lit(sys.maxsize)),
        F.coalesce(stop, F.lit(0)),
        F.coalesce(replacement.cast("binary"), F.lit(b"")),
    )
