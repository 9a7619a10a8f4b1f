"""Suffix array construction using bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
Suffixes are initially bucketed by their first few bytes, and each has a pointer to its bucket. A
bucket is refined by sorting it on the pointers at a later offset. The refined pointers become the
sort keys for the next iteration, so the sorted prefix length doubles each time.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.tasks import run_starts

GRAM = 4

# Bytes are encoded as 1 to 256 in sort keys, so the end-of-data sentinel (0) sorts first.
_SYMBOL_BITS = 9


def sort_suffixes(
    data: np.ndarray, depth: int | None = None, group_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a byte array and each suffix's bucket pointer.

    Suffixes are compared on their first ``depth`` bytes, or in full if it is None. A pointer is the
    bucket's start index in the suffix array, so two suffixes share a pointer if and only if they
    compare equal. ``group_ids`` assigns each byte an id below 2**27, used as the primary sort key.
    """
    size = len(data)
    depth = size if depth is None else depth
    sorted_depth = min(GRAM, depth)
    symbols = np.append(data.astype(np.int16) + 1, np.zeros(sorted_depth, np.int16))
    keys = np.zeros(size, np.int64) if group_ids is None else group_ids.astype(np.int64)
    for offset in range(sorted_depth):
        keys = keys << _SYMBOL_BITS | symbols[offset : offset + size]

    # The extra pointer is a sentinel for the empty suffix, which sorts before all others.
    suffix_array = np.arange(size)
    pointers = np.full(size + 1, -1, np.int32)
    positions = np.arange(size)
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[positions[sort_order]]
        is_bucket_start = run_starts(keys[sort_order])
        suffix_array[positions] = suffixes
        bucket_starts = np.maximum.accumulate(positions * is_bucket_start)
        pointers[suffixes] = bucket_starts
        if sorted_depth >= depth:
            break
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        offset = min(sorted_depth, depth - sorted_depth)
        next_pointers = pointers.take(suffixes[is_tied] + offset, mode="clip")
        positions = positions[is_tied]
        keys = bucket_starts[is_tied] * (size + 1) + next_pointers
        sorted_depth = sorted_depth + offset
    return suffix_array, pointers[:size]
