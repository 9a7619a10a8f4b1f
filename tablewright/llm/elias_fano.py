"""Elias-Fano encoding of non-decreasing sequences, with random access to the encoded data.

Encoding n integers up to u takes about 2 + log2(u / n) bits each. The low bits are stored verbatim
and the high bits in unary: value i sets bit ``(value >> low_bits) + i`` of the upper bit vector.
Sampling the position of every 256th set bit allows reading any value without decoding earlier ones.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE_INTERVAL = 256

# The upper bit vector uses at most three bits per value, and sampled positions must fit in 32 bits.
MAX_NUMBERS = 2**30

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values, count = np.asarray(values, np.uint64), len(values)
    if count > MAX_NUMBERS or (values[1:] < values[:-1]).any():
        raise ValueError(f"expected at most {MAX_NUMBERS} numbers in ascending order")
    if not count:
        return struct.pack(_HEADER_FORMAT, 0, 0)
    low_bits = max((int(values[-1]) // count).bit_length() - 1, 0)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
    lower = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
    set_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    upper = np.zeros(set_positions[-1] + 1, bool)
    upper[set_positions] = True
    parts = [
        set_positions[::SAMPLE_INTERVAL].astype("<u4"),
        np.packbits(lower),
        np.packbits(upper),
    ]
    return struct.pack(_HEADER_FORMAT, count, low_bits) + b"".join(
        part.tobytes() for part in parts
    )


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)])[start % 8 :][
        : stop - start
    ]


class EliasFano:
    """Random-access reader for an Elias-Fano encoded sequence."""

    def __init__(self, code: bytes) -> None:
        self._count, self._low_bits = struct.unpack_from(_HEADER_FORMAT, code)
        body = np.frombuffer(code, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        sizes = [
            4 * -(-self._count // SAMPLE_INTERVAL),
            -(-self._count * self._low_bits // 8),
        ]
        samples, self._lower, self._upper = np.split(body, np.cumsum(sizes))
        self._samples = samples.view("<u4")

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"places {start} to {stop} of {self._count}")
        if start == stop:
            return np.empty(0, np.uint64)
        start_bit = int(self._samples[start // SAMPLE_INTERVAL])
        next_sample = -(-stop // SAMPLE_INTERVAL)
        stop_bit = (
            int(self._samples[next_sample])
            if next_sample < len(self._samples)
            else 8 * len(self._upper)
        )
        set_positions = start_bit + np.flatnonzero(
            _bits(self._upper, start_bit, stop_bit)
        )
        high = set_positions[start % SAMPLE_INTERVAL :][: stop - start] - np.arange(
            start, stop
        )
        width = self._low_bits
        low = _bits(self._lower, start * width, stop * width).reshape(
            stop - start, width
        )
        powers_of_two = np.uint64(1) << np.arange(width, dtype=np.uint64)
        return high.astype(np.uint64) << np.uint64(width) | low @ powers_of_two
