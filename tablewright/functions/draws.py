"""Deterministic pseudorandom numbers derived from a seed and a row's key columns.

Unlike ``rand``, they do not depend on partitioning or row order, so a retried task or a rerun on
another cluster produces the same values. The functions return SQL expression strings; different
``salt`` values give independent random streams for the same seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from tablewright.functions import sql

_MANTISSA_BITS = 53


def random_bits(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Return SQL for 64 pseudorandom bits as a BIGINT."""
    return (
        f"xxhash64({sql.text(f'{salt}:{seed}')}, {', '.join(map(sql.quote, key_cols))})"
    )


def uniform(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Return SQL for a uniform sample from [0, 1)."""
    mantissa = f"shiftrightunsigned({random_bits(key_cols, seed, salt)}, {64 - _MANTISSA_BITS})"
    return f"({mantissa} * {sql.number(2.0**-_MANTISSA_BITS)})"


def normal(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Return SQL for a standard normal sample, using the Box-Muller transform."""
    radius = f"sqrt(-2 * ln(1 - {uniform(key_cols, seed, salt + ':radius')}))"
    return f"({radius} * cos(2 * pi() * {uniform(key_cols, seed, salt + ':angle')}))"
