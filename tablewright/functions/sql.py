"""Helpers for building Spark SQL expression strings.

Operators on wide tables emit hundreds of expressions. A SQL string needs one JVM call per
expression instead of one per operator, which keeps planning time flat.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

_SAFE_LITERAL_PATTERN = re.compile(r"[\w :/.-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, even if it contains dots, brackets or backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Return a DOUBLE literal that round-trips to exactly ``value``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return a STRING literal for ``value``.

    Strings with special characters are hex-encoded, so they parse the same regardless of the
    session's escaping and variable substitution settings.
    """
    return (
        f"'{value}'"
        if _SAFE_LITERAL_PATTERN.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def array(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def finite_or_null(expression: str) -> str:
    """Return SQL that casts the expression to DOUBLE and replaces NaN and infinities with NULL."""
    value = f"double({expression})"
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"
