"""Load the DuckDB SQL equivalents of the queries and job steps."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+/\w+) \}\}")


def load_equivalent_sql(function: Callable) -> str:
    """Load ``<function name>.sql`` from the directory of the function's module.

    Each ``{{ package/name }}`` include expands to that file under ``plans`` as a subquery.
    """
    return _load(Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql"))


def _load(path: Path) -> str:
    def expand_include(include: re.Match) -> str:
        return f"(\n{_load(Path(__file__).parent / f'{include[1]}.sql')})"

    return _INCLUDE_PATTERN.sub(expand_include, path.read_text(encoding="utf-8"))
