"""Reference SQL definitions of the queries.

Each package keeps its definitions in its ``sql`` folder. They are written for DuckDB and favor
clarity over scalability, so they document each result and serve as an independent test oracle.
A definition can include another with a ``${name}`` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load the named SQL definition, expanded so that it references only source tables."""
    return expand_definitions(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the named definition as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", statement
    )
