"""Independent reference implementations of the queries in DuckDB SQL.

Each query's SQL is in a file of the same name in the ``sql`` directory next to its code, and references
dataset tables by name. ``$name`` inlines the named file as a subquery, and ``$name(column)`` also
substitutes ``column`` for ``$1`` in that file.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


def names() -> Collection[str]:
    return _files().keys()


def statement(name: str) -> str:
    """Return the SQL for ``name`` with all includes expanded."""

    def expand_include(match: re.Match) -> str:
        return (
            "(\n" + statement(match["name"]).replace("$1", match["column"] or "") + ")"
        )

    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$(?P<name>[a-z_]+)(?:\((?P<column>[\w$]+)\))?", expand_include, template
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
