"""Reference implementations of the plans in plain DuckDB SQL, not optimized for scale.

`NAME.sql` implements the plan of that name and reads the input tables as views. Within a file,
`{{other}}` includes `other.sql`, and `{{other: a; b}}` also substitutes its `$1` and `$2`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)(?::(.+?))?\}\}")


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a SQL reference implementation."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def render_sql(name: str, *arguments: str) -> str:
    """Render a SQL statement, substituting arguments and recursively expanding includes."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", argument.strip())
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_sql(match[1], *(match[2] or '').split(';'))})", sql
    )
