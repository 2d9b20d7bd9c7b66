"""Naming rules for steps, views and columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_ALLOWED_IN_VIEW_NAME = "[^A-Za-z0-9_]"


def view_name(step_name: str) -> str:
    """Sanitize a step name for use as a view name: `Step One` becomes `Step_One`."""
    return re.sub(_NOT_ALLOWED_IN_VIEW_NAME, "_", step_name)


def to_view_name(step_name: Column) -> Column:
    """Sanitize a column of step names using the same rule as `view_name`."""
    return F.regexp_replace(step_name, _NOT_ALLOWED_IN_VIEW_NAME, "_")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def quoted(name: str) -> str:
    """Quote a SQL identifier so that spaces, dots, backticks and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def disambiguate_names(names: Sequence[str]) -> list[str]:
    """Suffix names that collide case-insensitively: `label, Label` becomes `label, Label_2`."""
    declared = {name.lower() for name in names}
    assigned: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in assigned or (
            suffix > 1 and candidate.lower() in declared
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        assigned[candidate.lower()] = candidate
    return list(assigned.values())
