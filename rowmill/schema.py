"""Schemas and row templates declared as lists of column names, types and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmill.functions.casts import lenient_cast
from rowmill.functions.types import resolve_data_type


class Schema:
    """Ordered column names and types, used to cast strings to typed columns.

    Raises ValueError if the lists differ in length or are empty, a name is missing or duplicated
    (case-insensitively), or a type is unsupported.
    """

    def __init__(self, names: Sequence[str], type_names: Sequence[str]) -> None:
        if len(names) != len(type_names):
            raise ValueError(f"{len(names)} column names but {len(type_names)} types")
        if not names:
            raise ValueError("a schema needs at least one column")
        if None in names:
            raise ValueError("every column needs a name")
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(
                f"column names must differ by more than case: {list(names)}"
            )
        self.names = tuple(names)
        self.data_types = tuple(map(self._resolve, names, type_names))

    @staticmethod
    def _resolve(name: str, type_name: str) -> str:
        data_type = resolve_data_type(type_name)
        if data_type is None:
            raise ValueError(f"column {name!r} has the unsupported type {type_name!r}")
        return data_type

    @staticmethod
    def of(columns: dict[str, str]) -> Schema:
        """Create a schema from a mapping of column name to type name."""
        return Schema(list(columns), list(columns.values()))

    def by_name(self, cells: Column) -> list[Column]:
        """Extract typed columns from a map or struct of strings. Missing keys yield null."""
        return self.convert([cells[name] for name in self.names])

    def by_position(self, values: Column) -> list[Column]:
        """Extract typed columns from a string array, padding with nulls or truncating to fit."""
        return self.convert([F.get(values, index) for index in range(len(self.names))])

    def convert(self, string_exprs: Sequence[Column]) -> list[Column]:
        """Cast one string expression per column to its declared type."""
        return [
            lenient_cast(expr, data_type).alias(name)
            for expr, name, data_type in zip(
                string_exprs, self.names, self.data_types, strict=True
            )
        ]


class Template(Schema):
    """A schema with one constant string per column, defining the row that a step repeats."""

    def __init__(
        self,
        names: Sequence[str],
        type_names: Sequence[str],
        values: Sequence[str | None],
    ) -> None:
        super().__init__(names, type_names)
        if len(values) != len(names):
            raise ValueError(f"{len(names)} column names but {len(values)} values")
        self.values = tuple(values)

    def constants(self) -> list[Column]:
        """Return the typed values. Spark constant-folds the casts, so there is no per-row cost."""
        return self.convert([F.lit(value).cast("string") for value in self.values])
