"""Table specifications: data types, constraints, defaults and keys.

Parquet enforces no constraints, so they are declared here and enforced by jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType

from nutriweave.functions.convert import ISO_DATE


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its validation rules.

    Attributes:
        required: Whether nulls and empty strings are rejected.
        max_length: Maximum string length in code points.
        minimum, maximum: Inclusive bounds for numeric values.
        default: Value used when a row is written without this column.
        lenient: Whether unparseable values become null instead of rejecting the row.
        date_formats: Accepted date formats.
        convert: Custom conversion from string to the column's type, overriding the default.
    """

    name: str
    dtype: DataType
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    default: object = None
    lenient: bool = False
    date_formats: tuple[str, ...] = (ISO_DATE,)
    convert: Callable[[Column], Column] | None = None

    @property
    def quoted(self) -> str:
        """The column name as a backtick-quoted SQL identifier."""
        return "`" + self.name.replace("`", "``") + "`"

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, StringType)


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, ordered columns and optional primary key.

    Loads sort the data by `sorted_by`, so lookups on those columns can skip most files.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.dtype) for column in self.columns]
        )

    def extended(self, *columns: ColumnSpec) -> TableSpec:
        """Return a copy with `columns` appended."""
        return replace(self, columns=(*self.columns, *columns))

    def shaped_like(self, schema: StructType) -> TableSpec:
        """Return a copy with the columns and types of `schema`, preserving existing defaults."""
        defaults = {column.name: column.default for column in self.columns}
        columns = (
            ColumnSpec(f.name, f.dataType, default=defaults.get(f.name)) for f in schema
        )
        return replace(self, columns=tuple(columns))

    def with_text(self, *names: str) -> TableSpec:
        """Return a copy with the named columns redefined as unconstrained raw strings."""
        columns = tuple(
            ColumnSpec(column.name, StringType()) if column.name in names else column
            for column in self.columns
        )
        return replace(self, columns=columns)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `child.column` to `parent.parent_column`, shown as `label` in reports."""

    label: str
    child: str
    column: str
    parent: str
    parent_column: str


class TableProvider(Protocol):
    """Interface for looking up tables by name, such as a dict of DataFrames or a warehouse."""

    def __getitem__(self, name: str, /) -> DataFrame: ...
