"""Table schema and primary key definitions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asc, desc
from pyspark.sql.types import StructType

from keyload.errors import LoadRefused

# Identifiers must start with a letter; a leading underscore is reserved for the loader's internal columns.
IDENTIFIER_PATTERN = r"[^\W\d_]\w*"
# Store type names and Spark synonyms, mapped to canonical Spark type names.
TYPE_ALIASES = {
    "text": "string",
    "varchar": "string",
    "ascii": "string",
    "integer": "int",
    "long": "bigint",
}


def validate_table_name(name: str) -> None:
    if not re.fullmatch(rf"{IDENTIFIER_PATTERN}\.{IDENTIFIER_PATTERN}", name):
        raise LoadRefused(f"a table is named keyspace.table, not {name!r}")


@dataclass(frozen=True)
class TableSpec:
    """The schema of a table with one row per primary key.

    Attributes:
        name: ``keyspace.table``.
        columns: Spark type names by column name in table order, or a ``StructType``.
        partition_key: the columns hashed into the token that determines row placement.
        clustering: the remaining key columns, which order rows within a partition.
        descending: the clustering columns sorted in descending order.
    """

    name: str
    columns: Mapping[str, str]
    partition_key: Sequence[str]
    clustering: Sequence[str] = ()
    descending: Sequence[str] = ()

    def __post_init__(self):
        columns = self.columns
        if isinstance(columns, StructType):
            columns = {field.name: field.dataType.simpleString() for field in columns}
        types = {
            name: TYPE_ALIASES.get(data_type.lower(), data_type.lower())
            for name, data_type in columns.items()
        }
        object.__setattr__(self, "columns", types)
        for attr in ("partition_key", "clustering", "descending"):
            object.__setattr__(self, attr, tuple(getattr(self, attr)))
        self._check()

    def _check(self) -> None:
        validate_table_name(self.name)
        if invalid := [
            name for name in self.columns if not re.fullmatch(IDENTIFIER_PATTERN, name)
        ]:
            raise LoadRefused(
                f"column names are a letter followed by letters, digits or underscores: {invalid}"
            )
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise LoadRefused(f"column names of {self.name} differ only in case")
        if unknown := [name for name in self.key if name not in self.columns]:
            raise LoadRefused(f"key columns {unknown} are not columns of {self.name}")
        if len(set(self.key)) < len(self.key):
            raise LoadRefused(f"the key of {self.name} repeats a column")
        if not set(self.descending) <= set(self.clustering):
            raise LoadRefused("only clustering columns can be descending")

    @property
    def key(self) -> tuple[str, ...]:
        """The primary key columns."""
        return (*self.partition_key, *self.clustering)

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key columns, in table order."""
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def types(self, names: Sequence[str]) -> dict[str, str]:
        return {name: self.columns[name] for name in names}

    def clustering_order(self) -> list[Column]:
        """Return the sort expressions that order rows within a partition."""
        return [
            desc(name) if name in self.descending else asc(name)
            for name in self.clustering
        ]
