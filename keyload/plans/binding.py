"""Mapping from input file fields to table columns."""

from __future__ import annotations

import datetime
import decimal
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import IntEnum
from fractions import Fraction

from keyload.errors import LoadRefused
from keyload.functions.convert import BUILTIN_CONVERSIONS, Conversion, Converter
from keyload.functions.split import POSITIONAL, READERS
from keyload.plans.spec import TableSpec

# Allowed Python types for a constant, by column type.
CONSTANT_TYPES = {
    "int": (int,),
    "bigint": (int,),
    "float": (int, float),
    "double": (int, float),
    "string": (str,),
    "boolean": (bool,),
    "binary": (bytes,),
    "decimal": (int, decimal.Decimal),
    "date": (datetime.date,),
    "timestamp": (datetime.datetime,),
    "timestamp_ntz": (datetime.datetime,),
}
INTEGER_RANGES = {"int": range(-(2**31), 2**31), "bigint": range(-(2**63), 2**63)}


class Action(IntEnum):
    """The operation a record applies to its row. Records at the same position are applied in this order.

    Inserts and updates are both upserts: they set the bound columns, preserve the others and create missing rows.
    """

    INSERT = 0
    UPDATE = 1
    DELETE = 2


@dataclass(frozen=True)
class Binding:
    """Maps field ``i`` of each line to ``columns[i]`` of ``table``. Validated on construction.

    Attributes:
        sep: the field separator, any single character except a line terminator.
        reader: ``"positional"`` keeps empty fields in place; ``"collapse"`` drops them.
        action: an upsert binds the full primary key. A delete binds the partition key and any leading clustering
            columns, and matches all rows with that key prefix.
        constants: values by column, applied to every record without consuming a field. ``None`` clears the column.
        converters: conversions by column. They override the built-in ones or handle types that have none.
        ignore_extra_fields: ignore extra trailing fields instead of rejecting the line.
    """

    table: TableSpec
    columns: Sequence[str]
    sep: str = ","
    reader: str = POSITIONAL
    action: Action = Action.INSERT
    constants: Mapping[str, object] = field(default_factory=dict)
    converters: Mapping[str, Converter | Conversion] = field(default_factory=dict)
    ignore_extra_fields: bool = False

    def __post_init__(self):
        object.__setattr__(self, "columns", tuple(self.columns))
        validate_format(self.sep, self.reader)
        self._check_columns()
        self._check_key()
        self._check_types()

    @property
    def bound(self) -> tuple[str, ...]:
        """All columns populated by a field or a constant."""
        return (*self.columns, *self.constants)

    @property
    def key(self) -> tuple[str, ...]:
        """The bound key columns: the full primary key, or a prefix of it for a multi-row delete."""
        return tuple(name for name in self.table.key if name in self.bound)

    @property
    def ddl(self) -> str:
        """The record schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}"
            for name, data_type in self.table.types(self.bound).items()
        )

    def for_table(self, spec: TableSpec) -> Binding:
        """Return a copy bound to a stored table's ``spec``, which must match ``table`` except for column order."""
        if spec != self.table:
            raise LoadRefused(
                f"the files are bound to {self.table}, but the table is {spec}"
            )
        return replace(self, table=spec)

    def converter(self, column: str) -> Converter:
        conversion = (
            self.converters.get(column)
            or BUILTIN_CONVERSIONS[self.table.columns[column]]
        )
        return (
            conversion if isinstance(conversion, Converter) else Converter(conversion)
        )

    def _check_columns(self) -> None:
        if not self.columns:
            raise LoadRefused("bind at least one column")
        if unknown := [name for name in self.bound if name not in self.table.columns]:
            raise LoadRefused(f"{self.table.name} has no columns {unknown}")
        if duplicates := sorted(
            {name for name in self.bound if self.bound.count(name) > 1}
        ):
            raise LoadRefused(f"columns {duplicates} are bound more than once")
        if unused := [name for name in self.converters if name not in self.columns]:
            raise LoadRefused(
                f"converters are given for columns {unused}, which no field feeds"
            )

    def _check_key(self) -> None:
        required = self.table.key
        if self.action == Action.DELETE:
            required = required[: max(len(self.bound), len(self.table.partition_key))]
            if extra := [name for name in self.bound if name not in required]:
                raise LoadRefused(
                    f"a delete binds only leading key columns, not {extra}"
                )
        if missing := [name for name in required if name not in self.bound]:
            raise LoadRefused(f"key columns {missing} are not bound")

    def _check_types(self) -> None:
        for name, data_type in self.table.types(self.columns).items():
            if name not in self.converters and data_type not in BUILTIN_CONVERSIONS:
                raise LoadRefused(
                    f"column {name} has type {data_type}, which needs a converter"
                )
        for name, value in self.constants.items():
            if (value is None and name in self.table.key) or (
                value == "" and name in self.table.partition_key
            ):
                raise LoadRefused(f"key column {name} cannot be the constant {value!r}")
            if value is not None and not matches_column_type(
                value, self.table.columns[name]
            ):
                raise LoadRefused(
                    f"constant {value!r} does not fit column {name} of type {self.table.columns[name]}"
                )


def matches_column_type(value: object, data_type: str) -> bool:
    """Return whether a Python value is valid for a column of ``data_type``."""
    if type(value) not in CONSTANT_TYPES.get(data_type.partition("(")[0], ()):
        return False
    if decimal_match := re.fullmatch(r"decimal\(([0-9]+), *([0-9]+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        unscaled = Fraction(value) * 10 ** scale if math.isfinite(value) else None
        return (
            unscaled is not None
            and unscaled.denominator == 1
            and abs(unscaled) < 10**precision
        )
    return data_type not in INTEGER_RANGES or value in INTEGER_RANGES[data_type]


def validate_format(sep: str, reader: str = POSITIONAL) -> None:
    """Raise :class:`LoadRefused` if the separator or reader is unsupported."""
    if not isinstance(sep, str) or len(sep) != 1 or sep in "\r\n":
        raise LoadRefused(
            f"the separator must be one character and no line end, not {sep!r}"
        )
    if reader not in READERS:
        raise LoadRefused(f"the reader must be {' or '.join(READERS)}, not {reader!r}")
