"""Normalizes inserts, updates and deletes to a common schema, regardless of their source files and bindings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, transform

from keyload.functions.convert import BUILTIN_CONVERSIONS, Conversion, Converter
from keyload.operators.records import (
    POSITION,
    validate_lines,
    to_column_value,
    with_record,
)
from keyload.plans.binding import Action, Binding
from keyload.plans.spec import TableSpec

ACTION_COLUMN = "_action"
SETS_COLUMN = "_sets"
WRITES_COLUMN = "_writes"
POSITION_TYPE = "struct<file_id: bigint, line_no: bigint>"

IS_DELETE = f"{ACTION_COLUMN} = {Action.DELETE}"


class ChangeKind(NamedTuple):
    """A change's action and the columns it provides values for."""

    action: int
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ChangeCounts:
    """The total number of changes and the number of range deletes, which specify only a key prefix."""

    n_changes: int = 0
    n_range_deletes: int = 0

    def __add__(self, other: ChangeCounts) -> ChangeCounts:
        return ChangeCounts(
            self.n_changes + other.n_changes,
            self.n_range_deletes + other.n_range_deletes,
        )


@dataclass(frozen=True)
class ChangeSet:
    """Changes to one table.

    Attributes:
        rows: one row per change, with all table columns plus ``_position``, ``_action``, ``_sets`` (a mask with
            one digit per value column, which distinguishes unbound from null) and ``_writes`` (the number of
            writes the change represents).
        kinds: the change kinds present, so that a merge can skip work for the others.
        whole_rows: whether every change is known to overwrite or delete one entire row.
        counts: change counts, if known, which let a merge skip the passes that compute them.
    """

    spec: TableSpec
    rows: DataFrame
    kinds: frozenset[ChangeKind]
    whole_rows: bool = False
    counts: ChangeCounts | None = None

    @property
    def delete_widths(self) -> list[int]:
        """The numbers of leading key columns that deletes name."""
        return sorted(
            {len(kind.columns) for kind in self.kinds if kind.action == Action.DELETE}
        )

    @property
    def only_deletes(self) -> bool:
        return {kind.action for kind in self.kinds} == {Action.DELETE}

    def deletes(self, prefix_length: int) -> DataFrame:
        """Return the deletes that specify exactly the first ``prefix_length`` key columns."""
        key_predicates = [
            f"`{name}` IS {'NOT ' if i < prefix_length else ''}NULL"
            for i, name in enumerate(self.spec.key)
        ]
        return self.rows.filter(" AND ".join([IS_DELETE, *key_predicates]))

    def sets(self, column: str) -> str:
        """Return a SQL predicate that tests whether a change sets the given value column."""
        return f"substr({SETS_COLUMN}, {self.spec.values.index(column) + 1}, 1) = '1'"


def build_changes_ddl(spec: TableSpec) -> str:
    return f"{spec.ddl}, {POSITION} {POSITION_TYPE}, {ACTION_COLUMN} int, {SETS_COLUMN} string, {WRITES_COLUMN} bigint"


def get_change_kinds(bindings: Iterable[Binding]) -> frozenset[ChangeKind]:
    return frozenset(ChangeKind(binding.action, binding.bound) for binding in bindings)


def records_to_changes(
    records_df: DataFrame,
    spec: TableSpec,
    action: Action = Action.INSERT,
    deleted_if: str | None = None,
) -> ChangeSet:
    """Convert records with a ``_position`` into changes to the table columns they contain.

    Records matching the SQL predicate ``deleted_if`` become row deletes instead.
    """
    kind = ChangeKind(
        action, tuple(name for name in spec.columns if name in records_df.columns)
    )
    whole_rows = action != Action.DELETE and kind.columns == tuple(spec.columns)
    if deleted_if is None:
        return ChangeSet(
            spec,
            records_df.selectExpr(POSITION, *_to_common_schema_sql(spec, kind)),
            frozenset([kind]),
            whole_rows,
        )
    kinds = ChangeKind(Action.DELETE, spec.key), kind
    delete_sql, write_sql = (
        f"struct({', '.join(_to_common_schema_sql(spec, change_kind))})"
        for change_kind in kinds
    )
    changes_df = records_df.selectExpr(
        POSITION, f"if({deleted_if}, {delete_sql}, {write_sql}) AS _change"
    )
    return ChangeSet(
        spec, changes_df.select(POSITION, "_change.*"), frozenset(kinds), whole_rows
    )


def validate_change_lines(lines_df: DataFrame, binding: Binding) -> DataFrame:
    """Validate lines and convert ``record`` to the common schema, so lines from different bindings can be unioned."""
    columns = _to_common_schema_sql(
        binding.table, ChangeKind(binding.action, binding.bound), prefix="record."
    )
    return validate_lines(lines_df, binding).withColumn(
        "record", expr(f"struct({', '.join(columns)})")
    )


def is_range_delete_sql(spec: TableSpec, kinds: Iterable[ChangeKind]) -> str:
    """Return a SQL predicate for whether a ``record`` from :func:`validate_change_lines` deletes by a partial key."""
    if not any(
        kind.action == Action.DELETE and len(kind.columns) < len(spec.key)
        for kind in kinds
    ):
        return "false"
    return f"record.{IS_DELETE} AND record.`{spec.key[-1]}` IS NULL"


def get_field_indices(columns: Column) -> Column:
    """Return ``places``, the 0-based index of each of ``columns`` in the row's ``bound_columns``, or -1 if unbound."""
    return transform(
        columns, lambda name: array_position("bound_columns", name).cast("int") - 1
    ).alias("places")


def build_inserts_by_field_index(
    split_lines_df: DataFrame, spec: TableSpec, other_types: Conversion | None = None
) -> ChangeSet:
    """Build inserts from valid lines with per-line bindings, using ``places`` to map table columns to ``fields``.

    Columns whose type has no built-in conversion are parsed with ``other_types`` if given, and are null otherwise.
    """
    index_sql = {name: f"places[{i}]" for i, name in enumerate(spec.columns)}
    values = []
    for name, dtype in spec.columns.items():
        if conversion := BUILTIN_CONVERSIONS.get(dtype, other_types):
            text = expr(f"get(fields, {index_sql[name]})")
            values.append(
                to_column_value(
                    text, Converter(conversion), dtype, name in spec.key
                ).alias(name)
            )
        else:
            values.append(expr(_typed_null_sql(name, dtype)))
    mask_parts = [
        "''",
        *(f"if({index_sql[name]} < 0, '0', '1')" for name in spec.values),
    ]
    values.append(expr(f"concat({', '.join(mask_parts)}) AS {SETS_COLUMN}"))
    inserts_df = with_record(split_lines_df, values).selectExpr(
        "record.*",
        f"struct(file_id, line_no) AS {POSITION}",
        f"{Action.INSERT} AS {ACTION_COLUMN}",
        f"1L AS {WRITES_COLUMN}",
    )
    return ChangeSet(
        spec,
        inserts_df,
        frozenset(ChangeKind(Action.INSERT, (*spec.key, name)) for name in spec.values),
    )


def _to_common_schema_sql(
    spec: TableSpec, kind: ChangeKind, prefix: str = ""
) -> list[str]:
    """Return SQL expressions that project a ``kind`` record, with columns under ``prefix``, onto the common schema."""
    mask = "".join("1" if name in kind.columns else "0" for name in spec.values)
    columns = [
        (
            f"{prefix}`{name}` AS `{name}`"
            if name in kind.columns
            else _typed_null_sql(name, dtype)
        )
        for name, dtype in spec.columns.items()
    ]
    return [
        *columns,
        f"{kind.action} AS {ACTION_COLUMN}",
        f"'{mask}' AS {SETS_COLUMN}",
        f"1L AS {WRITES_COLUMN}",
    ]


def _typed_null_sql(name: str, dtype: str) -> str:
    return f"CAST(NULL AS {dtype}) AS `{name}`"
