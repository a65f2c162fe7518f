"""Deduplicate records by primary key and merge changes into a table.

Changes are not replayed sequentially. Each column is last-write-wins and a delete shadows all earlier writes, so
the merge is a single aggregation on the full primary key, regardless of arrival order. Spark partially aggregates
each key's writes before the shuffle, so neither a hot key nor a wide partition overloads a single task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, max_by, struct

from keyload.operators.changes import (
    ACTION_COLUMN,
    IS_DELETE,
    POSITION_TYPE,
    SETS_COLUMN,
    WRITES_COLUMN,
    ChangeSet,
    records_to_changes,
)
from keyload.operators.records import POSITION
from keyload.operators.skew import can_broadcast, lookup_join

APPLY_ORDER = f"struct({POSITION}.file_id, {POSITION}.line_no, {ACTION_COLUMN})"


def get_latest_records(
    records_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
    order_by: Column | str = POSITION,
) -> DataFrame:
    """Return one row per key, with all ``value_cols`` from its latest record by ``order_by``, plus ``aggregates``."""
    aggregates = aggregates or {}
    latest_values = max_by(struct(*value_cols), order_by).alias("_last")
    latest_df = records_df.groupBy(*key_cols).agg(
        latest_values, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return latest_df.select(*key_cols, "_last.*", *aggregates)


def compact_changes(changes: ChangeSet) -> DataFrame:
    """Drop changes superseded by a later change of the same kind. Applying the result yields the same table."""
    dedup_cols = (*changes.spec.key, ACTION_COLUMN, SETS_COLUMN)
    return get_latest_records(
        changes.rows,
        dedup_cols,
        (*changes.spec.values, POSITION),
        {WRITES_COLUMN: F.sum(WRITES_COLUMN)},
    )


def include_conflicting_changes(changes: ChangeSet, applied_df: DataFrame) -> ChangeSet:
    """Extend ``changes`` with those in ``applied_df`` that affect the same rows and may be later in input order.

    Reapplying a change is idempotent: its only effect is to supersede new changes that precede it.
    """
    key_prefix = _get_common_key_prefix(changes)
    if key_prefix:
        applied_df = lookup_join(
            applied_df,
            changes.rows.select(*key_prefix).distinct(),
            key_prefix,
            [POSITION],
            "left_semi",
        )
    return ChangeSet(changes.spec, changes.rows.unionByName(applied_df), changes.kinds)


def _get_common_key_prefix(changes: ChangeSet) -> list[str]:
    """The leading key columns that every one of the changes names."""
    return list(changes.spec.key[: min(changes.delete_widths, default=None)])


def apply_changes(stored: DataFrame | None, changes: ChangeSet) -> DataFrame:
    """Apply ``changes`` to the ``stored`` rows in input order and return the resulting table."""
    if stored is not None and changes.only_deletes:
        return _apply_deletes(stored, changes)
    return resolve_row_histories(build_row_histories(stored, changes)).drop(
        POSITION, WRITES_COLUMN
    )


def apply_to_named_rows(stored: DataFrame, changes: ChangeSet) -> DataFrame:
    """Like :func:`apply_changes`, but avoids shuffling a large table's unaffected rows when the changes are few."""
    key_prefix = _get_common_key_prefix(changes)
    changed_keys_df = changes.rows.select(*key_prefix)
    min_rows, max_rows = (
        (changes.counts.n_changes,) * 2 if changes.counts else (0, math.inf)
    )
    if (
        changes.only_deletes
        or not key_prefix
        or not can_broadcast(changed_keys_df, min_rows, max_rows)
    ):
        return apply_changes(stored, changes)
    matched_df, unmatched_df = (
        stored.join(broadcast(changed_keys_df), key_prefix, how)
        for how in ("left_semi", "left_anti")
    )
    # Full-row overwrites retain no stored values, so the matched rows need not be read.
    return apply_changes(
        None if changes.whole_rows else matched_df, changes
    ).unionByName(unmatched_df)


def build_row_histories(stored: DataFrame | None, changes: ChangeSet) -> ChangeSet:
    """Return each row's history as changes that specify its full primary key.

    A stored row becomes an insert that precedes every change. A range delete, which specifies only a key prefix,
    removes the earlier history of the rows it covers.
    """
    spec, history_df = changes.spec, changes.rows
    if stored is not None:
        # A position with null fields sorts before every change.
        baseline_df = stored.withColumn(
            POSITION, expr(f"CAST(struct(NULL, NULL) AS {POSITION_TYPE})")
        )
        history_df = history_df.unionByName(
            records_to_changes(baseline_df, spec).rows.withColumn(
                WRITES_COLUMN, expr("0L")
            )
        )
    max_deletes = changes.counts.n_range_deletes if changes.counts else math.inf
    for prefix_len in changes.delete_widths:
        key_prefix = spec.key[:prefix_len]
        key_suffix = spec.key[prefix_len:]
        if key_suffix:
            latest_deletes_df = (
                changes.deletes(prefix_len)
                .groupBy(*key_prefix)
                .agg(expr(f"max({APPLY_ORDER}) AS _deleted"))
            )
            full_key_df = history_df.filter(col(key_suffix[-1]).isNotNull())
            history_df = lookup_join(
                full_key_df,
                latest_deletes_df,
                key_prefix,
                [*key_suffix, POSITION],
                "left",
                max_deletes,
            )
            history_df = history_df.filter(_is_after_delete_sql(APPLY_ORDER)).drop(
                "_deleted"
            )
    return ChangeSet(spec, history_df, changes.kinds)


def resolve_row_histories(histories: ChangeSet) -> DataFrame:
    """Return the final state of each row, with the ``_position`` of its last write and its ``_writes`` count."""
    spec = histories.spec
    has_deletes = bool(histories.delete_widths)
    column_groups = {
        f"_set{i}": group_cols
        for i, group_cols in enumerate(_group_columns_by_change_kind(histories))
    }
    merged_df = histories.rows.groupBy(*spec.key).agg(
        *(
            _latest_write_expr(group_cols, histories).alias(alias)
            for alias, group_cols in column_groups.items()
        ),
        expr(f"max(if({IS_DELETE}, NULL, {APPLY_ORDER})) AS _written"),
        expr(f"max(if({IS_DELETE}, {APPLY_ORDER}, NULL)) AS _deleted"),
        expr(f"sum(if({IS_DELETE}, 0, {WRITES_COLUMN})) AS {WRITES_COLUMN}"),
    )
    if has_deletes or not spec.key:
        merged_df = merged_df.filter(_is_after_delete_sql("_written"))

    select_exprs = {name: f"`{name}`" for name in spec.columns}
    for alias, group_cols in column_groups.items():
        is_live = _is_after_delete_sql(f"{alias}._at") if has_deletes else "true"
        select_exprs |= {
            name: f"if({is_live}, {alias}.`{name}`, NULL) AS `{name}`"
            for name in group_cols
        }
    position_sql = f"struct(_written.file_id, _written.line_no) AS {POSITION}"
    return merged_df.selectExpr(*select_exprs.values(), position_sql, WRITES_COLUMN)


def _group_columns_by_change_kind(changes: ChangeSet) -> list[list[str]]:
    """Group value columns by the change kinds that set them. A group shares its last write, so it merges as a unit."""
    column_groups = defaultdict(list)
    for name in changes.spec.values:
        column_groups[
            frozenset(kind for kind in changes.kinds if name in kind.columns)
        ].append(name)
    return list(column_groups.values())


def _latest_write_expr(group_cols: Sequence[str], changes: ChangeSet) -> Column:
    struct_fields = [f"`{name}`" for name in group_cols] + (
        [f"{APPLY_ORDER} AS _at"] if changes.delete_widths else []
    )
    return expr(
        f"max_by(struct({', '.join(struct_fields)}), if({changes.sets(group_cols[0])}, {APPLY_ORDER}, NULL))"
    )


def _is_after_delete_sql(write_order_sql: str) -> str:
    return f"coalesce({write_order_sql} > _deleted, {write_order_sql} IS NOT NULL)"


def _apply_deletes(stored: DataFrame, changes: ChangeSet) -> DataFrame:
    """Apply delete-only changes as anti joins. Order is irrelevant, and a small key set avoids shuffling the table."""
    key_cols = changes.spec.key
    for prefix_len in changes.delete_widths:
        deleted_keys_df = changes.deletes(prefix_len).select(*key_cols[:prefix_len])
        stored = lookup_join(
            stored,
            deleted_keys_df,
            key_cols[:prefix_len],
            key_cols[prefix_len:],
            "left_anti",
        )
    return stored.select(*changes.spec.columns)
