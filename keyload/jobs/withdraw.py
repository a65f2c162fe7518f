"""Roll back individual files from a table's most recent load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first, struct

from keyload.errors import LoadRefused
from keyload.jobs.load import ValidatedSources, validate_sources
from keyload.operators.changes import records_to_changes, get_change_kinds
from keyload.operators.records import POSITION, get_valid_records
from keyload.operators.skew import lookup_join
from keyload.plans.binding import Action, Binding
from keyload.plans.spec import TableSpec
from keyload.sources.text import Source
from keyload.table import Table
from keyload.workspace import materialize, save

IS_RESTORED = "_is_restored"
WITHDRAWN_FILE = "_withdrawn_file_id"


@dataclass(frozen=True)
class WithdrawalResult:
    """The corrected table and its ``corrections``, which hold the new state of each changed row.

    ``_is_restored`` is true for restored rows and false for deleted ones. ``_withdrawn_file_id`` identifies the file
    that last wrote the row.
    """

    table: Table
    corrections: DataFrame


def withdraw_files(
    base_table: Table,
    files: Source | ValidatedSources,
    binding: Binding,
    withdrawn_df: DataFrame,
    output_dir: str,
) -> WithdrawalResult:
    """Roll back selected files, leaving the table as if its last load had excluded them.

    Args:
        base_table: the table version before the load. The load must be the only write since that version.
        files: all files of that load, inserted or updated using ``binding``. If they come from
            :func:`~keyload.jobs.load.read_sources`, they are not reread, and are released once no longer needed.
        withdrawn_df: the ``file_id`` of each file to roll back, as recorded in the table's quarantine.
        output_dir: a new directory for the corrections. They are written first, then applied to the table in a
            single commit.
    """
    current_table = base_table.latest()
    binding = binding.for_table(base_table.spec)
    if (
        binding.action == Action.DELETE
        or current_table.version.number != base_table.version.number + 1
    ):
        raise LoadRefused(
            "only the inserts or updates of a table's last load can be withdrawn"
        )
    sources = (
        files
        if isinstance(files, ValidatedSources)
        else validate_sources(base_table, [(files, binding)])
    )
    if sources.kinds != get_change_kinds([binding]):
        raise LoadRefused("the files were read with another binding")
    flags_df = materialize(
        withdrawn_df.selectExpr("file_id", "true AS _withdrawn").distinct()
    )
    with sources.taken_in(base_table) as intake:
        records_df = get_valid_records(
            lookup_join(intake.checked, flags_df, ["file_id"], ["line_no"], "left"),
            "_withdrawn",
        )
        records_df = records_df.select(POSITION, "_withdrawn", *binding.bound)
        corrections_df = save(
            _compute_corrections(base_table.read(), records_df, base_table.spec),
            output_dir,
        )
        intake.release()

    positioned_df = corrections_df.withColumn(
        POSITION, expr("struct(0L AS file_id, 0L AS line_no)")
    )
    changes = records_to_changes(
        positioned_df, base_table.spec, deleted_if=f"NOT {IS_RESTORED}"
    )
    return WithdrawalResult(current_table.merge(changes), corrections_df)


def _compute_corrections(
    base_df: DataFrame, records_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows to restore or delete.

    A single aggregation finds each key's pre-load row, latest record, and latest record from a non-withdrawn file.
    """
    bound_cols = [name for name in spec.values if name in records_df.columns]
    loaded_df = records_df.select(
        *spec.key,
        POSITION,
        "_withdrawn",
        struct(POSITION, *bound_cols).alias("_record"),
    )
    stored_df = base_df.select(*spec.key, struct(*spec.columns).alias("_stored"))
    per_key_df = (
        loaded_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*spec.key)
        .agg(
            expr(f"max_by(_record, {POSITION}) AS _last"),
            expr(f"max_by(_record, if(_withdrawn, NULL, {POSITION})) AS _kept"),
            first("_stored", ignorenulls=True).alias("_stored"),
        )
    )
    value_exprs = {name: f"_stored.`{name}`" for name in spec.values}
    value_exprs |= {
        name: f"if(_kept IS NULL, _stored.`{name}`, _kept.`{name}`)"
        for name in bound_cols
    }
    is_retained = "(_kept IS NOT NULL OR _stored IS NOT NULL)"
    is_unchanged = " AND ".join(
        [
            is_retained,
            *(f"{value_exprs[name]} <=> _last.`{name}`" for name in bound_cols),
        ]
    )
    return per_key_df.filter(f"_last IS NOT NULL AND NOT ({is_unchanged})").selectExpr(
        *(f"{value_exprs.get(name, f'`{name}`')} AS `{name}`" for name in spec.columns),
        f"{is_retained} AS {IS_RESTORED}",
        f"_last.{POSITION}.file_id AS {WITHDRAWN_FILE}",
    )
