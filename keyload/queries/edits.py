"""Jobs that update and delete stored rows by key, plus table maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyload.jobs import load
from keyload.jobs.withdraw import IS_RESTORED, WITHDRAWN_FILE, withdraw_files
from keyload.operators.compare import compare_tables, find_rows_matching_deletes
from keyload.queries import dataset
from keyload.queries.dataset import (
    CORRECTED_COLUMNS,
    CORRECTIONS,
    ONLINE_DUMP,
    PADDED_DUMP,
)
from keyload.table import Table
from keyload.workspace import new_output_folder, save


def update_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the block and subdomain values from the correction files. Unmatched keys are inserted as new rows."""
    table = dataset.copy_stored_table(spark, sf_dir, "update_by_key")
    with dataset.as_text_files(
        dataset.read_table(spark, sf_dir, "update_lines")
    ) as files:
        return load.update_by_key(files, table, CORRECTED_COLUMNS).table.read()


def delete_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the rows and entire particle partitions listed in the key files from the stored table."""
    table = dataset.copy_stored_table(spark, sf_dir, "delete_by_key")
    return _load_as_files(table, _read_delete_sources(spark, sf_dir)).read()


def preview_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Back up the stored rows that the key files would delete, each with its first matching delete line."""
    backup_path = f"{new_output_folder(spark, 'preview_deletes')}/backup"
    return save(
        find_rows_matching_deletes(
            dataset.read_stored_rows(spark, sf_dir), _read_delete_sources(spark, sf_dir)
        ),
        backup_path,
    )


def apply_mutation_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the dumps, corrections and key files to the stored table in a single load, in file order."""
    table = dataset.copy_stored_table(spark, sf_dir, "apply_mutation_log")
    return _load_as_files(
        table,
        [
            (dataset.dump_lines(spark, sf_dir), ONLINE_DUMP),
            *_read_edit_sources(spark, sf_dir),
        ],
    ).read()


def back_out_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the dumps, roll back every file with a rejected line, and return the restored or deleted rows."""
    before = dataset.copy_stored_table(spark, sf_dir, "back_out_files")
    lines = dataset.dump_lines(spark, sf_dir)
    with load.read_sources(before, [(lines, ONLINE_DUMP)]) as dumps:
        bad_files = load.load(before, dumps).table.quarantine()
        corrections = withdraw_files(
            before, dumps, ONLINE_DUMP, bad_files, f"{before.folder}/corrections"
        ).corrections
    action_expr = f"if({IS_RESTORED}, 'restore', 'delete') AS action"
    return corrections.selectExpr(
        *before.spec.columns, action_expr, f"{WITHDRAWN_FILE} AS withdrawn_file_id"
    )


def compact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two small loads without rewriting the stored table, then compact both into sorted files at once.

    The edits are loaded before the padded dumps, but all lines are still applied in file order.
    """
    table = dataset.copy_stored_table(spark, sf_dir, "compact_table", token_sorted=True)
    for sources in (
        _read_edit_sources(spark, sf_dir),
        [(dataset.read_table(spark, sf_dir, "padded_lines"), PADDED_DUMP)],
    ):
        table = load.load(table, sources, rewrite=False).table
    return table.compact().read_with_token()


def version_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the corrections and key files, then return the rows that differ from the previous table version."""
    before = dataset.copy_stored_table(spark, sf_dir, "version_diff")
    after = load.load(before, _read_edit_sources(spark, sf_dir)).table
    return compare_tables(before.read(), after.read(), after.spec)


def _read_delete_sources(spark: SparkSession, sf_dir: str) -> load.Sources:
    return dataset.split_deletes_by_scope(
        dataset.read_table(spark, sf_dir, "delete_lines")
    )


def _read_edit_sources(spark: SparkSession, sf_dir: str) -> load.Sources:
    return [
        (dataset.read_table(spark, sf_dir, "update_lines"), CORRECTIONS),
        *_read_delete_sources(spark, sf_dir),
    ]


def _load_as_files(table: Table, sources: load.Sources) -> Table:
    line_tables, bindings = zip(*sources)
    with dataset.as_text_files(*line_tables) as files:
        return load.load(table, list(zip(files, bindings))).table
