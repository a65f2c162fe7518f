"""Data quality jobs that detect, report, quarantine and repair invalid input."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    regexp_replace,
    transform,
    translate,
    trim,
)

from keyload.functions.split import COLLAPSE, split_fields
from keyload.jobs.load import build_file_id_watermark, first_file_id
from keyload.operators.changes import records_to_changes
from keyload.operators.profile import compute_file_counts
from keyload.operators.records import (
    IS_REJECTED,
    IS_VALID,
    POSITION,
    validate_fields,
    validate_lines,
    raise_on_first_reject,
    get_rejected_lines,
    get_valid_records,
    with_line_numbers,
)
from keyload.operators.skew import lookup_join, salted_join
from keyload.plans.binding import Binding
from keyload.sources.intake import take_in
from keyload.sources.text import Source, is_numbered, read_source_lines
from keyload.table import QUARANTINE, Table
from keyload.workspace import (
    add_column_without_pushdown,
    materialize,
    run_concurrently,
    save,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """A saved quality report. The elapsed time is stored separately so that the rows are deterministic."""

    rows: DataFrame
    seconds: float


def report_files(files: Source, binding: Binding, output_dir: str) -> QualityReport:
    """Write per-file counts of the lines that a load would skip, reject and apply."""
    start_time = time.monotonic()
    report = QualityReport(
        save(compute_file_counts(files, binding), output_dir),
        time.monotonic() - start_time,
    )
    log.info("file report written to %s in %.2f s", output_dir, report.seconds)
    return report


def validate(
    spark: SparkSession,
    files: Source,
    binding: Binding,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Write all rejected lines to a new ``output_dir``. If ``strict``, raise after writing when there are any."""
    validated_df = validate_lines(read_source_lines(spark, files), binding)
    if is_numbered(validated_df):
        rejects_df = save(
            get_rejected_lines(validated_df).hint("rebalance"), output_dir
        )
    else:
        with take_in(validated_df.drop("record")) as intake:
            rejects_df = save(intake.rejects.hint("rebalance"), output_dir)
    if strict:
        raise_on_first_reject(rejects_df)
    return rejects_df


def load_whole_files(
    files: Source, table: Table, binding: Binding
) -> tuple[Table, DataFrame]:
    """Load each file atomically: an invalid line fails its entire file, while the other files still load.

    Returns the table and one outcome row per file: ``path``, ``status``, ``first_bad_line`` and its ``reason``,
    ``n_records`` (records loaded from the file) and ``n_rows`` (table rows last written by the file).
    """
    spark = table.spark
    binding = binding.for_table(table.spec)
    with take_in(
        validate_lines(read_source_lines(spark, files), binding), first_file_id(table)
    ) as intake:
        file_status_df = materialize(_compute_file_status(intake.checked))
        failed_df = file_status_df.filter("status = 'failed'").select("file_id")
        records_df = get_valid_records(
            lookup_join(
                intake.checked, failed_df, ["file_id"], ["line_no"], "left_anti"
            )
        )
        latest_file_df = records_df.groupBy(*binding.key).agg(
            F.max(f"{POSITION}.file_id").alias("_winner")
        )
        row_counts_df = latest_file_df.groupBy(col("_winner").alias("file_id")).agg(
            count("*").alias("n_rows")
        )
        changes = records_to_changes(records_df, table.spec, binding.action)
        write_tasks = [
            partial(
                table.merge,
                changes,
                {QUARANTINE: intake.rejects},
                build_file_id_watermark(table, intake),
            ),
            partial(materialize, row_counts_df),
        ]
        table, row_counts_df = run_concurrently(spark, write_tasks)
    return table, file_status_df.join(row_counts_df, "file_id", "left").fillna(
        {"n_rows": 0}
    )


def _compute_file_status(validated_df: DataFrame) -> DataFrame:
    verdict_counts_df = validated_df.groupBy("file_id", "path", "verdict").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("line_no")
    )
    file_stats_df = verdict_counts_df.groupBy("file_id").agg(
        F.min("path").alias("path"),
        expr(f"sum(if({IS_VALID}, n_lines, 0)) AS n_valid"),
        expr(f"min(if({IS_REJECTED}, struct(line_no, verdict), NULL)) AS first_bad"),
    )
    return file_stats_df.selectExpr(
        "file_id",
        "path",
        "if(first_bad IS NULL, 'loaded', 'failed') AS status",
        "first_bad.line_no AS first_bad_line",
        "first_bad.verdict AS reason",
        "if(first_bad IS NULL, n_valid, 0) AS n_records",
    )


def split_fields_leniently(line: Column, sep: str) -> Column:
    """Split a line into fields after normalizing spreadsheet and Fortran number formatting.

    Strips quotes, treats semicolons as separators, converts Unicode minus signs and non-breaking spaces to ASCII,
    trims padding, drops empty fields, and rewrites D exponents as E.
    """
    normalized = translate(line, ';\N{MINUS SIGN}\N{NO-BREAK SPACE}"', f"{sep}- ")
    fields = split_fields(
        regexp_replace(normalized, r"(?<=[0-9])D(?=[-+0-9])", "E"), sep, COLLAPSE
    )
    return array_remove(transform(fields, lambda field: trim(field)), "")


def repair(
    spark: SparkSession, files: Source, binding: Binding, output_dir: str
) -> DataFrame:
    """Reparse rejected lines leniently into ``<output_dir>/repaired``, or ``<output_dir>/quarantine`` if still invalid.

    Returns the repaired records. A record is safe to reload if ``is_latest`` is true, meaning that no later line
    has the same key.
    """
    key_cols = binding.key
    with take_in(validate_lines(read_source_lines(spark, files), binding)) as intake:
        rejects_df = intake.rejects.withColumnRenamed("column_name", "first_fault")
        reparsed_df = add_column_without_pushdown(
            rejects_df, "fields", split_fields_leniently(col("line"), binding.sep)
        )
        revalidated_df = materialize(validate_fields(reparsed_df, binding))
        invalid_df = revalidated_df.filter(f"NOT {IS_VALID}").withColumn(
            "column_name", col("first_fault")
        )

        repaired_df = get_valid_records(revalidated_df)
        same_key_df = lookup_join(
            intake.records,
            repaired_df.select(*key_cols),
            key_cols,
            [POSITION],
            "left_semi",
        )
        max_position_df = (
            same_key_df.unionByName(repaired_df)
            .groupBy(*key_cols)
            .agg(F.max(POSITION).alias("_last"))
        )
        is_latest = (col(POSITION) == col("_last")).alias("is_latest")
        flagged_df = with_line_numbers(
            salted_join(repaired_df, max_position_df, key_cols, [POSITION]).select(
                *repaired_df.columns, is_latest
            )
        )
        write_tasks = [
            partial(save, flagged_df, f"{output_dir}/repaired"),
            partial(
                save,
                invalid_df.select(*intake.rejects.columns),
                f"{output_dir}/{QUARANTINE}",
            ),
        ]
        return run_concurrently(spark, write_tasks)[0]
