"""Jobs that load dumps into new and existing tables."""

from __future__ import annotations

from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when, xxhash64

from keyload.functions.split import COLLAPSE
from keyload.jobs import load
from keyload.jobs.deliver import deliver
from keyload.jobs.export import export_table, import_table
from keyload.jobs.quality import load_whole_files
from keyload.operators.changes import WRITES_COLUMN, records_to_changes
from keyload.operators.layout import with_row_numbers
from keyload.operators.merge import apply_changes
from keyload.operators.records import POSITION
from keyload.plans.spec import TableSpec
from keyload.queries import dataset
from keyload.queries.dataset import (
    BULK_DUMP,
    DUMP_FIELDS,
    ONLINE_DUMP,
    PARTICLE,
    TRACER,
    TRACERS,
)
from keyload.sinks.batches import Sender
from keyload.sinks.stores import FolderSink
from keyload.sinks.text import write_bundle
from keyload.sources.text import list_files
from keyload.table import Table
from keyload.workspace import new_output_folder, staging_folder

BY_SUBDOMAIN = TableSpec(
    "flow.particle_by_subdom",
    PARTICLE.types(DUMP_FIELDS),
    partition_key=["subdom", "family"],
    clustering=["time", "part_id"],
    descending=["time"],
)


def bulk_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a new, token-sorted particle table from the comma-separated dumps, keeping the latest record per key."""
    with dataset.as_text_files(dataset.dump_lines(spark, sf_dir)) as files:
        result = load.bulk_write(
            spark, files, DUMP_FIELDS, PARTICLE, new_output_folder(spark, "bulk_write")
        )
    return result.table.read_with_token()


def bulk_write_padded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a new, token-sorted particle table from the space-padded dumps."""
    return _bulk_write_padded(
        spark, sf_dir, new_output_folder(spark, "bulk_write_padded")
    )


def bulk_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load the padded dumps into a folder that already holds the stored rows; it stays keyed and sorted."""
    root = new_output_folder(spark, "bulk_append")
    Table.define(spark, root, PARTICLE).write(dataset.read_stored_rows(spark, sf_dir))
    return _bulk_write_padded(spark, sf_dir, root)


def _bulk_write_padded(spark: SparkSession, sf_dir: str, root: str) -> DataFrame:
    with dataset.as_text_files(
        dataset.read_table(spark, sf_dir, "padded_lines")
    ) as files:
        result = load.bulk_write(
            spark, files, DUMP_FIELDS, PARTICLE, root, sep=" ", reader=COLLAPSE
        )
    return result.table.read_with_token()


def bulk_write_by_subdomain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk-load the dumps into a second table, partitioned by subdomain and family and sorted by descending time."""
    with dataset.as_text_files(dataset.dump_lines(spark, sf_dir)) as files:
        root = new_output_folder(spark, "bulk_write_by_subdomain")
        rows = load.bulk_write(
            spark, files, DUMP_FIELDS, BY_SUBDOMAIN, root
        ).table.read_with_token()
    return with_row_numbers(rows, BY_SUBDOMAIN.partition_key).drop("row_no")


def load_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the dumps into the stored table using its schema. Existing rows keep their unbound ``block`` value."""
    table = dataset.copy_stored_table(spark, sf_dir, "load_table")
    with dataset.as_text_files(dataset.dump_lines(spark, sf_dir)) as files:
        return load.load_table(files, table, DUMP_FIELDS).table.read()


def bind_constants(
    spark: SparkSession, sf_dir: str, run_label: str = "run-1"
) -> DataFrame:
    """Upsert the padded dumps into the stored table, setting ``block`` to ``run_label`` on every written row."""
    table = dataset.copy_stored_table(spark, sf_dir, "bind_constants")
    lines = dataset.read_table(spark, sf_dir, "padded_lines")
    return load.load_table(
        lines, table, DUMP_FIELDS, sep=" ", constants={"block": run_label}
    ).table.read()


def conform_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The particle table made from only the key and position fields of the dumps; its other columns are null."""
    coords_binding = replace(
        BULK_DUMP, columns=DUMP_FIELDS[:5], ignore_extra_fields=True
    )
    return apply_changes(
        None,
        records_to_changes(
            dataset.read_dump_records(spark, sf_dir, coords_binding), PARTICLE
        ),
    )


def custom_converter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the tracer table, using custom converters for its timestamp, boolean, decimal and list columns."""
    table = dataset.create_table(spark, TRACER, "custom_converter")
    return load.load(
        table, [(dataset.read_table(spark, sf_dir, "tracer_lines"), TRACERS)]
    ).table.read()


def load_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each dump atomically into a new table, and return each file's load status and failure reason."""
    table = dataset.create_table(spark, PARTICLE, "load_strict")
    _, file_statuses = load_whole_files(
        dataset.dump_lines(spark, sf_dir), table, BULK_DUMP
    )
    return file_statuses.drop("path")


def load_resume(spark: SparkSession, sf_dir: str, n_bundles: int = 8) -> DataFrame:
    """Load the dumps in two runs: the first stops halfway, and the second resumes with the remaining files.

    Each row includes the last file that wrote it and its write count, so skipped or reloaded files can be detected.
    """
    table = dataset.create_table(spark, PARTICLE, "load_resume")
    with staging_folder(spark) as folder:
        # Progress is tracked per bundle of whole dumps. The first dump gets its own, so even two dumps yield two bundles.
        files = f"{folder}/files"
        lines = dataset.dump_lines(spark, sf_dir)
        is_first_file = col("file_id") == lines.agg(F.min("file_id")).first()[0]
        bundle_no = when(is_first_file, 0).otherwise(
            1 + pmod(xxhash64("file_id"), lit(n_bundles - 1))
        )
        write_bundle(lines, files, {"dumps": concat(bundle_no, lit(".bundle"))})
        bundles_per_step = max(
            1, list_files(spark, files).select("bundle").distinct().count() // 2
        )
        for max_steps in (1, None):
            steps = load.load_in_steps(
                files, table, ONLINE_DUMP, files_per_step=bundles_per_step
            )
            list(islice(steps, max_steps))
    return (
        table.latest()
        .read_with_history()
        .selectExpr(*DUMP_FIELDS, f"{POSITION}.file_id", f"{WRITES_COLUMN} AS n_writes")
    )


def write_batched(
    spark: SparkSession, sf_dir: str, writers: int = 16, batch_size: int = 1024
) -> DataFrame:
    """Write the dump rows to an external sink (here, a folder) in batches using parallel writers.

    Returns the rows the sink received, each with its writer and batch number.
    """
    folder = new_output_folder(spark, "write_batched")
    sink = FolderSink(f"{folder}/store")
    with dataset.as_text_files(dataset.dump_lines(spark, sf_dir)) as files:
        deliver(spark, files, ONLINE_DUMP, Sender(sink, writers, batch_size), folder)
    return sink.received(spark, ONLINE_DUMP.ddl).select(
        *DUMP_FIELDS, "writer_no", "batch_no"
    )


def export_and_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the stored table as text and reload it into a new table, to show that the round trip is lossless."""
    folder = new_output_folder(spark, "export_and_reload")
    export_table(
        dataset.read_stored_rows(spark, sf_dir), PARTICLE, f"{folder}/export", sep="|"
    )
    return import_table(
        f"{folder}/export", Table.define(spark, folder, PARTICLE)
    ).read()
