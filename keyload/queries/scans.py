"""Queries that parse, profile and cast input lines without loading them into a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from keyload.functions.split import COLLAPSE, POSITIONAL
from keyload.operators.inference import infer_types
from keyload.operators.profile import (
    compare_readers,
    open_files,
    probe_widths,
    profile_fields,
)
from keyload.operators.records import convert_fields, scan_fields, with_line_numbers
from keyload.plans.binding import Binding
from keyload.queries import dataset
from keyload.queries.dataset import BULK_DUMP, DUMP_FIELDS, MOTION, PARTICLE, TRACERS
from keyload.sinks.text import write_plain_files
from keyload.workspace import new_output_folder


def scan_positional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the comma-separated dumps into raw fields, preserving empty fields."""
    return scan_fields(dataset.dump_lines(spark, sf_dir), ",", POSITIONAL)


def scan_collapse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the space-padded dumps into raw fields, treating consecutive spaces as one separator."""
    return scan_fields(dataset.read_table(spark, sf_dir, "padded_lines"), " ", COLLAPSE)


def scan_plain_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dumps as text files and read them back; return each line's raw fields and its file's field count."""
    output_dir = new_output_folder(spark, "scan_plain_files")
    write_plain_files(dataset.dump_lines(spark, sf_dir), output_dir)
    return open_files(output_dir, ",", COLLAPSE).selectExpr(
        "file_id", "line_no AS line_in_file", "fields", "file_width"
    )


def probe_field_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each dump's field count from its first line, and count the lines with fewer or more fields."""
    return probe_widths(dataset.dump_lines(spark, sf_dir))


def reader_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that bulk and online loads parse differently, including silent column shifts."""
    return compare_readers(dataset.dump_lines(spark, sf_dir), BULK_DUMP)


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each dump field before a load: cast failures, non-finite values, min/max and distinct count."""
    return profile_fields(dataset.dump_lines(spark, sf_dir), BULK_DUMP)


def infer_field_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the narrowest column type for each field of the headerless dumps, to help draft a table schema."""
    return infer_types(dataset.dump_lines(spark, sf_dir))


def cast_int(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strictly cast the integer fields of dump lines with the expected field count; invalid values become null."""
    typed_df = convert_fields(dataset.dump_lines(spark, sf_dir), BULK_DUMP)
    return typed_df.select(
        "file_id", "line_no", "part_id", "par_type", "subdom", "family"
    )


def cast_double(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast time, position and velocity in dump lines with the expected field count; non-numeric values become null."""
    return convert_fields(dataset.dump_lines(spark, sf_dir), BULK_DUMP).select(
        "file_id", "line_no", "time", *MOTION
    )


def cast_float(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast tracer diameters and densities to the nearest 32-bit floats."""
    typed_df = convert_fields(
        dataset.read_table(spark, sf_dir, "tracer_lines"), TRACERS
    )
    return typed_df.select("file_id", "line_no", "diameter", "density")


def cast_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tracer labels verbatim, with their UTF-8 byte length."""
    typed_df = convert_fields(
        dataset.read_table(spark, sf_dir, "tracer_lines"), TRACERS
    )
    return typed_df.selectExpr(
        "file_id", "line_no", "label", "octet_length(label) AS n_bytes"
    )


def cast_to_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every dump record, including duplicates, cast to the stored table's schema."""
    target_spec = replace(
        PARTICLE,
        columns=spark.read.parquet(dataset.table_path(sf_dir, "particle")).schema,
    )
    return with_line_numbers(
        dataset.read_dump_records(spark, sf_dir, Binding(target_spec, DUMP_FIELDS))
    )
