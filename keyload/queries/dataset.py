"""Input tables, schemas and file bindings for the particle workload."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyload.functions.convert import (
    Converter,
    make_decimal_conversion,
    to_boolean,
    to_text_list,
    to_timestamp,
)
from keyload.functions.split import COLLAPSE
from keyload.operators.records import read_records
from keyload.plans.binding import Action, Binding
from keyload.plans.catalog import Catalog
from keyload.plans.ring import Ring
from keyload.plans.spec import TableSpec
from keyload.sinks.text import write_bundle
from keyload.sources.requests import REQUEST_SCHEMA
from keyload.table import Table
from keyload.workspace import new_output_folder, run_concurrently, staging_folder

PARTICLE = TableSpec(
    "flow.particle",
    {
        "part_id": "bigint",
        "time": "double",
        "block": "text",
        "family": "int",
        "par_type": "int",
        "subdom": "int",
        "xcoord": "double",
        "xvelo": "double",
        "ycoord": "double",
        "yvelo": "double",
        "zcoord": "double",
        "zvelo": "double",
    },
    partition_key=["part_id"],
    clustering=["time"],
)
TRACER = TableSpec(
    "flow.tracer",
    {
        "part_id": "bigint",
        "label": "text",
        "diameter": "float",
        "density": "float",
        "released_at": "timestamp_ntz",
        "inert": "boolean",
        "dose": "decimal(12,4)",
        "tags": "array<string>",
    },
    partition_key=["part_id"],
)

# The fields of a solver dump, in order.
MOTION = ("xcoord", "ycoord", "zcoord", "xvelo", "yvelo", "zvelo")
DUMP_FIELDS = ("time", "part_id", *MOTION, "par_type", "subdom", "family")

# Bulk loads parse dumps by position. Online loads collapse consecutive separators, which padded dumps require.
BULK_DUMP = Binding(PARTICLE, DUMP_FIELDS)
ONLINE_DUMP = replace(BULK_DUMP, reader=COLLAPSE)
PADDED_DUMP = replace(ONLINE_DUMP, sep=" ")
CORRECTED_COLUMNS = ("block", "subdom")
CORRECTIONS = Binding(
    PARTICLE, (*CORRECTED_COLUMNS, *PARTICLE.key), reader=COLLAPSE, action=Action.UPDATE
)
DELETES_BY_SCOPE = {
    "row": Binding(PARTICLE, PARTICLE.key, reader=COLLAPSE, action=Action.DELETE),
    "partition": Binding(
        PARTICLE, PARTICLE.partition_key, reader=COLLAPSE, action=Action.DELETE
    ),
}
TRACERS = Binding(
    TRACER,
    tuple(TRACER.columns),
    sep="|",
    converters={
        "released_at": Converter(to_timestamp, missing="NA"),
        "inert": Converter(to_boolean, missing="NA"),
        "dose": Converter(make_decimal_conversion(12, 4), missing="NA"),
        "tags": Converter(to_text_list, missing="NA"),
    },
)

LINE_TABLE = "file_id bigint, line_no bigint, line string"
SCHEMAS = {
    "particle": PARTICLE.ddl,
    "particle_lines": f"{LINE_TABLE}, arrived_at timestamp_ntz",
    "padded_lines": LINE_TABLE,
    "update_lines": LINE_TABLE,
    "delete_lines": f"{LINE_TABLE}, key_scope string",
    "tracer_lines": LINE_TABLE,
    "load_requests": REQUEST_SCHEMA,
    "target_columns": "target_table string, column_name string, column_no int, column_type string, key_role string",
    "token_ring": "ring_token bigint, node_name string, node_state string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "particle_lines")


def read_dump_records(
    spark: SparkSession, data_dir: str, binding: Binding
) -> DataFrame:
    return read_records(dump_lines(spark, data_dir), binding)


def read_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "particle")


def copy_stored_table(
    spark: SparkSession, data_dir: str, job: str, token_sorted: bool = False
) -> Table:
    """Return a copy of the stored table for ``job`` to modify, using the schema of the stored files."""
    path = table_path(data_dir, "particle")
    spec = replace(PARTICLE, columns=spark.read.parquet(path).schema)
    return Table.adopt(spark, new_output_folder(spark, job), spec, path, token_sorted)


def create_table(
    spark: SparkSession, spec: TableSpec, job: str, token_sorted: bool = False
) -> Table:
    return Table.define(spark, new_output_folder(spark, job), spec, token_sorted)


def read_current_ring(spark: SparkSession, data_dir: str) -> Ring:
    return Ring.current(read_table(spark, data_dir, "token_ring"))


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(read_table(spark, data_dir, "target_columns"))


def split_deletes_by_scope(delete_lines: DataFrame) -> list[tuple[DataFrame, Binding]]:
    """Return a ``(lines, binding)`` pair for each supported delete scope."""
    return [
        (delete_lines.filter(col("key_scope") == scope), binding)
        for scope, binding in DELETES_BY_SCOPE.items()
    ]


@contextmanager
def as_text_files(*line_tables: DataFrame) -> Iterator[list[str]]:
    """Stage each line table as a bundle of text files and yield the paths, valid until the ``with`` block exits."""
    spark = line_tables[0].sparkSession
    with staging_folder(spark) as folder:
        paths = [f"{folder}/{index}.bundle" for index in range(len(line_tables))]
        run_concurrently(
            spark,
            [
                partial(write_bundle, lines, path)
                for lines, path in zip(line_tables, paths)
            ],
        )
        yield paths
