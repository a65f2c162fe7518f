"""Export a table as delimited text and import it back.

The format cannot represent nulls, so rows are partitioned by their set of non-null columns, and each partition
gets a binding that lists only those columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, size
from pyspark.sql.types import AtomicType, BinaryType

from keyload.errors import LoadRefused
from keyload.functions.convert import by_cast
from keyload.operators.changes import (
    records_to_changes,
    build_inserts_by_field_index,
    get_field_indices,
)
from keyload.operators.records import with_fields
from keyload.operators.skew import lookup_join
from keyload.plans.binding import validate_format
from keyload.plans.spec import TableSpec
from keyload.sinks.text import serialize_line, get_serialization_error
from keyload.table import QUARANTINE, Table
from keyload.workspace import run_concurrently, save

BINDINGS_SCHEMA = "binding string, sep string, bound_columns array<string>"


def export_table(
    df: DataFrame, spec: TableSpec, export_dir: str, sep: str = "|"
) -> DataFrame:
    """Write rows as text to ``<export_dir>/files/binding=<name>`` and bindings as JSON to ``<export_dir>/bindings``.

    Rows with a separator or line break in a value are written to ``<export_dir>/quarantine`` instead, and are
    returned with a ``_reason`` column. Data rows are not shuffled.
    """
    validate_format(sep)
    # Put the partition key last: it is never empty, and a trailing empty field would be dropped.
    column_order = [*spec.clustering, *spec.values, *spec.partition_key]
    for field in df.select(*column_order).schema:
        if not isinstance(field.dataType, AtomicType) or isinstance(
            field.dataType, BinaryType
        ):
            raise LoadRefused(
                f"column {field.name} has type {field.dataType.simpleString()}, which text cannot hold"
            )

    # The binding name is a bitmask with one digit per column: 1 if non-null, 0 if null.
    mask_bits = [f"if(`{name}` IS NULL, '0', '1')" for name in column_order]
    binding_col = expr(f"concat('b', {', '.join(mask_bits)}) AS binding")
    name_exprs = [
        f"if(substr(binding, {i}, 1) = '1', '{name}', NULL)"
        for i, name in enumerate(column_order, start=2)
    ]
    bindings_df = df.select(binding_col).distinct().withColumn("sep", lit(sep))
    bindings_df = bindings_df.withColumn(
        "bound_columns", expr(f"array_compact(array({', '.join(name_exprs)}))")
    )

    validated_df = df.withColumn(
        "_reason", get_serialization_error(df, column_order, sep)
    )
    lines_df = validated_df.filter("_reason IS NULL").select(
        binding_col, serialize_line(column_order, sep)
    )
    write_tasks = [
        partial(lines_df.write.partitionBy("binding").text, f"{export_dir}/files"),
        partial(bindings_df.write.json, f"{export_dir}/bindings"),
        partial(
            save,
            validated_df.filter("_reason IS NOT NULL"),
            f"{export_dir}/{QUARANTINE}",
        ),
    ]
    return run_concurrently(df.sparkSession, write_tasks)[-1]


def import_table(export_dir: str, table: Table) -> Table:
    """Upsert an export into ``table``. Each row fully replaces any existing row with its key, including nulls.

    Exports contain only valid lines, so a malformed line means the files are corrupt and fails the job.
    """
    spark = table.spark
    spec = table.spec
    columns = list(table.spec.columns)
    lines_df = spark.read.schema("line string, binding string").text(
        f"{export_dir}/files"
    )
    bindings_df = spark.read.schema(BINDINGS_SCHEMA).json(f"{export_dir}/bindings")
    bindings_df = bindings_df.select(
        "binding",
        "sep",
        size("bound_columns").alias("width"),
        get_field_indices(lit(columns)),
    )
    parsed_df = with_fields(
        lookup_join(lines_df, bindings_df, ["binding"], ["line"], "left"), col("sep")
    )
    valid_df = parsed_df.filter(_assert_export_valid("size(fields) = width", "line"))

    # Keys are unique within an export, so all lines can share the same input position.
    positioned_df = valid_df.selectExpr(
        "fields", "places", "0L AS file_id", "0L AS line_no"
    )
    inserts = build_inserts_by_field_index(positioned_df, spec, other_types=by_cast)
    cast_checks = [f"`{name}` IS NOT NULL" for name in spec.key]
    cast_checks += [
        f"(`{name}` IS NOT NULL) = ({inserts.sets(name)})" for name in spec.values
    ]
    return table.merge(
        records_to_changes(
            inserts.rows.filter(
                _assert_export_valid(" AND ".join(cast_checks), "to_json(struct(*))")
            ),
            spec,
        )
    )


def _assert_export_valid(condition: str, detail_expr: str) -> Column:
    return expr(
        f"if({condition}, true, raise_error(concat('the export is damaged: ', {detail_expr})))"
    )
