"""Load requests: small files delivered inline, each with its own separator, reader, target table and binding.

A request has the columns ``file_id``, ``file_path``, ``sep``, ``reader``, ``target_table``, ``bound_columns`` and
``file_text``. Because the settings are columns, one query plan handles any number of files with different schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    map_keys,
    posexplode,
    size,
    when,
    zip_with,
)

from keyload.functions.convert import BUILTIN_CONVERSIONS
from keyload.functions.split import POSITIONAL, READERS, split_lines
from keyload.operators.changes import get_field_indices
from keyload.operators.records import verdict, with_fields
from keyload.plans.catalog import LOADABLE_TYPES, Catalog
from keyload.workspace import add_column_without_pushdown

REQUEST_SCHEMA = (
    "file_id bigint, file_path string, sep string, reader string, target_table string, "
    "bound_columns array<string>, file_text string"
)
OK = "ok"
IS_RUNNABLE = f"verdict = '{OK}'"

# Error conditions for unreadable files and invalid requests, keyed by reason. The first match is reported.
READ_ERROR_CONDITIONS = {
    "file_not_found": "file_text IS NULL",
    "bad_separator": "length(sep) != 1",
    "unknown_reader": f"reader NOT IN {READERS}",
}
REQUEST_ERROR_CONDITIONS = {
    "bad_target": "target_table IS NULL OR NOT contains(target_table, '.')",
    **READ_ERROR_CONDITIONS,
    "unknown_table": "column_types IS NULL",
    "no_columns": "bound_columns IS NULL OR size(bound_columns) = 0",
    "unknown_column": "exists(bound_types, kind -> kind IS NULL)",
    "repeated_column": "size(array_distinct(bound_columns)) < size(bound_columns)",
    "missing_key": "size(array_except(key_columns, bound_columns)) > 0",
    "unsupported_type": f"exists(bound_types, kind -> kind NOT IN {tuple(LOADABLE_TYPES)})",
}


def _first_error_reason(error_conditions: dict[str, str]) -> Column:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in error_conditions.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{OK}' END")


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``file_id``. Redeliveries are identical, so it does not matter which one is kept."""
    return requests_df.dropDuplicates(["file_id"])


def validate_requests(requests_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate each request without parsing its lines, and add the result as ``verdict``.

    Also adds two columns derived from the catalog: ``bound_types``, and ``places``, the field index of each target
    column.
    """
    joined_df = requests_df.join(
        catalog.by_target(requests_df.sparkSession), "target_table", "left"
    )
    bound_types = expr(
        "transform(bound_columns, name -> column_types[name]) AS bound_types"
    )
    typed_df = joined_df.select(
        "*", bound_types, get_field_indices(map_keys("column_types"))
    )
    return add_column_without_pushdown(
        typed_df, "verdict", _first_error_reason(REQUEST_ERROR_CONDITIONS)
    ).drop("column_types", "key_columns")


def get_readable_requests(requests_df: DataFrame) -> DataFrame:
    """Return the deduplicated requests whose file can be split into fields."""
    return deduplicate_requests(
        requests_df.filter(_first_error_reason(READ_ERROR_CONDITIONS) == OK)
    )


def get_runnable_requests(requests_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the deduplicated requests that pass validation and can be loaded."""
    return deduplicate_requests(
        validate_requests(requests_df, catalog).filter(IS_RUNNABLE).drop("verdict")
    )


def split_request_lines(requests_df: DataFrame) -> DataFrame:
    """Explode readable requests into non-blank lines, with ``line_no``, ``fields`` and the request's columns."""
    lines_df = requests_df.select(
        "*", posexplode(split_lines(col("file_text"))).alias("line_index", "line")
    )
    numbered_df = lines_df.selectExpr(
        "* EXCEPT (file_text, line_index)", "line_index + 1L AS line_no"
    )
    sep = coalesce("sep", lit(","))
    reader = coalesce("reader", lit(POSITIONAL))
    return (
        with_fields(numbered_df, sep, reader)
        .filter("size(fields) > 0")
        .drop("sep", "reader")
    )


def validate_request_lines(runnable_df: DataFrame) -> DataFrame:
    """Validate each line against its request's binding, adding ``verdict`` and the first invalid ``column_name``."""

    def is_invalid_field(field_text: Column, column_type: Column) -> Column:
        checks = [
            when(
                column_type == name, BUILTIN_CONVERSIONS[data_type](field_text).isNull()
            )
            for name, data_type in LOADABLE_TYPES.items()
        ]
        return coalesce(*checks)

    first_invalid_pos = array_position(
        zip_with("fields", "bound_types", is_invalid_field), True
    ).cast("int")
    invalid_column = when(
        size("fields") == size("bound_columns"),
        get("bound_columns", first_invalid_pos - 1),
    )
    annotated_df = add_column_without_pushdown(
        split_request_lines(runnable_df), "column_name", invalid_column
    )
    return annotated_df.withColumn("verdict", verdict("size(bound_columns)"))


def explode_request_cells(runnable_df: DataFrame) -> DataFrame:
    """Return one row per raw field, for lines whose field count matches their request's bound columns."""
    well_formed_df = split_request_lines(runnable_df).filter(
        "size(fields) = size(bound_columns)"
    )
    cells_df = well_formed_df.selectExpr(
        "file_id",
        "line_no",
        "posexplode(arrays_zip(bound_columns, bound_types, fields)) AS (field_index, cell)",
    )
    return cells_df.selectExpr(
        "file_id",
        "line_no",
        "field_index + 1 AS field_no",
        "cell.bound_columns AS column_name",
        "cell.bound_types AS column_type",
        "cell.fields AS field_text",
    )
