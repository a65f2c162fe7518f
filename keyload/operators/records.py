"""Parse and validate text lines into typed records and rejected lines.

A *line table* has ``file_id``, ``line_no`` and ``line``; ascending (file_id, line_no) is the input order.
*Validated lines* have three more columns: the converted ``record``, a ``verdict`` and the ``column_name`` that
failed validation. *Records* are the valid lines, flattened, with their input order stored in ``_position``.

The transformations in this module do not shuffle and also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from keyload.errors import RejectedLine
from keyload.functions.convert import FLOATING_TYPES, Converter, normalize_negative_zero
from keyload.functions.split import POSITIONAL, split_fields
from keyload.plans.binding import Binding, validate_format
from keyload.sources.numbering import to_line_table
from keyload.sources.text import Source
from keyload.workspace import add_column_without_pushdown

POSITION = "_position"
VALUES_PER_METHOD = 11

BLANK = "blank"
VALID = "valid"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
BAD_VALUE = "bad_value"

IS_BLANK = f"verdict = '{BLANK}'"
IS_VALID = f"verdict = '{VALID}'"
IS_REJECTED = f"verdict NOT IN ('{BLANK}', '{VALID}')"


def with_fields(
    lines_df: DataFrame, sep: str | Column = ",", reader: str | Column = POSITIONAL
) -> DataFrame:
    """Split each line into a ``fields`` array column."""
    return add_column_without_pushdown(
        lines_df, "fields", split_fields(col("line"), sep, reader)
    )


def scan_fields(source: Source, sep: str = ",", reader: str = POSITIONAL) -> DataFrame:
    """Return the raw fields of every non-blank line, read from files or a line table."""
    validate_format(sep, reader)
    fields_df = with_fields(to_line_table(source), sep, reader)
    return fields_df.selectExpr(
        "file_id", "line_no", "fields", "size(fields) AS n_fields"
    ).filter("n_fields > 0")


def convert_fields(lines_df: DataFrame, binding: Binding) -> DataFrame:
    """Convert lines with a valid field count to typed columns. A field that fails to convert becomes null."""
    fields_df = with_fields(lines_df, binding.sep, binding.reader).filter(
        _has_valid_field_count_sql(binding)
    )
    values = [
        binding.converter(name).convert(_get_field(i)).alias(name)
        for i, name in enumerate(binding.columns)
    ]
    return fields_df.select(
        *(name for name in ("file_id", "line_no") if name in lines_df.columns), *values
    )


def validate_lines(lines_df: DataFrame, binding: Binding) -> DataFrame:
    """Split, convert and validate every line in a single pass."""
    return validate_fields(
        with_fields(lines_df, binding.sep, binding.reader), binding
    ).drop("fields")


def validate_fields(fields_df: DataFrame, binding: Binding) -> DataFrame:
    """Like :func:`validate_lines`, for lines that are already split into ``fields``."""
    spec = binding.table
    values = [
        to_column_value(
            _get_field(i), binding.converter(name), spec.columns[name], name in spec.key
        ).alias(name)
        for i, name in enumerate(binding.columns)
    ]
    values += [
        constant(value, spec.columns[name]).alias(name)
        for name, value in binding.constants.items()
    ]
    converted_df = with_record(fields_df, values, _has_valid_field_count_sql(binding))

    error_cases = " ".join(
        f"WHEN {_is_invalid_field_sql(binding, i)} THEN '{name}'"
        for i, name in enumerate(binding.columns)
    )
    flagged_df = converted_df.withColumn(
        "column_name", expr(f"CASE WHEN record IS NULL THEN NULL {error_cases} END")
    )
    return flagged_df.withColumn(
        "verdict", verdict(str(len(binding.columns)), binding.ignore_extra_fields)
    )


def with_record(
    fields_df: DataFrame, values: Sequence[Column], condition: str = "true"
) -> DataFrame:
    """Add a ``record`` struct built from ``values``, or null where the SQL ``condition`` does not hold.

    Wide records are built in chunks so that no generated method becomes too large to compile.
    """
    chunks = {}
    if len(values) > VALUES_PER_METHOD:
        chunks = {
            f"_part{i}": chunk
            for i, chunk in enumerate(batched(values, VALUES_PER_METHOD))
        }
        values = [col(f"{name}.*") for name in chunks]
    for name, struct_fields in {**chunks, "record": values}.items():
        fields_df = add_column_without_pushdown(
            fields_df, name, when(expr(condition), struct(*struct_fields))
        )
    return fields_df.drop(*chunks)


def verdict(expected_count_sql: str, ignore_extra_fields: bool = False) -> Column:
    """Return a line's validation status from its ``fields``, failing ``column_name`` and expected field count."""
    return expr(f"""
        CASE WHEN size(fields) = 0 THEN '{BLANK}'
             WHEN size(fields) < {expected_count_sql} THEN '{TOO_FEW_FIELDS}'
             WHEN size(fields) > {expected_count_sql} AND NOT {ignore_extra_fields} THEN '{TOO_MANY_FIELDS}'
             WHEN column_name IS NOT NULL THEN '{BAD_VALUE}'
             ELSE '{VALID}' END""")


def to_column_value(
    raw_field: Column, converter: Converter, data_type: str, is_key: bool
) -> Column:
    """Convert a raw text field to the value stored in its target column."""
    value = converter.convert(raw_field)
    if converter.missing is not None:
        value = when(raw_field != converter.missing, value)
    if is_key and data_type in FLOATING_TYPES:
        value = normalize_negative_zero(value)
    return value.try_cast(data_type)


def constant(value: object, data_type: str) -> Column:
    """Return a literal of ``data_type``. A ``timestamp_ntz`` is cast from a string to avoid time zone conversion."""
    return lit(
        str(value) if data_type == "timestamp_ntz" and value is not None else value
    ).cast(data_type)


def _get_field(index: int) -> Column:
    return expr(f"get(fields, {index})")


def _has_valid_field_count_sql(binding: Binding) -> str:
    return f"size(fields) {'>=' if binding.ignore_extra_fields else '='} {len(binding.columns)}"


def _is_invalid_field_sql(binding: Binding, index: int) -> str:
    """Return the SQL predicate for an invalid field. Keys cannot be null, and an empty partition key has no token."""
    name, spec = binding.columns[index], binding.table
    null_marker = binding.converter(name).missing
    is_null_sql = f"record.`{name}` IS NULL"
    if name in spec.partition_key and spec.columns[name] in ("string", "binary"):
        return f"{is_null_sql} OR octet_length(record.`{name}`) = 0"
    if null_marker is not None and name not in spec.key:
        return f"{is_null_sql} AND binary(get(fields, {index})) != X'{null_marker.encode().hex()}'"
    return is_null_sql


def get_valid_records(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records from validated lines, passing through ``extra_columns``."""
    return validated_df.filter(IS_VALID).selectExpr(
        f"struct(file_id, line_no) AS {POSITION}", *extra_columns, "record.*"
    )


def read_records(
    lines_df: DataFrame, binding: Binding, *extra_columns: str
) -> DataFrame:
    """Parse a line table into records, dropping blank and rejected lines."""
    return get_valid_records(validate_lines(lines_df, binding), *extra_columns)


def with_line_numbers(records_df: DataFrame) -> DataFrame:
    """Flatten the ``_position`` struct into leading ``file_id`` and ``line_no`` columns."""
    return records_df.selectExpr(f"{POSITION}.*", f"* EXCEPT ({POSITION})")


def get_rejected_lines(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected lines with their raw text, the rejection reason and the failing column."""
    columns = ("file_id", "line_no", "verdict AS reason", "column_name", "line")
    return validated_df.filter(IS_REJECTED).selectExpr(*columns, *extra_columns)


def line_count_aggregates() -> Mapping[str, Column]:
    """Return aggregate expressions that count total, blank, rejected and valid lines, keyed by name."""
    conditions = {
        "n_lines": "true",
        "n_blank": IS_BLANK,
        "n_rejected": IS_REJECTED,
        "n_valid": IS_VALID,
    }
    return {
        name: expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    }


def raise_on_first_reject(rejected_df: DataFrame) -> None:
    """Raise :class:`RejectedLine` for the first rejected line in input order, if there is one."""
    for row in rejected_df.orderBy("file_id", "line_no").take(1):
        file_label = row.asDict().get("path") or f"file {row.file_id}"
        column_detail = f" in column {row.column_name}" if row.column_name else ""
        raise RejectedLine(
            f"line {row.line_no} of {file_label}: {row.reason}{column_detail}: {row.line!r}"
        )
