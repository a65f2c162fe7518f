"""Write delimited text files that round-trip losslessly through the loader."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, when
from pyspark.sql.types import NumericType

from keyload.functions.split import BYTE_ORDER_MARK
from keyload.plans.binding import validate_format


def write_bundle(
    lines: DataFrame, folder: str, subfolders: Mapping[str, Column] | None = None
) -> None:
    """Write numbered lines as text, each prefixed with its ``file_id`` and ``line_no``, without a shuffle.

    The output can be read back from a directory named ``*.bundle``; see :mod:`keyload.sources.text`.

    Args:
        subfolders: partition expressions by column name, written as ``<name>=<value>`` subdirectories.
    """
    subfolders = subfolders or {}
    prefixed_line = concat_ws(":", "file_id", "line_no", "line")
    lines.withColumns(subfolders).select(*subfolders, prefixed_line).write.partitionBy(
        *subfolders
    ).text(folder)


def write_plain_files(lines: DataFrame, folder: str) -> None:
    """Write numbered lines as one plain text file per file ID, under ``<folder>/file_id=<id>``."""
    partitioned_df = lines.select("file_id", "line_no", "line").repartition("file_id")
    sorted_df = partitioned_df.sortWithinPartitions("file_id", "line_no")
    sorted_df.drop("line_no").write.option("maxRecordsPerFile", 0).partitionBy(
        "file_id"
    ).text(folder)


def serialize_line(columns: Sequence[str], sep: str) -> Column:
    """Concatenate the non-null columns into a delimited line. Spark formats numbers and times at full precision."""
    return concat_ws(sep, *(col(name).cast("string") for name in columns))


def get_serialization_error(df: DataFrame, columns: Sequence[str], sep: str) -> Column:
    """Return the reason a row's ``columns`` would not round-trip through a text line, or null if they would."""
    string_cols = {name: col(name).cast("string") for name in columns}
    numeric_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    sep_may_be_numeric = sep.isalnum() or sep in "+-."
    content = concat_ws(
        "",
        *(
            string_cols[name]
            for name in columns
            if sep_may_be_numeric or name not in numeric_columns
        ),
    )
    return (
        when(content.contains("\n") | content.contains("\r"), "holds_line_end")
        .when(content.contains(sep), "holds_separator")
        .when(string_cols[columns[-1]] == "", "ends_with_empty_field")
        .when(
            coalesce(*string_cols.values()).startswith(BYTE_ORDER_MARK),
            "starts_with_byte_order_mark",
        )
    )


def export_in_order(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    output_dir: str,
    sep: str,
) -> DataFrame:
    """Write ``columns`` as text files that the loader reads back in ``order_by`` order.

    The format supports neither nulls nor quoting. Rows that cannot be serialized are skipped and returned with
    a ``_reason`` column.
    """
    validate_format(sep)
    has_null = expr(" OR ".join(f"`{name}` IS NULL" for name in columns))
    validated_df = df.withColumn(
        "_reason",
        when(has_null, "holds_null").otherwise(
            get_serialization_error(df, columns, sep)
        ),
    )
    sorted_df = (
        validated_df.filter("_reason IS NULL")
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    sorted_df.select(serialize_line(columns, sep)).write.text(output_dir)
    return validated_df.filter("_reason IS NOT NULL")
