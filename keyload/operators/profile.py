"""Profile input files (given as paths or a line table) before loading, and tables after loading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    lit,
    size,
    struct,
    when,
)

from keyload.errors import LoadRefused
from keyload.functions.convert import FLOATING_TYPES, INTEGER_TYPES, is_finite
from keyload.functions.split import COLLAPSE, POSITIONAL, split_fields
from keyload.operators.records import (
    IS_VALID,
    validate_lines,
    convert_fields,
    line_count_aggregates,
    with_fields,
)
from keyload.operators.skew import lookup_join, with_lag
from keyload.plans.binding import Binding, validate_format
from keyload.plans.spec import TableSpec
from keyload.sources.numbering import to_line_table
from keyload.sources.text import Files, Source
from keyload.workspace import materialize, create_small_df

# Storage size in bytes of each fixed-width type.
TYPE_SIZE_BYTES = {
    "boolean": 1,
    **dict.fromkeys(("int", "float", "date"), 4),
    **dict.fromkeys(("bigint", "double", "timestamp", "timestamp_ntz"), 8),
}
# The type each numeric type is widened to for value counts. All other types are cast to string.
WIDENED_NUMERIC_TYPES = {
    **dict.fromkeys(INTEGER_TYPES, "bigint"),
    **dict.fromkeys(FLOATING_TYPES, "double"),
}


def open_files(files: Files, sep: str = ",", reader: str = COLLAPSE) -> DataFrame:
    """Read plain files in place, without a schema, returning each line's raw ``fields`` and ``file_width``.

    ``file_width`` is the number of non-empty fields on the file's first line. Blank lines are dropped but still
    count toward ``line_no``.
    """
    validate_format(sep, reader)
    lines_df = to_line_table(files)
    if "path" not in lines_df.columns:
        raise LoadRefused("these files are bundles; use scan_fields and probe_widths")
    width = size(split_fields(col("line"), sep, COLLAPSE)).alias("file_width")
    widths_df = materialize(lines_df.filter("line_no = 1").select("file_id", width))
    split_df = (
        with_fields(lines_df, sep, reader)
        .filter("size(fields) > 0")
        .select("file_id", "path", "line_no", "fields")
    )
    return lookup_join(split_df, widths_df, ["file_id"], ["line_no"], "left")


def probe_widths(files: Source, sep: str = ",") -> DataFrame:
    """Return each file's width (non-empty field count of its first line) and its narrower and wider line counts."""
    validate_format(sep)
    lines_df = to_line_table(files)
    width = size(split_fields(col("line"), sep, COLLAPSE)).alias("width")
    widths_df = lines_df.groupBy("file_id", width).agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line")
    )
    with_file_width_df = widths_df.withColumn(
        "n_fields",
        first("width").over(Window.partitionBy("file_id").orderBy("first_line")),
    )
    return with_file_width_df.groupBy("file_id", "n_fields").agg(
        expr("sum(if(width BETWEEN 1 AND n_fields - 1, n_lines, 0)) AS n_narrower"),
        expr("sum(if(width > n_fields, n_lines, 0)) AS n_wider"),
    )


def compute_file_counts(files: Source, binding: Binding) -> DataFrame:
    """Count each file's lines by validation outcome, along with the distinct keys and partitions it writes."""
    spec = binding.table
    count_exprs = line_count_aggregates()
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]

    def struct_if_valid(col_names: Sequence[str]) -> Column:
        return when(expr(IS_VALID), struct(*(f"record.{name}" for name in col_names)))

    # Rolling up in stages gives both distinct counts without Spark expanding each row once per count.
    group_cols = (
        "file_id",
        struct_if_valid(spec.partition_key).alias("partition"),
        struct_if_valid(spec.key).alias("key"),
    )
    key_counts_df = (
        validate_lines(to_line_table(files), binding)
        .groupBy(*group_cols)
        .agg(*count_exprs.values())
    )
    partition_counts_df = key_counts_df.groupBy("file_id", "partition").agg(
        *sum_exprs, count("key").alias("n_keys")
    )
    return partition_counts_df.groupBy("file_id").agg(
        *sum_exprs,
        F.sum("n_keys").alias("n_keys"),
        count("partition").alias("n_partitions"),
    )


def compare_readers(files: Source, binding: Binding) -> DataFrame:
    """Return lines the two readers split differently, with the first empty field and each reader's validation result."""
    line = col("line")
    candidates_df = to_line_table(files).filter(
        line.startswith(binding.sep) | line.contains(binding.sep * 2)
    )
    first_empty_field = array_position(
        split_fields(line, binding.sep, POSITIONAL), ""
    ).cast("int")
    comparison_df = candidates_df.select(
        "file_id", "line_no", "line", first_empty_field.alias("first_empty_field")
    )
    for reader in (POSITIONAL, COLLAPSE):
        validated_df = validate_lines(comparison_df, replace(binding, reader=reader))
        comparison_df = validated_df.select(
            *comparison_df.columns, col("verdict").alias(f"{reader}_verdict")
        )
    return comparison_df.filter("first_empty_field > 0").drop("line")


def summarize_columns(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return exact counts and the min, max and absolute sum of finite values for each column, named by ``labels``.

    All columns share one scan and one aggregation by (column, value), which also distributes each column across
    all tasks. Integers are grouped as bigint because doubles lose precision beyond 53 bits.
    """
    stack_args = []
    for column_no, (name, column_type) in enumerate(df.dtypes):
        value_by_type = dict.fromkeys(("bigint", "double", "string"), "NULL")
        value_by_type[WIDENED_NUMERIC_TYPES.get(column_type, "string")] = f"`{name}`"
        stack_args.append(
            ", ".join(
                [
                    str(column_no),
                    *(
                        f"CAST({value} AS {dtype})"
                        for dtype, value in value_by_type.items()
                    ),
                ]
            )
        )
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, whole, real, text)"
    )
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("n")
    )

    zero_counts_df = create_small_df(
        df.sparkSession, [(i, 0) for i in range(len(labels))], "column_no int, n bigint"
    )
    numeric_value = coalesce("real", col("whole").cast("double"))
    annotated_df = value_counts_df.unionByName(
        zero_counts_df, allowMissingColumns=True
    ).withColumns(
        {
            "is_filled": numeric_value.isNotNull() | col("text").isNotNull(),
            "finite": when(is_finite(numeric_value), numeric_value),
        }
    )
    # Sum the low-order bits separately: without them typical values add exactly, so row order does not affect the sum.
    low_bits_sql = "(abs(finite) % pow(2, -16))"
    return annotated_df.groupBy(
        get(lit(list(labels)), "column_no").alias("column_name")
    ).agg(
        expr("sum(n) AS n_rows"),
        expr("sum(if(is_filled, n, 0)) AS n_filled"),
        expr("sum(if(real IS NOT NULL AND finite IS NULL, n, 0)) AS n_non_finite"),
        expr("count_if(is_filled) AS n_distinct"),
        expr("min(finite) AS min_value"),
        expr("max(finite) AS max_value"),
        expr(
            f"sum((abs(finite) - {low_bits_sql}) * n) + sum({low_bits_sql} * n) AS abs_sum"
        ),
    )


def profile_fields(files: Source, binding: Binding) -> DataFrame:
    """Return each bound column's successful and failed conversion counts, value range and cardinality."""
    summary_df = summarize_columns(
        convert_fields(to_line_table(files).select("line"), binding), binding.columns
    )
    count_exprs = (
        "n_filled AS n_values",
        "n_rows - n_filled AS n_bad",
        "n_non_finite",
        "n_distinct",
    )
    return summary_df.selectExpr("column_name", *count_exprs, "min_value", "max_value")


def compute_partition_stats(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each partition's row, cell and byte counts, share of all rows, and first clustering column range."""

    def total_size_sql(col_names: Sequence[str]) -> str:
        return " + ".join(
            ["0L", *(_value_size_sql(name, spec.columns[name]) for name in col_names)]
        )

    cell_count_sql = " + ".join(["0L", *(f"count(`{name}`)" for name in spec.values)])
    min_max_exprs = []
    for name in spec.clustering[:1]:
        min_max_exprs += [
            F.min(name).alias(f"first_{name}"),
            F.max(name).alias(f"last_{name}"),
        ]
    return df.groupBy(*spec.partition_key).agg(
        count("*").alias("n_rows"),
        *min_max_exprs,
        expr(f"{cell_count_sql} AS n_cells"),
        expr(
            f"{total_size_sql(spec.partition_key)} + sum({total_size_sql([*spec.clustering, *spec.values])}) AS n_bytes"
        ),
        (count("*") / df.count()).alias("row_share"),
    )


def _value_size_sql(name: str, dtype: str) -> str:
    """Return SQL for a value's size in bytes. Variable-width types are measured by their string representation."""
    if dtype in TYPE_SIZE_BYTES:
        return f"if(`{name}` IS NULL, 0, {TYPE_SIZE_BYTES[dtype]})"
    return f"coalesce(octet_length(string(`{name}`)), 0)"


def find_gaps(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    step: float,
    max_distance: float,
) -> DataFrame:
    """Find gaps larger than ``max_distance`` between consecutive rows of time series that expect a row every ``step``.

    ``n_missing`` is the number of rows needed to fill the gap, or null if it would overflow a bigint.
    """
    if not 0 < step <= max_distance:
        raise LoadRefused(
            "the step must be positive and at most the largest allowed distance"
        )
    times_df = df.filter(is_finite(col(time_col))).select(
        *series_cols, col(time_col).alias("gap_end")
    )
    distance = col("gap_end") - col("gap_start")
    n_steps = F.round(distance / step)
    n_missing = when(n_steps < 2.0**63, n_steps.cast("bigint") - 1)
    gaps_df = with_lag(times_df, series_cols, "gap_end", "gap_start").filter(
        distance > max_distance
    )
    return gaps_df.select(
        *series_cols, "gap_start", "gap_end", n_missing.alias("n_missing")
    )
