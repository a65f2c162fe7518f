"""Infer the field types and separator of headerless files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    size,
    struct,
)

from keyload.functions.convert import to_bigint, to_double
from keyload.functions.split import COLLAPSE, POSITIONAL, READERS, split_lines
from keyload.operators.records import IS_VALID, with_fields
from keyload.plans.binding import validate_format
from keyload.sources.numbering import to_line_table
from keyload.sources.requests import validate_request_lines
from keyload.sources.text import Source


def infer_types(
    files: Source, sep: str = ",", reader: str = POSITIONAL, min_share: float = 0.995
) -> DataFrame:
    """Infer a ``column_type`` for each field, using only lines with the most common field count.

    Picks the narrowest type that parses at least ``min_share`` of the field's ``n_values``. ``n_failing``
    counts the remaining values, whose lines a load would reject.
    """
    validate_format(sep, reader)
    split_df = with_fields(to_line_table(files).select("line"), sep, reader)
    cells_df = split_df.select(
        size("fields").alias("width"), posexplode("fields").alias("index", "text")
    )
    parsed_df = cells_df.withColumn("whole", to_bigint(col("text")))
    counts_df = parsed_df.groupBy("width", "index").agg(
        count("*").alias("n_values"),
        count(col("whole").try_cast("int")).alias("n_int"),
        count("whole").alias("n_bigint"),
        count(coalesce("whole", to_double(col("text")))).alias("n_double"),
    )
    count_col_by_type = {
        "int": "n_int",
        "bigint": "n_bigint",
        "double": "n_double",
        "text": "n_values",
    }
    when_clauses = [
        f"WHEN {count_col} >= n_values * {min_share}D THEN struct('{dtype}' AS column_type, n_values - {count_col} AS n_failing)"
        for dtype, count_col in count_col_by_type.items()
    ]
    fields_df = counts_df.withColumn(
        "best", expr(f"CASE {' '.join(when_clauses)} END")
    ).selectExpr(
        "width",
        "index + 1 AS field_no",
        "best.column_type",
        "n_values",
        "best.n_failing",
    )
    # Each width has only one row per field, which bounds the size of the collected list.
    widths_df = fields_df.groupBy("width", "n_values").agg(
        collect_list(struct(*fields_df.columns[1:])).alias("fields")
    )
    return widths_df.agg(
        max_by("fields", struct("n_values", "width")).alias("fields")
    ).select(inline("fields"))


def suggest_formats(requests_df: DataFrame) -> DataFrame:
    """Return requests with a misconfigured format, each with the ``sep`` and ``reader`` that load the most records.

    Every character in a file is tried as its separator. To distinguish a wrong format from a few bad lines, the best
    candidate must load at least twice the declared format's ``n_valid`` records and a quarter of the lines. Changing
    only the reader must gain two additional records. Ties prefer the declared separator, then the positional reader.
    """
    baseline_df = (
        validate_request_lines(requests_df)
        .filter(IS_VALID)
        .groupBy("file_id")
        .agg(count("*").alias("n_valid"))
    )
    line_counts_df = requests_df.withColumn(
        "n_lines", size(array_remove(split_lines(col("file_text")), ""))
    )
    low_validity_df = (
        line_counts_df.join(baseline_df, "file_id", "left")
        .fillna({"n_valid": 0})
        .filter("2 * n_valid <= n_lines")
    )

    candidate_seps = array_distinct(regexp_extract_all("file_text", lit(r"[^\r\n]"), 0))
    candidates_df = low_validity_df.withColumn(
        "stated_sep", coalesce("sep", lit(","))
    ).withColumn("sep", explode(candidate_seps))
    candidates_df = candidates_df.withColumn(
        "reader", explode(lit(list(READERS)))
    ).withColumn(
        "choice",
        expr(
            f"struct(sep != stated_sep AS is_other, reader = '{COLLAPSE}' AS collapses, sep, reader)"
        ),
    )
    scores_df = (
        validate_request_lines(candidates_df)
        .filter(IS_VALID)
        .groupBy("file_id", "n_lines", "n_valid", "choice")
        .count()
    )
    qualifying_df = scores_df.filter(
        "count >= 2 * n_valid + if(choice.is_other, 0, 2) AND 4 * count >= n_lines"
    )
    best_df = qualifying_df.groupBy("file_id", "n_valid").agg(
        expr("min_by(choice, struct(-count, choice)) AS choice"),
        F.max("count").alias("n_valid_suggested"),
    )
    return best_df.select(
        "file_id", "choice.sep", "choice.reader", "n_valid", "n_valid_suggested"
    )
