"""Assign ``file_id`` and ``line_no`` to the lines of plain files without shuffling the lines.

Row IDs are consecutive within an input split. One pass counts the lines in each split, a prefix sum over those
counts gives each split's first line number, and a join against these offsets converts row IDs to line numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull

from keyload.errors import LoadRefused
from keyload.operators.skew import with_prefix_sum
from keyload.sources.text import (
    Source,
    input_order_key,
    is_numbered,
    scan_text,
    extract_file_id,
)
from keyload.workspace import cached, materialize, observe_aggregates

# The broadcast holds five numbers per split. At Spark's default split size of 128 MB, this covers 60 TB of text.
MAX_BROADCAST_SPLITS = 500_000
ROW_POSITION_EXPRS = (
    "xxhash64(path, split_start) AS split_id",
    "monotonically_increasing_id() AS row_id",
)


@dataclass(frozen=True)
class NumberedLines:
    """Lines with ``file_id``, ``line_no`` and ``path``, plus the totals from the counting pass and the last file ID.

    ``lines`` is derived from ``scanned``, which is the DataFrame that is persisted when the input is cached.
    """

    lines: DataFrame
    totals: dict[str, int]
    last_file_id: int | None
    scanned: DataFrame


def to_line_table(source: Source) -> DataFrame:
    """Convert any source to a DataFrame of numbered lines.

    Plain files are not cached: they are scanned once eagerly to count lines, and again on every action. If the files
    or the session's split size change in between, the action fails rather than producing incorrect line numbers.
    """
    lines = (
        source
        if isinstance(source, DataFrame)
        else scan_text(SparkSession.active(), source)
    )
    return (
        lines
        if is_numbered(lines)
        else _assign_line_numbers(
            lines.selectExpr("*", *ROW_POSITION_EXPRS), 1, {}
        ).lines
    )


@contextmanager
def number_lines(
    lines: DataFrame, first_file_id: int, totals: Mapping[str, Column] | None = None
) -> Iterator[NumberedLines]:
    """Read and number lines once, and cache them for the duration of the ``with`` block.

    Files without an explicit ID are numbered from ``first_file_id``.
    """
    totals = totals or {}
    position_exprs = (
        ["CAST(NULL AS string) AS path"] if is_numbered(lines) else ROW_POSITION_EXPRS
    )
    with cached(lines.selectExpr("*", *position_exprs)) as cached_df:
        if is_numbered(lines):
            # Populate the cache and collect metrics in one stage. An aggregation would add a cache scan and a shuffle.
            observed_df, observation = observe_aggregates(
                cached_df, {**totals, "last_file_id": F.max("file_id")}
            )
            observed_df.select().write.format("noop").mode("append").save()
            metrics = observation.get
            yield NumberedLines(
                cached_df,
                {name: metrics[name] for name in totals},
                metrics["last_file_id"],
                cached_df,
            )
        else:
            yield _assign_line_numbers(cached_df, first_file_id, totals)


def _assign_line_numbers(
    scanned_df: DataFrame, first_file_id: int, totals: Mapping[str, Column]
) -> NumberedLines:
    aggregates = {
        "n_rows": count("*"),
        "first_row": F.min("row_id"),
        "last_row": F.max("row_id"),
        **totals,
    }
    split_stats_df = scanned_df.groupBy("path", "split_start", "split_id").agg(
        *(aggregates[name].alias(name) for name in aggregates)
    )
    needs_new_file_id = expr("bigint(stated IS NULL AND split_start = 0)")
    last_assigned_id_sql = (
        f"if(sum(opens_file) > 0, {first_file_id - 1} + sum(opens_file), NULL)"
    )
    splits_df, observation = observe_aggregates(
        split_stats_df.withColumn("stated", extract_file_id()).withColumn(
            "opens_file", needs_new_file_id
        ),
        {
            "n_splits": count("*"),
            "read_twice": expr(
                "min(if(last_row - first_row + 1 != n_rows, path, NULL))"
            ),
            "last_file_id": expr(f"greatest(max(stated), {last_assigned_id_sql})"),
            **{name: expr(f"coalesce(sum({name}), 0)") for name in totals},
        },
    )
    splits_df = materialize(splits_df)
    metrics = observation.get
    if metrics["read_twice"]:
        raise LoadRefused(f"{metrics['read_twice']} is named by more than one source")

    can_broadcast = metrics["n_splits"] <= MAX_BROADCAST_SPLITS
    offsets_df = _compute_split_offsets(splits_df, first_file_id, can_broadcast)
    joined_df = scanned_df.join(
        broadcast(offsets_df) if can_broadcast else offsets_df, "split_id", "left"
    )
    # Fail if the scan no longer matches the counting pass: misnumbered lines could overwrite later records.
    input_changed_error = "raise_error('the files changed or were split anew while they were being loaded')"
    lines = joined_df.selectExpr(
        "* EXCEPT (split_start, split_id, row_id, start, first_row, last_row)",
        f"if(row_id BETWEEN first_row AND last_row, start + (row_id - first_row), {input_changed_error}) AS line_no",
    )
    return NumberedLines(
        lines,
        {name: metrics[name] for name in totals},
        metrics["last_file_id"],
        scanned_df,
    )


def _compute_split_offsets(
    splits_df: DataFrame, first_file_id: int, can_broadcast: bool
) -> DataFrame:
    """Compute each split's file ID and first line number. Numbering continues across files with the same explicit ID."""
    splits_df = splits_df.withColumn("order", input_order_key())
    order_by = ["order", "split_start"]
    if can_broadcast:
        running_file_count = F.sum("opens_file").over(
            Window.partitionBy(isnull("path")).orderBy(*order_by)
        )
        ranked_df = splits_df.coalesce(1).withColumn(
            "files_before", running_file_count - col("opens_file")
        )
    else:
        ranked_df, _ = with_prefix_sum(
            splits_df, order_by, "opens_file", "files_before"
        )
    with_file_id_df = ranked_df.withColumn(
        "file_id",
        expr(f"coalesce(stated, {first_file_id - 1} + files_before + opens_file)"),
    )
    first_line_no = (
        F.sum("n_rows").over(Window.partitionBy("file_id").orderBy(*order_by))
        - col("n_rows")
        + 1
    )
    return with_file_id_df.select(
        "split_id", "file_id", first_line_no.alias("start"), "first_row", "last_row"
    )
