"""Split the token space into work units for parallel writers and importers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from keyload.errors import LoadRefused
from keyload.functions.token import MAX_TOKEN, MIN_TOKEN, TOKEN_COLUMN
from keyload.operators.routing import compute_partition_sizes
from keyload.operators.skew import with_prefix_sum
from keyload.workspace import materialize, create_small_df

MAX_UNITS = 100_000
LEVELS_PER_PASS = 16
RANGE_SCHEMA = "first_token bigint, depth int, n_rows bigint, n_partitions bigint, is_mixed boolean"


def compute_balanced_splits(
    df: DataFrame, partition_key: Sequence[str], n_splits: int
) -> DataFrame:
    """Return consecutive token ranges with near-equal row counts. Partitions stay whole, so ``split_no`` may have gaps."""
    if n_splits < 1:
        raise LoadRefused("ask for at least one split")
    sum_exprs = F.sum("n_partitions").alias("n_partitions"), F.sum("n_rows").alias(
        "n_rows"
    )
    token_counts_df = (
        compute_partition_sizes(df, partition_key)
        .withColumn("n_partitions", lit(1))
        .groupBy(TOKEN_COLUMN)
        .agg(*sum_exprs)
    )
    cumulative_df, total_rows = with_prefix_sum(
        token_counts_df, [TOKEN_COLUMN], "n_rows", "rows_before"
    )
    split_no = expr(f"int(({n_splits} * rows_before) div {total_rows})").alias(
        "split_no"
    )
    return cumulative_df.groupBy(split_no).agg(
        F.min(TOKEN_COLUMN).alias("first_token"),
        F.max(TOKEN_COLUMN).alias("last_token"),
        *sum_exprs,
    )


def bisect_token_ranges(
    df: DataFrame, partition_key: Sequence[str], n_units: int
) -> DataFrame:
    """Bisect the token space until every range holds at most ``1 / n_units`` of the rows or a single token."""
    return bisect_token_counts(
        compute_partition_sizes(df, partition_key).select(TOKEN_COLUMN, "n_rows"),
        n_units,
    )


def bisect_token_counts(partitions_df: DataFrame, n_units: int) -> DataFrame:
    """Like :func:`bisect_token_ranges`, but takes the precomputed ``_token`` and ``n_rows`` of each partition.

    Each pass aggregates sixteen levels at once, so four passes reach any depth, and only considers ranges that are
    still oversized. Fewer than ``n_units`` ranges per level can be oversized, regardless of table size, and only
    their bounds are collected to the driver.
    """
    if not 0 < n_units <= MAX_UNITS:
        raise LoadRefused(f"ask for between 1 and {MAX_UNITS} units")
    spark = partitions_df.sparkSession
    partitions_df = materialize(partitions_df)
    totals_df = partitions_df.selectExpr(
        "coalesce(sum(n_rows), 0)",
        "count(*)",
        f"(min({TOKEN_COLUMN}) < max({TOKEN_COLUMN})) IS TRUE",
    )
    total_rows, n_partitions, has_multiple_tokens = totals_df.first()
    needs_split = f"n_rows > {total_rows // n_units} AND is_mixed"

    level_dfs = [
        create_small_df(
            spark,
            [(MIN_TOKEN, 0, total_rows, n_partitions, has_multiple_tokens)],
            RANGE_SCHEMA,
        )
    ]
    for depth in range(0, 64, LEVELS_PER_PASS):
        oversized_ranges = (
            level_dfs[-1]
            .filter(f"depth = {depth} AND {needs_split}")
            .select("first_token")
            .collect()
        )
        if not oversized_ranges:
            break
        bounds_df = broadcast(create_small_df(spark, oversized_ranges, "bound bigint"))
        in_range_df = partitions_df.join(
            bounds_df,
            expr(f"bound = {_first_token_sql(TOKEN_COLUMN, depth)}"),
            "left_semi",
        )
        level_dfs.append(
            materialize(
                _count_ranges_by_depth(in_range_df, depth + 1, depth + LEVELS_PER_PASS)
            )
        )

    # A range is a leaf if its parent is split and it is not. Empty child ranges have no counts.
    range_counts_df = reduce(DataFrame.unionByName, level_dfs)
    midpoint_sql = f"{_last_token_sql('first_token', 'depth + 1')} + 1"
    children_df = range_counts_df.filter(needs_split).selectExpr(
        f"explode(array(first_token, {midpoint_sql})) AS first_token",
        "depth + 1 AS depth",
    )
    candidates_df = children_df.unionByName(level_dfs[0].select("first_token", "depth"))
    leaves_df = candidates_df.join(
        range_counts_df, ["first_token", "depth"], "left"
    ).filter(f"({needs_split}) IS NOT TRUE")
    return leaves_df.selectExpr(
        "first_token",
        f"{_last_token_sql('first_token', 'depth')} AS last_token",
        "depth",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_partitions, 0) AS n_partitions",
    )


def _first_token_sql(token_col: str, depth: int | str) -> str:
    return (
        f"if({depth} = 0, {MIN_TOKEN}L, {token_col} & shiftleft(-1L, 64 - ({depth})))"
    )


def _last_token_sql(token_col: str, depth: int | str) -> str:
    return (
        f"if({depth} = 0, {MAX_TOKEN}L, {token_col} | ~shiftleft(-1L, 64 - ({depth})))"
    )


def _count_ranges_by_depth(
    partitions_df: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Return counts for each non-empty range from ``min_depth`` to ``max_depth``, rolled up from the deepest level."""
    deepest_level_df = partitions_df.groupBy(
        expr(_first_token_sql(TOKEN_COLUMN, max_depth)).alias("cell")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_partitions"),
        F.min(TOKEN_COLUMN).alias("low"),
        F.max(TOKEN_COLUMN).alias("high"),
    )
    exploded_df = deepest_level_df.withColumn(
        "depth", expr(f"explode(sequence({min_depth}, {max_depth}))")
    )
    return exploded_df.groupBy(
        expr(_first_token_sql("cell", "depth")).alias("first_token"), "depth"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_partitions").alias("n_partitions"),
        expr("min(low) < max(high) AS is_mixed"),
    )
