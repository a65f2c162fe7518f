"""Skew-aware joins and window functions that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    pmod,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import DataType, NumericType, StructType

from keyload.workspace import materialize, create_small_df

MAX_BROADCAST_BYTES = 32 << 20
SALTS = 16
HOT_GROUP_ROWS = 100_000
MAX_HOT_GROUPS = 10_000

SLICE = "_slice"


def can_broadcast(
    rows: DataFrame, min_rows: int = 0, max_rows: float = math.inf
) -> bool:
    """Return whether ``rows`` is small enough to broadcast.

    If the row count bounds are inconclusive, a Spark job measures the size, so ``rows`` should be cheap to compute.
    """
    min_row_bytes = 24 + 8 * len(rows.columns)
    if min_rows * min_row_bytes > MAX_BROADCAST_BYTES:
        return False
    if max_rows <= MAX_BROADCAST_BYTES / _max_size_bytes(rows.schema):
        return True
    non_numeric_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    size_exprs = [
        f"{min_row_bytes}L",
        *(
            f"coalesce(octet_length(string(`{name}`)), 0)"
            for name in non_numeric_columns
        ),
    ]
    (n_bytes,) = rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()
    return n_bytes <= MAX_BROADCAST_BYTES


def _max_size_bytes(kind: DataType) -> float:
    """Return the maximum size of a value in bytes. Only numeric types and structs of them have a finite bound."""
    if isinstance(kind, StructType):
        return 24 + sum(_max_size_bytes(field.dataType) for field in kind)
    return 8 if isinstance(kind, NumericType) else math.inf


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    max_lookup_rows: float = math.inf,
) -> DataFrame:
    """Broadcast ``lookup_df`` if it is small, so ``rows`` is not shuffled; otherwise use :func:`salted_join`.

    ``max_lookup_rows`` is an optional upper bound on its row count, which can avoid recomputing it to measure it.
    """
    if can_broadcast(lookup_df, max_rows=max_lookup_rows):
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(
        rows,
        lookup_df.distinct() if how in ("left_semi", "left_anti") else lookup_df,
        on,
        salt_by,
        how,
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup_df`` with few rows per join key. Supports inner and all left joins.

    Rows are salted with a hash of the ``salt_by`` columns, and ``lookup_df`` is replicated once per salt value.
    AQE splits partitions that are still too large. An empty ``salt_by`` implies one row per key and skips salting.
    """
    if not salt_by:
        return rows.join(lookup_df, list(on), how)
    salt_column = next(
        name for name in map("_salt{}".format, count()) if name not in rows.columns
    )
    salted_df = rows.withColumn(salt_column, pmod(F.hash(*salt_by), lit(SALTS)))
    replicated_df = lookup_df.withColumn(
        salt_column, expr(f"explode(sequence(0, {SALTS - 1}))")
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication and could trigger a broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*on, salt_column], how).drop(
        salt_column
    )


class SkewedGroups:
    """The hot groups, those with more than ``min_rows`` rows, detected with a single count aggregation.

    Only the largest ``MAX_HOT_GROUPS`` are tracked. Any group beyond that limit holds less than 0.01% of the
    rows, and callers treat it as non-skewed.
    """

    def __init__(self, rows: DataFrame, group_by: Sequence[str], min_rows: int):
        sizes_df = (
            rows.groupBy(*group_by)
            .agg(F.count("*").alias("_size"))
            .filter(f"_size > {min_rows}")
        )
        hot_keys_df = (
            sizes_df.orderBy(desc("_size")).limit(MAX_HOT_GROUPS).drop("_size")
        )
        self.values = hot_keys_df.collect()
        self._spark = rows.sparkSession
        self._schema = hot_keys_df.schema

    def __bool__(self) -> bool:
        return bool(self.values)

    def keys(self, n_largest: int | None = None) -> DataFrame:
        """Return the hot group keys with a broadcast hint, optionally limited to the ``n_largest`` groups."""
        return broadcast(
            create_small_df(self._spark, self.values[:n_largest], self._schema)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into skewed and non-skewed DataFrames without a shuffle."""
        keys_df = self.keys()
        skewed_df, non_skewed_df = (
            rows.join(keys_df, keys_df.columns, how).select(*rows.columns)
            for how in ("left_semi", "left_anti")
        )
        return skewed_df, non_skewed_df


def with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add the 1-based row number within each group."""

    def row_number_with_offset(window: WindowSpec, offset: Column) -> Column:
        return row_number().over(window) + coalesce(offset, lit(0).cast("bigint"))

    return _apply_skew_aware_window(
        rows,
        group_by,
        order_by,
        name,
        row_number_with_offset,
        carried=lit(1),
        total=F.sum,
    )


def with_lag(
    rows: DataFrame, group_by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the previous value of ``column`` within each group, in ascending order; null for the first row."""

    def lag_across_slices(window: WindowSpec, preceding_max: Column) -> Column:
        return coalesce(lag(column).over(window), preceding_max)

    return _apply_skew_aware_window(
        rows,
        group_by,
        [column],
        name,
        lag_across_slices,
        carried=col(column),
        total=F.max,
    )


def _apply_skew_aware_window(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    window_fn: Callable[[WindowSpec, Column], Column],
    carried: Column,
    total: Callable[[Column], Column],
) -> DataFrame:
    """Evaluate a window function without processing an entire hot group in a single task.

    Hot groups are range-partitioned into slices. ``window_fn`` receives a slice's window and the ``total`` of
    ``carried`` over the group's preceding slices, or null if there are none. A non-skewed group is one slice.
    """
    group_expr = window_fn(Window.partitionBy(*group_by).orderBy(*order_by), lit(None))
    skewed_groups = SkewedGroups(rows, group_by, HOT_GROUP_ROWS)
    if not skewed_groups:
        return rows.withColumn(name, group_expr)

    skewed_df, non_skewed_df = skewed_groups.split(rows)
    sliced_df = _assign_ordered_slices(skewed_df, [*group_by, *order_by])
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = sliced_df.groupBy(*group_by, SLICE).agg(total(carried).alias("_total"))
    # Safe to broadcast: at most one row per hot group plus one per shuffle partition, regardless of data size.
    carry_df = broadcast(
        totals_df.select(
            *group_by,
            SLICE,
            total(col("_total")).over(preceding_window).alias("_carry"),
        )
    )
    slice_expr = window_fn(
        Window.partitionBy(*group_by, SLICE).orderBy(*order_by), col("_carry")
    )
    skewed_result_df = sliced_df.join(carry_df, [*group_by, SLICE]).select(
        *rows.columns, slice_expr.alias(name)
    )
    return non_skewed_df.withColumn(name, group_expr).union(skewed_result_df)


def with_prefix_sum(
    rows: DataFrame, order_by: Sequence[Column | str], amount: str, name: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``amount`` across the whole DataFrame. Also return the grand total."""
    sliced_df, grand_total = with_slice_offset(
        _assign_ordered_slices(rows, order_by), SLICE, col(amount), "_start"
    )
    running_window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = col("_start") + F.sum(amount).over(running_window) - col(amount)
    return sliced_df.select(*rows.columns, prefix_sum.alias(name)), grand_total


def with_slice_offset(
    rows: DataFrame, slice_column: str, amount: Column, name: str
) -> tuple[DataFrame, int]:
    """Add the sum of ``amount`` over all preceding slices. Also return the grand total.

    A slice is the output of one task, so only one value per task is collected and broadcast.
    """
    slice_totals = dict(sorted(rows.groupBy(slice_column).agg(F.sum(amount)).collect()))
    offsets = zip(slice_totals, accumulate(slice_totals.values(), initial=0))
    offsets_df = create_small_df(
        rows.sparkSession, offsets, f"{slice_column} int, {name} bigint"
    )
    return rows.join(broadcast(offsets_df), slice_column), sum(slice_totals.values())


def _assign_ordered_slices(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into numbered slices. Spark samples the boundaries, so materialize to keep them stable."""
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())
    )
