"""Storage layout: partitions are sorted by token, and rows within a partition by its clustering columns.

Each task writes one sorted file covering a disjoint token range. A partition never spans files, whatever its size.
Very wide partitions are sorted in parallel, so the writer task only has to concatenate the sorted runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from keyload.errors import LoadRefused
from keyload.functions.token import MIN_TOKEN, TOKEN_COLUMN, with_token
from keyload.operators.skew import SkewedGroups, with_row_number, with_slice_offset
from keyload.plans.spec import TableSpec

WIDE_PARTITION_ROWS = 2_000_000
MAX_OWN_FILES = 32
SORTED_RUN_ROWS = 1024
MIN_FILE_ROWS = 16_000
MAX_FILE_ROWS = 4_000_000
TASKS_PER_CORE = 2
RUN_ROWS = 50_000

# A row's file number and row index within the Parquet files of one write, which are named part-<task>-<write>.
FILE_PLACE = (
    "int(substr(substring_index(_metadata.file_name, '-', 2), 6)) AS _file_no",
    "_metadata.row_index AS _row_index",
)


def sort_by_token(
    rows: DataFrame,
    spec: TableSpec,
    sized_by: DataFrame | None = None,
    widest: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``_token``, then repartition and sort the rows for writing.

    Args:
        sized_by: a DataFrame that is cheaper to count than ``rows`` and has at least as many rows in every partition.
        widest: an upper bound on the rows per partition, if known.
        n_rows: the row count of ``rows`` or ``sized_by``, if known.
    """
    sized_by = rows if sized_by is None else sized_by
    n_rows = sized_by.count() if n_rows is None else n_rows
    wide_partitions = None
    if (widest or n_rows) > WIDE_PARTITION_ROWS:
        wide_partitions = SkewedGroups(
            sized_by, spec.partition_key, WIDE_PARTITION_ROWS
        )

    # Small tables get a few files per core; large tables get fixed-size files.
    rows_per_task = n_rows // (
        TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    n_files = (
        math.ceil(n_rows / min(max(rows_per_task + 1, MIN_FILE_ROWS), MAX_FILE_ROWS))
        or 1
    )
    hashed_df = with_token(rows, spec.partition_key)
    if wide_partitions:
        return _sort_wide_partitions(hashed_df, n_files, spec, wide_partitions)
    return hashed_df.repartitionById(
        n_files, _equal_range(n_files)
    ).sortWithinPartitions(*_get_storage_sort_order(spec))


def _get_storage_sort_order(spec: TableSpec) -> list[Column | str]:
    return [TOKEN_COLUMN, *spec.partition_key, *spec.clustering_order()]


def _equal_range(n_files: int) -> Column:
    """Return the index of each token's equal-width range. Tokens are uniform, so bounds need no sampling pass."""
    return expr(
        f"int(shiftright((shiftright({TOKEN_COLUMN}, 32) + {2**31}) * {n_files}, 32))"
    )


def _sort_wide_partitions(
    hashed_df: DataFrame, n_files: int, spec: TableSpec, wide_partitions: SkewedGroups
) -> DataFrame:
    """Sort ``wide_partitions`` in parallel slices and shuffle them to their writer tasks as sorted runs.

    Each writer sorts the runs by their first key and explodes them. The widest partitions are also isolated in
    single-token ranges, so each gets a dedicated writer.
    """
    skewed_df, non_skewed_df = wide_partitions.split(hashed_df)
    run_key_cols = [TOKEN_COLUMN, *spec.key]
    sort_order = _get_storage_sort_order(spec)

    def pack_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ends = pc.run_end_encode(batch[TOKEN_COLUMN]).run_ends.to_pylist()
            offsets = pa.array(
                sorted({*range(0, len(batch), SORTED_RUN_ROWS), *token_ends}),
                pa.int32(),
            )
            runs = pa.ListArray.from_arrays(offsets, batch.to_struct_array())
            yield batch.select(run_key_cols).take(offsets[:-1]).append_column(
                "_run", runs
            )

    single_row_runs_df = non_skewed_df.select(
        *run_key_cols, array(struct(*hashed_df.columns)).alias("_run")
    )
    runs_df = (
        skewed_df.repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .mapInArrow(pack_runs, single_row_runs_df.schema.toNullable())
    )
    widest_tokens = [
        row[TOKEN_COLUMN]
        for row in with_token(
            wide_partitions.keys(MAX_OWN_FILES), spec.partition_key
        ).collect()
    ]
    range_offset = expr(
        " + ".join(
            f"int({TOKEN_COLUMN} >= {token}L) + int({TOKEN_COLUMN} > {token}L)"
            for token in widest_tokens
        )
    )
    repartitioned_df = single_row_runs_df.union(runs_df).repartitionById(
        n_files + 2 * len(widest_tokens), _equal_range(n_files) + range_offset
    )
    return repartitioned_df.sortWithinPartitions(*sort_order).select(inline("_run"))


def with_row_numbers(scan_df: DataFrame, partition_key: Sequence[str]) -> DataFrame:
    """Add 1-based ``row_no`` and ``row_in_partition`` columns to rows read directly from sorted files.

    Parquet provides each row's index within its file, so only file and partition start offsets are computed.
    Partition offsets are joined in runs of at most ``RUN_ROWS`` rows, which spreads a wide partition across tasks.
    """
    indexed_df = scan_df.selectExpr("*", *FILE_PLACE)
    with_offsets_df, _ = with_slice_offset(
        indexed_df, "_file_no", lit(1), "_file_start"
    )
    row_no = expr("_file_start + _row_index + 1 AS row_no")
    numbered_df = with_offsets_df.select(*scan_df.columns, row_no).withColumn(
        "_run", expr(f"row_no div {RUN_ROWS}")
    )

    run_key_cols = [*partition_key, "_run"]
    runs_df = numbered_df.groupBy(*run_key_cols).agg(F.min("row_no").alias("_first"))
    partition_starts_df = runs_df.withColumn(
        "_first", F.min("_first").over(Window.partitionBy(*partition_key))
    )
    row_in_partition = expr("row_no - _first + 1 AS row_in_partition")
    return numbered_df.join(partition_starts_df, run_key_cols).select(
        *scan_df.columns, "row_no", row_in_partition
    )


def describe_files(scan_df: DataFrame, token_col: str) -> DataFrame:
    """Return the size, ``token_col`` range and ``checksum`` of each file that ``scan_df`` reads directly.

    File checksums combine with XOR, so a copy can be verified regardless of how it is split into files.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*scan_df.columns, *(isnull(name) for name in scan_df.columns))
    grouped_by_file = scan_df.groupBy(
        col("_metadata.file_name"), col("_metadata.file_size").alias("n_bytes")
    )
    return grouped_by_file.agg(
        count("*").alias("n_rows"),
        F.min(token_col).alias("first_token"),
        F.max(token_col).alias("last_token"),
        bit_xor(row_hash).alias("checksum"),
    )


def bucket_partitions(
    rows: DataFrame,
    spec: TableSpec,
    name: str,
    bucket_rows: int,
    bucket_col: str = "bucket_no",
) -> tuple[DataFrame, TableSpec]:
    """Split each partition into buckets of ``bucket_rows`` rows and add the bucket number to the partition key.

    This spreads a wide partition across nodes. Returns the bucketed rows and the spec of the new table ``name``.
    """
    if bucket_rows < 1 or bucket_col in spec.columns:
        raise LoadRefused(
            f"buckets need at least one row and a column name that {spec.name} does not have"
        )
    columns = {**spec.columns, bucket_col: "int"}
    partition_key = (*spec.partition_key, bucket_col)
    numbered_df = with_row_number(
        rows,
        spec.partition_key,
        spec.clustering_order() or spec.partition_key,
        bucket_col,
    )
    bucketed_df = numbered_df.withColumn(
        bucket_col, expr(f"int((`{bucket_col}` - 1) div {bucket_rows})")
    )
    return bucketed_df, replace(
        spec, name=name, columns=columns, partition_key=partition_key
    )


def sample_partitions(rows: DataFrame, spec: TableSpec, fraction: float) -> DataFrame:
    """Sample whole partitions from the lowest ``fraction`` of the token space, consistently across runs and tables."""
    if not 0 < fraction <= 1:
        raise LoadRefused("the fraction must be above 0 and at most 1")
    last_token = MIN_TOKEN + max(int(fraction * 2**64) - 1, 0)
    return (
        with_token(rows, spec.partition_key)
        .filter(col(TOKEN_COLUMN) <= last_token)
        .drop(TOKEN_COLUMN)
    )
