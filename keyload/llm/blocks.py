"""Shuffle small NumPy records in bulk and apply kernels to them one block at a time.

A record's block is its first field modulo the number of blocks. Records bound for the same block are packed into a
single Spark row, called a *chunk*. The data a block holds in memory is bounded in bytes and the records sent to it are
streamed, so task memory does not depend on the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from keyload.llm.arrays import find_run_offsets
from keyload.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    SHUFFLE_CLEANUP_CONF,
    checkpoint_iteration,
)
from keyload.session import default_settings
from keyload.workspace import staging_folder

CHUNK_SCHEMA = "block bigint, records binary"
BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 8
SMALL_BATCH_CONF = {BATCH_BYTES_SETTING: str(BATCH_BYTES)}
# By default Parquet checks page size only after 100 rows, and its codecs retain off-heap buffers of the largest page.
SMALL_PAGE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.check.estimate": "false",
    "parquet.block.size": str(BLOCK_BYTES),
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PackedBlocks:
    """Records of a single ``dtype``, partitioned into ``n_blocks`` blocks. ``parcels`` has one row per chunk."""

    parcels: DataFrame
    dtype: np.dtype
    n_blocks: int


def estimate_num_blocks(
    df: DataFrame, n_rows: int, row_bytes: int, block_bytes: int = BLOCK_BYTES
) -> int:
    """Return a block count that keeps blocks within ``block_bytes`` and uses every core unless the input is tiny."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(n_rows / max(block_bytes // row_bytes, 1)),
        min(n_cores, n_rows // 128),
    )


def spans(
    n_rows: int, row_bytes: int, span_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split rows into slices of at most ``span_bytes``, with at least one row per slice."""
    step = max(span_bytes // max(row_bytes, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def make_records(dtype: np.dtype, *fields: ArrayLike) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def concat_records(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is faster than copying field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def partition_records(records: np.ndarray, n_blocks: int) -> pa.RecordBatch:
    """Partition ``records`` into one chunk per non-empty block, preserving their order within each chunk."""
    block_ids = records[records.dtype.names[0]] % n_blocks
    order = np.argsort(block_ids.astype(np.min_scalar_type(n_blocks)), kind="stable")
    offsets = find_run_offsets(block_ids[order])
    buffers = map(
        pa.py_buffer,
        (
            (offsets * records.itemsize).astype(np.int32),
            records.take(order).view(np.uint8),
        ),
    )
    packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])
    return pa.record_batch({"block": block_ids[order[offsets[:-1]]], "records": packed})


def pack_blocks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    dtype: np.dtype,
    n_blocks: int,
) -> PackedBlocks:
    """Convert the rows of ``df`` to records with ``kernel`` and partition them into blocks."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                partition_records(kernel(batch[span]), n_blocks)
                for span in spans(len(batch), dtype.itemsize)
            )

    return PackedBlocks(df.mapInArrow(pack_batches, CHUNK_SCHEMA), dtype, n_blocks)


def unpack_blocks(
    blocks: PackedBlocks, kernel: Callable[[np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Convert each chunk to rows with ``kernel`` and checkpoint the result to shared storage."""
    with default_settings(blocks.parcels.sparkSession, SMALL_BATCH_CONF):
        return checkpoint_iteration(_map_chunks(blocks, kernel, schema))


def send(
    blocks: PackedBlocks,
    kernel: Callable[[np.ndarray], np.ndarray],
    dtype: np.dtype,
    n_blocks: int,
) -> PackedBlocks:
    """Apply ``kernel`` to each chunk and partition the resulting records into ``n_blocks`` blocks."""
    return PackedBlocks(
        _map_chunks(
            blocks,
            lambda records: partition_records(kernel(records), n_blocks),
            CHUNK_SCHEMA,
        ),
        dtype,
        n_blocks,
    )


def cogroup_to_blocks(
    inputs: Sequence[PackedBlocks],
    kernel: Callable[..., Iterable[np.ndarray]],
    dtype: np.dtype,
    n_blocks: int,
) -> PackedBlocks:
    """Run :func:`cogroup_blocks` with a ``kernel`` that yields records, and partition them into blocks."""
    chunks_df = cogroup_blocks(
        inputs,
        lambda *sides: (
            partition_records(records, n_blocks) for records in kernel(*sides)
        ),
        CHUNK_SCHEMA,
    )
    return PackedBlocks(chunks_df, dtype, n_blocks)


def sort_within_blocks(blocks: PackedBlocks) -> PackedBlocks:
    """Merge each block into one chunk sorted by the first field. Ties from the same input chunk keep their order."""

    def sort_block(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        records = concat_records(*chunks)
        yield records.take(np.argsort(records[records.dtype.names[0]], kind="stable"))

    return cogroup_to_blocks([blocks], sort_block, blocks.dtype, blocks.n_blocks)


def cogroup_blocks(
    inputs: Sequence[PackedBlocks],
    kernel: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``kernel`` once per block with its records from each input. The last input is an iterator of arrays.

    Unlike Spark's cogroup, this streams the last input instead of buffering it, so that input can be of any size.
    """
    dtypes = [blocks.dtype for blocks in inputs]
    n_blocks = inputs[0].n_blocks

    def cogroup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _iter_block_records(batches, dtypes), lambda entry: entry[0]
        ):
            buffered, streamed = [[np.empty(0, dtype)] for dtype in dtypes[:-1]], iter(
                ()
            )
            for _, side, records in group:
                if side == len(buffered):
                    streamed = chain(
                        [records], (next_records for *_, next_records in group)
                    )
                    break
                buffered[side].append(records)
            yield from kernel(
                *(concat_records(*arrays) for arrays in buffered), streamed
            )

    side_dfs = (
        blocks.parcels.select("block", "records", lit(side).alias("side"))
        for side, blocks in enumerate(inputs)
    )
    union_df = reduce(DataFrame.union, side_dfs)
    n_cores = union_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_blocks, n_cores * math.ceil(n_blocks / (BLOCKS_PER_TASK * n_cores)))
    partitioned_df = union_df.repartitionById(
        n_tasks, (col("block") % n_tasks).cast("int")
    )
    return partitioned_df.sortWithinPartitions("block", "side").mapInArrow(
        cogroup_batches, schema
    )


@contextmanager
def stored(blocks: PackedBlocks) -> Iterator[PackedBlocks]:
    """Persist ``blocks`` to shared storage for the duration of the context, and clean up upstream shuffle files."""
    spark = blocks.parcels.sparkSession
    with staging_folder(spark) as folder:
        with default_settings(spark, SMALL_BATCH_CONF | SHUFFLE_CLEANUP_CONF):
            blocks.parcels.write.options(**SMALL_PAGE_OPTIONS).parquet(
                f"{folder}/parcels"
            )
        yield replace(
            blocks,
            parcels=spark.read.schema(blocks.parcels.schema).parquet(
                f"{folder}/parcels"
            ),
        )


def _map_chunks(
    blocks: PackedBlocks, kernel: Callable[[np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    dtype = blocks.dtype

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            kernel(np.frombuffer(chunk.as_buffer(), dtype))
            for batch in batches
            for chunk in batch["records"]
        )

    return blocks.parcels.select("records").mapInArrow(apply_kernel, schema)


def _iter_block_records(
    batches: Iterator[pa.RecordBatch], dtypes: Sequence[np.dtype]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(block, side, records)`` for each run of chunks in a batch that share a block and side."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        sides = batch["side"].to_numpy()
        packed = batch["records"].cast(pa.large_binary())
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64)[packed.offset :]
        for start, end in pairwise(find_run_offsets(block_ids, sides)):
            yield block_ids[start], sides[start], np.frombuffer(
                data[offsets[start] : offsets[end]], dtypes[sides[start]]
            )
