"""Vector and neighbour list utilities shared by graph construction and graph search.

A *neighbour list* holds the best known neighbours of a ``node``, nearest first. Each entry is an ``ENTRY_DTYPE`` record
with an ``id`` and a ``score``, and is marked ``fresh`` until it has been expanded. A block's lists are stored in one
packed chunk, sorted by node. Node IDs are contiguous, so ``node // n_blocks`` is a node's index within its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    floor,
    least,
    lit,
    log2,
    sqrt,
    transform,
    xxhash64,
)

from keyload.llm.arrays import flat, ranges, find_run_offsets
from keyload.llm.blocks import (
    CHUNK_SCHEMA,
    PackedBlocks,
    concat_records,
    pack_blocks,
    partition_records,
    cogroup_blocks,
    make_records,
    sort_within_blocks,
    stored,
)
from keyload.llm.frames import checkpoint_iteration
from keyload.operators.skew import with_prefix_sum
from keyload.workspace import add_column_without_pushdown

# Maximum bytes that a block fetches from other blocks to hold in memory at once.
FETCH_BYTES = 16 << 20
# Vectors are multiplied in batches small enough to fit in the CPU cache.
CACHE_BYTES = 1 << 19
UNSCORED = -2.0
ENTRY_DTYPE = np.dtype([("node", "i8"), ("id", "i8"), ("score", "f8"), ("fresh", "?")])


def prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return the distinct (``id``, ``vector``) rows that have a non-null key and a finite, non-zero vector.

    Each vector is scaled by a power of two to roughly unit magnitude. This prevents overflow when squaring and
    leaves cosine similarities bit-for-bit identical.
    """
    typed_df = df.select(
        col(key).cast("bigint").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    valid_df = typed_df.dropna().filter(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    exponent = floor(log2(array_max(transform("vector", F.abs))))
    with_scale_df = add_column_without_pushdown(
        valid_df, "scale", F.pow(2, least(exponent, lit(1023)))
    )
    return with_scale_df.selectExpr(
        "id", "transform(vector, x -> x / scale + 0) AS vector"
    ).distinct()


def assign_node_ids(df: DataFrame) -> tuple[DataFrame, int]:
    """Assign each distinct ``vector`` a zero-based ``node`` ID in hash order, and return the nodes and their count."""
    distinct_df = df.select("vector").distinct().withColumn("one", lit(1))
    nodes_df, n_nodes = with_prefix_sum(
        distinct_df, [xxhash64("vector"), "vector"], "one", "node"
    )
    return checkpoint_iteration(nodes_df.select("node", "vector")), n_nodes


def cosine_similarity(left: str, right: str) -> Column:
    """Return the cosine similarity of two vector columns in double precision. The shorter vector is zero-padded."""

    def dot(x_col: str, y_col: str) -> Column:
        return expr(
            f"aggregate(zip_with({x_col}, {y_col}, (x, y) -> coalesce(x * y, 0)), 0D, (a, b) -> a + b)"
        )

    return dot(left, right) / (sqrt(dot(left, left)) * sqrt(dot(right, right)))


def get_node_dtype(n_nodes: int) -> str:
    return "i4" if n_nodes < 1 << 31 else "i8"


def make_point_dtype(dimension: int) -> np.dtype:
    return np.dtype([("node", "i8"), ("norm", "f8"), ("vector", "f4", (dimension,))])


def pack_points(nodes_df: DataFrame, dimension: int, n_blocks: int) -> PackedBlocks:
    """Pack each node's float32 vector, zero-padded or truncated to ``dimension``, with the norm of the full vector."""
    dtype = make_point_dtype(dimension)

    def to_points(batch: pa.RecordBatch) -> np.ndarray:
        matrix = pad_to_matrix(*flat(batch["vector"]), dimension, 0.0)
        return make_records(
            dtype,
            batch["node"].to_numpy(),
            _compute_row_norms(matrix),
            matrix[:, :dimension],
        )

    return sort_within_blocks(
        pack_blocks(
            nodes_df.select("node", col("vector").cast("array<float>")),
            to_points,
            dtype,
            n_blocks,
        )
    )


def normalise_points(points: np.ndarray) -> np.ndarray:
    """Return the vectors of packed points divided by their norms, in double precision."""
    return points["vector"] / points["norm"][:, None]


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a float64 matrix of the vectors, L2-normalised and then zero-padded or truncated to ``dimension``."""
    matrix = pad_to_matrix(*flat(vectors), dimension, 0.0)
    matrix /= _compute_row_norms(matrix)[:, None]
    return matrix[:, :dimension]


def pad_to_matrix(
    values: np.ndarray, offsets: np.ndarray, min_width: int, fill_value: float
) -> np.ndarray:
    """Pad flattened lists into the rows of a matrix with at least ``min_width`` columns and ``fill_value``'s dtype."""
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max(initial=min_width)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _compute_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def get_score_thresholds(
    nodes: np.ndarray, entries: np.ndarray, k: int, n_blocks: int
) -> np.ndarray:
    """Return the score needed to enter the top ``k`` ``entries`` for each of the given ``nodes`` in a block."""
    list_offsets = find_run_offsets(entries["node"])
    local_indices = nodes // n_blocks
    kth_entries = entries.take(list_offsets[:-1][np.diff(list_offsets) >= k] + k - 1)
    full_list_indices = kth_entries["node"] // n_blocks
    thresholds = np.full(
        local_indices.max(initial=full_list_indices.max(initial=0)) + 1, UNSCORED
    )
    thresholds[full_list_indices] = kth_entries["score"]
    return thresholds[local_indices]


def select_top_entries(
    group_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` distinct IDs, ordered by group and descending score.

    If an ID is duplicated within a group, its first occurrence is used.
    """
    _, first_indices = np.unique(
        group_ids * (ids.max(initial=0) + 1) + ids, return_index=True
    )
    return _first_n_per_group(
        first_indices[np.lexsort((-scores[first_indices], group_ids[first_indices]))],
        group_ids,
        k,
    )


def select_fresh_entries(entries: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` nearest fresh entries in each neighbour list."""
    return _first_n_per_group(np.flatnonzero(entries["fresh"]), entries["node"], n)


def _first_n_per_group(
    indices: np.ndarray, group_ids: np.ndarray, n: int
) -> np.ndarray:
    group_offsets = find_run_offsets(group_ids[indices])
    return indices[ranges(group_offsets[:-1], np.minimum(np.diff(group_offsets), n))]


def prune_candidates(candidates: np.ndarray, k: int) -> np.ndarray:
    """Keep at most the top ``k`` candidates per node, to limit skew from hub nodes that are close to all others."""
    _, group_ids, counts = np.unique(
        candidates["node"], return_inverse=True, return_counts=True
    )
    keep_mask = counts[group_ids] <= k
    hot_indices = np.flatnonzero(~keep_mask)
    keep_mask[
        hot_indices[
            select_top_entries(
                group_ids[hot_indices],
                candidates["id"][hot_indices],
                candidates["score"][hot_indices],
                k,
            )
        ]
    ] = True
    return candidates.compress(keep_mask)


def merge_candidates(
    entries: np.ndarray, candidate_batches: Iterator[np.ndarray], k: int, n_blocks: int
) -> np.ndarray:
    """Merge candidates into a block's neighbour lists one batch at a time, keeping the top ``k`` per node."""
    for batch in candidate_batches:
        combined = concat_records(
            entries,
            batch.compress(
                batch["score"]
                >= get_score_thresholds(batch["node"], entries, k, n_blocks)
            ),
        )
        entries = combined.take(
            select_top_entries(
                combined["node"] // n_blocks, combined["id"], combined["score"], k
            )
        )
    return entries


def update_neighbour_lists(
    neighbour_lists: PackedBlocks,
    candidates: PackedBlocks,
    k: int,
    n_expanded: int,
    exit_stack: ExitStack,
) -> tuple[PackedBlocks, int]:
    """Merge in the ``candidates`` found by expanding the first ``n_expanded`` fresh entries of each neighbour list.

    The updated lists are materialized and replace the previous ones in ``exit_stack``. Returns the updated lists and
    the number of fresh entries.
    """
    n_blocks = neighbour_lists.n_blocks

    def merge_block(
        entries: np.ndarray, candidate_batches: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        entries = entries.compress(entries["score"] > UNSCORED)
        entries["fresh"][select_fresh_entries(entries, n_expanded)] = False
        entries = merge_candidates(entries, candidate_batches, k, n_blocks)
        if len(entries):
            yield partition_records(entries, n_blocks).append_column(
                "n_fresh", pa.array([int(entries["fresh"].sum())])
            )

    merged_lists = PackedBlocks(
        cogroup_blocks(
            [neighbour_lists, candidates],
            merge_block,
            f"{CHUNK_SCHEMA}, n_fresh bigint",
        ),
        ENTRY_DTYPE,
        n_blocks,
    )
    with exit_stack.pop_all():
        updated_lists = exit_stack.enter_context(stored(merged_lists))
    return updated_lists, updated_lists.parcels.agg(F.sum("n_fresh")).first()[0] or 0
