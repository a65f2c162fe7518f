"""Initialise NN-descent with better-than-random neighbours, which saves most of its iterations on a large table.

A *cell* is the set of nodes that share a nearest pivot (a Voronoi cell). The nodes are partitioned into cells several
times with different pivots, and each node gets a few candidate neighbours from each of its cells. The pivots are a
sample of the nodes, limited to ``BLOCK_BYTES``. Cells too large for one task are split randomly, so no node is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keyload.llm.arrays import mix64, lengths_to_offsets
from keyload.llm.blocks import (
    BLOCK_BYTES,
    PackedBlocks,
    cogroup_to_blocks,
    concat_records,
    make_records,
    send,
    spans,
    unpack_blocks,
)
from keyload.llm.vectors import (
    CACHE_BYTES,
    ENTRY_DTYPE,
    to_unit_matrix,
    normalise_points,
)

NUM_PARTITIONINGS = 8
MIN_PIVOTS = 32
CELL_NODES, CELL_BYTES = 20_000, 8 << 20
# Target average cell size as a fraction of capacity, leaving headroom for larger cells.
CELL_FILL_FACTOR = 0.75
OFFERS_PER_CELL, HEATS = 8, 32


def generate_cell_candidates(
    nodes_df: DataFrame, n_nodes: int, points: PackedBlocks
) -> PackedBlocks:
    """Return candidate neighbours for each node from its cells. ``points`` is the packed form of ``nodes_df``."""
    if n_nodes < NUM_PARTITIONINGS:
        return PackedBlocks(points.parcels.limit(0), ENTRY_DTYPE, points.n_blocks)
    cell_nodes = min(CELL_NODES, math.ceil(CELL_BYTES / points.dtype.itemsize))
    return cogroup_to_blocks(
        [partition_into_cells(nodes_df, n_nodes, points, cell_nodes)],
        _find_near_pairs,
        ENTRY_DTYPE,
        points.n_blocks,
    )


def partition_into_cells(
    nodes_df: DataFrame, n_nodes: int, points: PackedBlocks, cell_nodes: int
) -> PackedBlocks:
    """Assign each point to one cell per partitioning, splitting cells into blocks of up to roughly ``cell_nodes``."""
    target_pivots = max(
        MIN_PIVOTS, math.ceil(n_nodes / (CELL_FILL_FACTOR * cell_nodes))
    )
    n_pivots = min(
        target_pivots,
        n_nodes // NUM_PARTITIONINGS,
        max(BLOCK_BYTES // (NUM_PARTITIONINGS * points.dtype.itemsize), 1),
    )
    # Node IDs are assigned in hash order, so the lowest IDs form a random sample.
    sample = (
        nodes_df.filter(col("node") < NUM_PARTITIONINGS * n_pivots)
        .toArrow()
        .sort_by("node")
    )
    pivots = to_unit_matrix(sample["vector"], *points.dtype["vector"].shape).astype(
        np.float32
    )
    member_dtype = np.dtype([("block", "i8"), ("point", points.dtype)])

    def assign_cells(block: np.ndarray) -> np.ndarray:
        score_batches = (
            block["vector"][span] @ pivots.T
            for span in spans(len(block), 4 * len(pivots))
        )
        nearest = np.concatenate(
            [
                scores.reshape(-1, NUM_PARTITIONINGS, n_pivots).argmax(axis=2)
                for scores in score_batches
            ]
        )
        return (nearest + n_pivots * np.arange(NUM_PARTITIONINGS)).ravel()

    def count_per_cell(block: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(assign_cells(block), return_counts=True)), ["cell", "n"]
        )

    cell_sizes = (
        unpack_blocks(points, count_per_cell, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    n_splits = np.zeros(len(pivots), np.int64)
    n_splits[cell_sizes["cell"].to_numpy()] = -(
        -cell_sizes["n"].to_numpy() // cell_nodes
    )
    block_offsets = lengths_to_offsets(n_splits)

    def assign_blocks(block: np.ndarray) -> np.ndarray:
        cells = assign_cells(block)
        replicas = np.repeat(block, NUM_PARTITIONINGS)
        salts = mix64((replicas["node"] * len(pivots) + cells).view(np.uint64)).view(
            np.int64
        )
        return make_records(
            member_dtype, block_offsets[cells] + salts % n_splits[cells], replicas
        )

    return send(points, assign_blocks, member_dtype, int(block_offsets[-1]))


def _find_near_pairs(residents: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Split a cell into up to ``HEATS`` groups, find each node's nearest neighbour per group, and yield the top k."""
    points = concat_records(*residents)["point"]
    points = points.take(np.argsort(points["node"]))
    nodes = points["node"]
    unit_vectors = normalise_points(points)
    indices = np.arange(len(points))
    vectors_f32 = unit_vectors.astype(np.float32)
    group_size = math.ceil(len(points) / HEATS)
    best_indices = np.zeros((len(points), HEATS), np.int32)
    best_scores = np.full((len(points), HEATS), -np.inf, np.float32)
    for group, start in enumerate(range(0, len(points), group_size)):
        for span in spans(len(points), 4 * group_size, CACHE_BYTES):
            scores = vectors_f32[span] @ vectors_f32[start : start + group_size].T
            diagonal = indices[
                max(start, span.start) : min(start + group_size, span.stop)
            ]
            scores[diagonal - span.start, diagonal - start] = -np.inf
            best = scores.argmax(axis=1)
            best_indices[span, group], best_scores[span, group] = (
                start + best,
                scores[indices[: len(best)], best],
            )
    candidates = []
    for groups in np.argsort(-best_scores, axis=1, kind="stable")[
        :, :OFFERS_PER_CELL
    ].T:
        neighbours = best_indices[indices, groups]
        pairs = make_records(
            ENTRY_DTYPE,
            nodes,
            nodes[neighbours],
            np.einsum("ij,ij->i", unit_vectors, unit_vectors[neighbours]),
            True,
        )
        candidates.append(pairs.compress(best_scores[indices, groups] > -np.inf))
    yield concat_records(*candidates)
