from __future__ import annotations

import numpy as np

from keyload.llm.cells import NUM_PARTITIONINGS, partition_into_cells
from keyload.llm.neighbour_graph import build_graph
from keyload.llm.vectors import pack_points
from keyload.workspace import create_small_df


def test_oversized_cell_is_split_without_losing_nodes(spark):
    # All vectors have the same direction, so in each partitioning they share the same nearest pivot.
    nodes_df = spark.range(2000).selectExpr(
        "id AS node", "array(1 + id / 2000, 0D) AS vector"
    )
    cells = partition_into_cells(
        nodes_df, 2000, pack_points(nodes_df, 2, 4), cell_nodes=200
    )
    assignments = np.concatenate(
        [np.frombuffer(row.records, cells.dtype) for row in cells.parcels.collect()]
    )
    assert (
        np.bincount(assignments["point"]["node"]).tolist() == [NUM_PARTITIONINGS] * 2000
    )
    assert np.bincount(assignments["block"]).max() < 260


def test_initial_graph_has_high_nearest_neighbour_recall(spark):
    rows = enumerate(np.random.default_rng(5).normal(size=(2000, 16)).tolist())
    graph = build_graph(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>"),
        degree=8,
        max_passes=0,
    )
    node_rows = graph.nodes.join(graph.links, "node").orderBy("node").collect()
    unit_vectors = np.array(
        [row.vector / np.linalg.norm(row.vector) for row in node_rows]
    )
    nearest = np.argsort(unit_vectors @ unit_vectors.T)[:, -2]
    assert (
        len(node_rows) == 2000
        and np.mean(
            [neighbour in row.members for row, neighbour in zip(node_rows, nearest)]
        )
        > 0.9
    )
