"""Connected components and longest paths for edge lists with ``before`` and ``after`` bigint columns.

No task holds more than ``edges_per_task`` edges. Each iteration is materialized to the shared directory, so losing
an executor requires recomputing at most one iteration.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, spark_partition_id

from keyload.operators.skew import lookup_join, salted_join
from keyload.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with a representative node of its ``component``, ignoring edge direction.

    Until the graph fits in one task, each node is contracted into the neighbour with the smallest hash, which
    roughly halves the graph
    (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    edges, contractions = materialize(edges), []
    while edges.count() > edges_per_task:
        contractions.append(
            materialize(_select_representatives(edges, seed=len(contractions)))
        )
        edges = materialize(_contract_edges(edges, contractions[-1]))

    components_df = edges.coalesce(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    for representatives_df in reversed(contractions):
        labeled_df = salted_join(
            representatives_df,
            components_df.withColumnRenamed("node", "leader"),
            ["leader"],
            ["node"],
            "left",
        )
        components_df = materialize(
            labeled_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components_df


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_df = edges.selectExpr(
        "explode(array(before, after)) AS node",
        f"if(xxhash64({seed}, before) < xxhash64({seed}, after), before, after) AS leader",
    )
    return endpoints_df.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _contract_edges(edges: DataFrame, representatives_df: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("before", "after"), ("after", "before")):
        joined_df = salted_join(
            edges,
            representatives_df.withColumnRenamed("node", endpoint),
            [endpoint],
            [other_endpoint],
        )
        edges = joined_df.select(col("leader").alias(endpoint), other_endpoint)
    normalized_df = edges.selectExpr(
        "least(before, after) AS before", "greatest(before, after) AS after"
    )
    return normalized_df.filter("before != after").distinct()


def _union_find(chunks):
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for chunk in chunks:
        for src, dst in zip(chunk["before"].to_pylist(), chunk["after"].to_pylist()):
            parent[find_root(dst)] = find_root(src)
    nodes = list(parent)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )


def longest_path_lengths(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with an incoming edge and the ``length``, in nodes, of the longest path ending at it.

    Every edge must point to a higher node id. Edges are range-partitioned into blocks of consecutive nodes, and
    paths of any length within a block are resolved in one step. Each iteration recomputes, in parallel, only the
    blocks that received a longer path from another block, so a path costs one iteration per block it crosses.
    """
    edges = materialize(edges)
    n_blocks = max(1, math.ceil(edges.count() / edges_per_task))
    if n_blocks == 1:
        return _relax_blocks(edges.selectExpr("*", "0 AS block", "1 AS length")).drop(
            "source"
        )

    partitioned_df = edges.repartitionByRange(n_blocks, "after", "before")
    blocks_df = materialize(partitioned_df.withColumn("block", spark_partition_id()))
    updated_df = materialize(_relax_blocks(blocks_df.withColumn("length", lit(1))))
    lengths_df = updated_df.drop("source")
    while True:
        frontier_df = lookup_join(
            blocks_df,
            updated_df.selectExpr("node AS before", "source"),
            ["before"],
            ["after"],
        )
        active_blocks_df = materialize(
            frontier_df.filter("block != source").select("block").distinct()
        )
        if active_blocks_df.isEmpty():
            return lengths_df
        active_edges_df = lookup_join(
            blocks_df, active_blocks_df, ["block"], [], "left_semi"
        )
        known_lengths_df = lengths_df.toDF("before", "length")
        relaxed_df = _relax_blocks(
            lookup_join(
                active_edges_df, known_lengths_df, ["before"], ["after"], "left"
            ).fillna({"length": 1})
        )
        updated_df = materialize(
            relaxed_df.join(lengths_df.toDF("node", "known"), "node")
            .filter("length > known")
            .drop("known")
        )
        lengths_df = materialize(
            lengths_df.union(updated_df.drop("source"))
            .groupBy("node")
            .agg(F.max("length").alias("length"))
        )


def _relax_blocks(edges: DataFrame) -> DataFrame:
    """Relax each block's edges and return each node's maximum ``length`` and the ``source`` block that produced it."""
    relaxed_df = edges.groupBy("block").applyInArrow(
        _relax_edges, "node bigint, length int, source int"
    )
    return relaxed_df.groupBy("node").agg(
        F.max("length").alias("length"), max_by("source", "length").alias("source")
    )


def _relax_edges(block: pa.Table) -> pa.Table:
    edges = block.sort_by("after").to_pydict()
    lengths = {}
    for src, dst, known_length in zip(edges["before"], edges["after"], edges["length"]):
        lengths[dst] = max(
            lengths.get(dst, 0), max(lengths.get(src, 0), known_length) + 1
        )
    nodes = pa.array(lengths.keys(), pa.int64())
    source_block = pa.repeat(block["block"][0], len(lengths))
    return pa.table(
        {
            "node": nodes,
            "length": pa.array(lengths.values(), pa.int32()),
            "source": source_block,
        }
    )
