"""Build a cosine k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Each node starts with random neighbours, which are replaced by candidates from :mod:`keyload.llm.cells`. Each pass
combines forward and reverse edges into a *neighbourhood* per node (``circles`` in the code), joins the neighbourhoods
to their members' vectors, and runs a local join to score pairs of members, i.e. neighbours of neighbours. Neighbourhood
size is fixed, so a pass is linear in the number of nodes even if one hub is the nearest neighbour of all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from keyload.llm.arrays import (
    ABSENT,
    flat,
    make_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
)
from keyload.llm.blocks import (
    PackedBlocks,
    estimate_num_blocks,
    cogroup_to_blocks,
    concat_records,
    pack_blocks,
    make_records,
    send,
    sort_within_blocks,
    spans,
    stored,
    unpack_blocks,
)
from keyload.llm.cells import generate_cell_candidates
from keyload.llm.frames import checkpoint_iteration
from keyload.llm.vectors import (
    CACHE_BYTES,
    ENTRY_DTYPE,
    FETCH_BYTES,
    UNSCORED,
    get_score_thresholds,
    select_top_entries,
    update_neighbour_lists,
    merge_candidates,
    get_node_dtype,
    assign_node_ids,
    pack_points,
    pad_to_matrix,
    make_point_dtype,
    normalise_points,
    prepare_vectors,
    prune_candidates,
)

OFFERS_PER_MEETING = 3
# Blocks per core in each batch, and the maximum number of batches. Batches grow to stay within that limit, because
# each one scans all vectors.
WAVE_BLOCKS, MAX_WAVES = 16, 64
WANTED = np.dtype([("node", "i8"), ("block", "i4")])


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN index: the input ``rows`` (id, vector), their distinct vectors as ``nodes``, and adjacency ``links``.

    All three are materialised in the shared directory. ``links.members`` holds a node's forward and reverse neighbours.
    """

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    n_nodes: int
    dimension: int


def build_graph(
    embeddings: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    degree: int = 32,
    max_passes: int = 12,
    convergence_threshold: float = 0.2,
) -> NeighbourGraph:
    """Build the k-NN graph, stopping once the fraction of edges a pass replaces is at most ``convergence_threshold``.

    Identical vectors are deduplicated into one node, so duplicates cannot fill a neighbour list. Rows with a null key
    are dropped, as are vectors that are null, empty, zero or have a null or non-finite component. Duplicate rows count
    once, shorter vectors are zero-padded, other columns are ignored, and empty input produces an empty graph.

    Each pass is checkpointed, so losing an executor recomputes at most part of one pass. Blocks are sized by the bytes
    their neighbourhoods fetch, so task memory does not grow with row count or dimension. Vectors are fetched in
    batches, so only a fraction of the replicated vectors is on disk at a time.
    """
    rows = checkpoint_iteration(prepare_vectors(embeddings, key, vector))
    nodes, n_nodes = assign_node_ids(rows)
    dimension = nodes.agg(F.max(size("vector"))).first()[0] or 0
    n_slots = min(2 * degree + 1, max(n_nodes, 1))
    neighbourhood_dtype = np.dtype(
        [
            ("node", "i8"),
            ("bar", "f8"),
            ("n_fresh", "i8"),
            ("members", get_node_dtype(n_nodes), (n_slots,)),
        ]
    )
    slot_bytes = (
        make_point_dtype(dimension).itemsize + OFFERS_PER_MEETING * ENTRY_DTYPE.itemsize
    )
    n_blocks = estimate_num_blocks(nodes, n_nodes, n_slots * slot_bytes, FETCH_BYTES)

    random_ids_sql = f"transform(sequence(1, {degree}), draw -> pmod(xxhash64(node, draw), {max(n_nodes, 1)}))"
    random_neighbours = nodes.selectExpr(
        "node", f"array_remove(array_distinct({random_ids_sql}), node) AS ids"
    )
    with stored(
        pack_points(nodes, dimension, n_blocks)
    ) as points, ExitStack() as checkpoint_stack:
        candidates = [
            pack_blocks(
                random_neighbours, _make_unscored_entries, ENTRY_DTYPE, n_blocks
            ),
            generate_cell_candidates(nodes, n_nodes, points),
        ]
        initial_lists = cogroup_to_blocks(
            candidates,
            partial(_init_neighbour_lists, degree, n_blocks),
            ENTRY_DTYPE,
            n_blocks,
        )
        neighbour_lists = checkpoint_stack.enter_context(stored(initial_lists))
        for _ in range(max_passes):
            with stored(
                _build_neighbourhoods(
                    points, neighbour_lists, degree, neighbourhood_dtype
                )
            ) as neighbourhoods:
                with _generate_candidates(
                    points, neighbourhoods, n_nodes, degree
                ) as new_candidates:
                    neighbour_lists, n_updated = update_neighbour_lists(
                        neighbour_lists,
                        new_candidates,
                        degree,
                        degree,
                        checkpoint_stack,
                    )
            if n_updated <= convergence_threshold * degree * n_nodes:
                break
        with stored(
            _build_neighbourhoods(points, neighbour_lists, degree, neighbourhood_dtype)
        ) as neighbourhoods:
            links = unpack_blocks(
                neighbourhoods,
                _neighbourhoods_to_links,
                "node bigint, members array<bigint>",
            )
    return NeighbourGraph(rows, nodes, links, n_nodes, dimension)


def _make_unscored_entries(rows: pa.RecordBatch) -> np.ndarray:
    ids, offsets = flat(rows["ids"])
    return make_records(
        ENTRY_DTYPE,
        rows["node"].to_numpy()[offsets_to_parent_indices(offsets)],
        ids,
        UNSCORED,
        True,
    )


def _init_neighbour_lists(
    degree: int, n_blocks: int, drawn: np.ndarray, offers: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the top candidates in ``offers`` for each node of a block, padded with random neighbours from ``drawn``."""
    yield merge_candidates(
        merge_candidates(drawn[:0], offers, degree, n_blocks),
        iter([drawn]),
        degree,
        n_blocks,
    )


def _neighbourhoods_to_links(circles: np.ndarray) -> pa.RecordBatch:
    row_indices, slots = np.nonzero(circles["members"] != ABSENT)
    members = make_list_array(
        row_indices,
        len(circles),
        circles["members"][row_indices, slots].astype(np.int64),
    )
    return pa.record_batch({"node": circles["node"].copy(), "members": members})


def _build_neighbourhoods(
    points: PackedBlocks,
    neighbour_lists: PackedBlocks,
    degree: int,
    neighbourhood_dtype: np.dtype,
) -> PackedBlocks:
    """Group each node with its neighbours and the ``degree`` reverse neighbours that rank it highest.

    The first ``n_fresh`` members of each neighbourhood are new.
    """
    n_blocks, (n_slots,) = (
        neighbour_lists.n_blocks,
        neighbourhood_dtype["members"].shape,
    )

    def reverse_edges(edges: np.ndarray) -> np.ndarray:
        offsets = find_run_offsets(edges["node"])
        ranks = np.arange(len(edges)) - offsets[offsets_to_parent_indices(offsets)]
        return prune_candidates(
            make_records(
                ENTRY_DTYPE, edges["id"], edges["node"], -ranks / degree, edges["fresh"]
            ),
            degree,
        )

    def merge_edges(
        block_points: np.ndarray,
        forward: np.ndarray,
        backward_chunks: Iterator[np.ndarray],
    ) -> Iterator[np.ndarray]:
        nodes = block_points["node"]
        backward = merge_candidates(forward[:0], backward_chunks, degree, n_blocks)
        edges = np.concatenate(
            [
                make_records(ENTRY_DTYPE, nodes, nodes, UNSCORED, False),
                forward,
                backward,
            ]
        )
        edges = edges.take(np.argsort(~edges["fresh"], kind="stable"))
        edges = edges.take(
            select_top_entries(
                edges["node"] // n_blocks,
                edges["id"],
                edges["fresh"].astype("i1"),
                n_slots,
            )
        )
        n_fresh = np.bincount(edges["node"] // n_blocks, edges["fresh"])
        members = pad_to_matrix(
            edges["id"], find_run_offsets(edges["node"]), n_slots, ABSENT
        )
        yield make_records(
            neighbourhood_dtype,
            nodes,
            get_score_thresholds(nodes, forward, degree, n_blocks),
            n_fresh,
            members,
        )

    return cogroup_to_blocks(
        [
            points,
            neighbour_lists,
            send(neighbour_lists, reverse_edges, ENTRY_DTYPE, n_blocks),
        ],
        merge_edges,
        neighbourhood_dtype,
        n_blocks,
    )


@contextmanager
def _generate_candidates(
    points: PackedBlocks, circles: PackedBlocks, n_nodes: int, degree: int
) -> Iterator[PackedBlocks]:
    """Yield the candidate edges from all neighbourhoods, valid only inside the ``with`` block.

    The vectors fetched for one batch are released before the next batch runs.
    """
    n_blocks = circles.n_blocks
    member_dtype = np.dtype([("block", "i8"), ("bar", "f8"), ("point", points.dtype)])
    n_cores = circles.parcels.sparkSession.sparkContext.defaultParallelism
    blocks_per_batch = max(WAVE_BLOCKS * n_cores, math.ceil(n_blocks / MAX_WAVES))

    def attach_thresholds(
        block_points: np.ndarray, neighbourhood_chunks: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        yield make_records(
            member_dtype,
            block_points["node"],
            concat_records(*neighbourhood_chunks)["bar"],
            block_points,
        )

    with ExitStack() as stack:
        points_with_thresholds = cogroup_to_blocks(
            [points, circles],
            attach_thresholds,
            member_dtype,
            estimate_num_blocks(points.parcels, n_nodes, member_dtype.itemsize),
        )
        members = stack.enter_context(
            stored(sort_within_blocks(points_with_thresholds))
        )
        batches = (
            range(start, min(start + blocks_per_batch, n_blocks))
            for start in range(0, n_blocks, blocks_per_batch)
        )
        *earlier_batches, last_batch = (
            _generate_batch_candidates(members, circles, batch, degree)
            for batch in batches
        )
        stored_dfs = [
            stack.enter_context(stored(candidates)).parcels
            for candidates in earlier_batches
        ]
        yield PackedBlocks(
            reduce(DataFrame.union, stored_dfs, last_batch.parcels),
            ENTRY_DTYPE,
            n_blocks,
        )


def _generate_batch_candidates(
    members: PackedBlocks, circles: PackedBlocks, batch: range, degree: int
) -> PackedBlocks:
    """Fetch each member's vector and score threshold once per block in ``batch``, then run the local join."""
    n_blocks, n_source_blocks, (dimension,) = (
        circles.n_blocks,
        members.n_blocks,
        members.dtype["point"]["vector"].shape,
    )

    def build_requests(block: np.ndarray) -> np.ndarray:
        member_ids = block["members"][block["n_fresh"] > 0]
        nodes = np.sort(member_ids[member_ids != ABSENT])
        return make_records(
            WANTED,
            nodes[find_run_offsets(nodes)[:-1]],
            block["node"][0] % n_blocks - batch.start,
        )

    def fetch_members(
        block_members: np.ndarray, requests: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        for chunk in requests:
            for row_slice in spans(len(chunk), block_members.itemsize):
                copies = block_members.take(chunk["node"][row_slice] // n_source_blocks)
                copies["block"] = chunk["block"][row_slice]
                yield copies

    batch_df = circles.parcels.filter(col("block").between(batch[0], batch[-1]))
    batch_neighbourhoods = PackedBlocks(
        batch_df.withColumn("block", col("block") - batch.start),
        circles.dtype,
        len(batch),
    )
    fetched = cogroup_to_blocks(
        [members, send(batch_neighbourhoods, build_requests, WANTED, n_source_blocks)],
        fetch_members,
        members.dtype,
        len(batch),
    )
    return cogroup_to_blocks(
        [batch_neighbourhoods, fetched],
        partial(_run_local_join, dimension, degree),
        ENTRY_DTYPE,
        n_blocks,
    )


def _run_local_join(
    dimension: int, degree: int, circles: np.ndarray, fetched: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Score the pairs not yet compared in each neighbourhood of a block, and yield each member's top candidates."""
    circles = circles.compress(circles["n_fresh"] > 0)
    occupied = circles["members"] != ABSENT
    n_fresh = circles["n_fresh"]
    slots = np.arange(occupied.shape[1])
    members = np.zeros(occupied.shape, np.int64)
    nodes, members[occupied] = np.unique(
        circles["members"][occupied], return_inverse=True
    )
    unit_vectors = np.empty((len(nodes), dimension))
    thresholds = np.empty(len(nodes))
    for chunk in fetched:
        indices = np.searchsorted(nodes, chunk["point"]["node"])
        unit_vectors[indices], thresholds[indices] = (
            normalise_points(chunk["point"]),
            chunk["bar"],
        )
    candidates = []
    for row_slice in spans(
        len(members), 8 * len(slots) * max(dimension, len(slots)), CACHE_BYTES
    ):
        slice_members = members[row_slice]
        stale = slots >= n_fresh[row_slice, None]
        vectors = unit_vectors[slice_members]
        scores = vectors @ vectors.transpose(0, 2, 1)
        np.copyto(
            scores,
            -np.inf,
            where=~occupied[row_slice, None] | (stale[:, None] & stale[:, :, None]),
        )
        scores[:, slots, slots] = -np.inf
        scores = scores.reshape(-1, len(slots))
        active = np.flatnonzero(occupied[row_slice])
        for _ in range(OFFERS_PER_MEETING):
            best = scores[active].argmax(axis=1)
            above_threshold = (
                scores[active, best] > thresholds[slice_members.flat[active]]
            )
            active = active[above_threshold]
            best = best[above_threshold]
            candidates.append(
                (
                    slice_members.flat[active],
                    slice_members[active // len(slots), best],
                    scores[active, best],
                )
            )
            scores[active, best] = -np.inf
    if candidates:
        sources, targets, scores = map(np.concatenate, zip(*candidates))
        yield prune_candidates(
            make_records(ENTRY_DTYPE, nodes[sources], nodes[targets], scores, True),
            degree,
        )
