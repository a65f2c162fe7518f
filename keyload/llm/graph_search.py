"""Batch approximate nearest-neighbour search, implemented as beam search over a neighbour graph.

Each query keeps a *beam* of its best nodes so far. Every iteration joins the nearest unexpanded nodes in the beam to
their adjacency lists, scores the resulting candidates in the blocks that store them, and keeps the top results. The
search ends once every node in every beam has been expanded. A wider beam therefore adds iterations rather than
making each one larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    lit,
    row_number,
    size,
    xxhash64,
)

from keyload.llm.arrays import (
    ABSENT,
    flat,
    lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
)
from keyload.llm.blocks import (
    CHUNK_SCHEMA,
    SMALL_BATCH_CONF,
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
from keyload.llm.frames import checkpoint_iteration
from keyload.llm.neighbour_graph import NeighbourGraph
from keyload.llm.training import take_bounded_sample
from keyload.llm.vectors import (
    CACHE_BYTES,
    ENTRY_DTYPE,
    UNSCORED,
    get_score_thresholds,
    cosine_similarity,
    update_neighbour_lists,
    select_fresh_entries,
    get_node_dtype,
    assign_node_ids,
    pack_points,
    pad_to_matrix,
    make_point_dtype,
    to_unit_matrix,
    normalise_points,
    prepare_vectors,
)
from keyload.session import default_settings
from keyload.workspace import create_small_df

EXPANSIONS_PER_STEP = 128
MAX_REQUEST_NODES = 64
FRONTIER_DTYPE = np.dtype([("node", "i8"), ("probe", "i8"), ("bar", "f8")])
# Vectors are shuffled in single precision; this bounds the resulting error in cosine similarity.
SCORE_TOLERANCE = 1e-6


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    beam: int = 128,
    skip_own: bool = True,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties are broken by the smaller
    id, and ``skip_own`` excludes the row with the same key and vector as the query. Queries that cannot be indexed
    produce no rows, duplicate queries are deduplicated, and a key with multiple vectors gets ``k`` rows per vector.
    Other columns are ignored. If the graph has fewer than ``k`` other rows, all of them are returned.

    The search is seeded with ``beam`` random nodes, plus the query's own vector if it is in the graph, so it is exact
    for graphs of at most ``beam`` nodes. A wider beam improves recall; see :func:`find_neighbours_with_recall`.
    """
    return next(
        _search_with_increasing_beam(graph, queries, k, beam, key, vector, skip_own)
    )


def find_neighbours_with_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    *,
    min_recall: float = 0.94,
    k: int = 5,
    beam: int = 128,
    **columns: str,
) -> DataFrame:
    """Run :func:`find_nearest_neighbours` for a subset of the graph's own rows and add a ``measured_recall`` column.

    Recall at a given beam width depends on the size and distribution of the data, so the width is doubled until
    recall against brute force reaches ``min_recall``. Each wider search resumes from the previous one's beams.
    """
    searches = _search_with_increasing_beam(graph, queries, k, beam, **columns)
    while True:
        neighbours_df = checkpoint_iteration(next(searches))
        recall = measure_recall(graph, neighbours_df, k=k)
        if recall >= min_recall or beam >= graph.n_nodes:
            return neighbours_df.withColumn("measured_recall", lit(recall))
        beam *= 2


def _search_with_increasing_beam(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
) -> Iterator[DataFrame]:
    """Yield search results indefinitely, starting at width ``beam`` and doubling it each time."""
    queries_df = checkpoint_iteration(prepare_vectors(queries, key, vector))
    probes, n_probes = assign_node_ids(queries_df)
    self_matches_df = probes.join(
        graph.nodes.withColumnRenamed("node", "own"), "vector", "left"
    )
    beams = self_matches_df.selectExpr("node", "array_compact(array(own)) AS ids")
    while True:
        beams = _run_beam_search(graph, probes, n_probes, beams, max(beam, k + 1))
        yield _rerank_beams(graph, queries_df, probes, beams, k, skip_own)
        beam *= 2


def _rerank_beams(
    graph: NeighbourGraph,
    queries_df: DataFrame,
    probes: DataFrame,
    beams: DataFrame,
    k: int,
    skip_own: bool,
) -> DataFrame:
    """Rerank each beam's top candidates by exact cosine similarity and map node ids back to row ids."""
    threshold = coalesce(get("scores", k), lit(UNSCORED))
    candidate_ids = explode(
        F.filter("ids", lambda _, i: get("scores", i) >= threshold - SCORE_TOLERANCE)
    )
    candidates_df = (
        beams.select("node", candidate_ids.alias("id"))
        .join(probes, "node")
        .selectExpr("vector", "id AS node")
    )
    candidates_df = candidates_df.join(
        graph.nodes.withColumnRenamed("vector", "other"), "node"
    )
    smallest_ids_df = _top_n_per_group(
        graph.rows.toDF("vec_id", "other"),
        Window.partitionBy("other").orderBy("vec_id"),
        k + 1,
    )
    scored_df = candidates_df.withColumns(
        {
            "score": cosine_similarity("vector", "other"),
            "is_equal": expr("vector = other"),
        }
    )
    hits_df = scored_df.join(smallest_ids_df.drop("rank"), "other").drop("other")
    pairs_df = queries_df.withColumnRenamed("id", "query_id").join(hits_df, "vector")
    pairs_df = (
        pairs_df.filter("query_id != vec_id OR NOT is_equal") if skip_own else pairs_df
    )
    rank_window = Window.partitionBy("query_id", xxhash64("vector")).orderBy(
        desc("score"), "vec_id"
    )
    return _top_n_per_group(pairs_df, rank_window, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_n_per_group(df: DataFrame, window: Window, n: int) -> DataFrame:
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= n)


def _run_beam_search(
    graph: NeighbourGraph,
    probes: DataFrame,
    n_probes: int,
    seeds_df: DataFrame,
    width: int,
) -> DataFrame:
    """Search from the ids in ``seeds_df`` plus random nodes, and return each probe's final ``ids`` and ``scores``."""
    max_degree = graph.links.agg(F.max(size("members"))).first()[0] or 1
    point_dtype = make_point_dtype(graph.dimension)
    link_dtype = _make_link_dtype(graph.n_nodes, max_degree)
    n_expansions = min(width, EXPANSIONS_PER_STEP)
    probe_bytes = max(
        point_dtype.itemsize,
        width * ENTRY_DTYPE.itemsize,
        n_expansions * link_dtype.itemsize,
    )
    n_probe_blocks = estimate_num_blocks(probes, n_probes, probe_bytes)
    n_blocks = estimate_num_blocks(
        graph.nodes, graph.n_nodes, max(point_dtype.itemsize, link_dtype.itemsize)
    )
    n_slots = min(n_expansions * max_degree // n_blocks + 1, MAX_REQUEST_NODES)

    def select_frontier(beams: np.ndarray) -> np.ndarray:
        entries = beams.take(select_fresh_entries(beams, n_expansions))
        return make_records(
            FRONTIER_DTYPE,
            entries["id"],
            entries["node"],
            get_score_thresholds(entries["node"], beams, width, n_probe_blocks),
        )

    random_ids_expr = f"transform(sequence(1, {width}), step -> pmod(bigint(hash(node)) + step, {max(graph.n_nodes, 1)}))"
    entry_points_df = seeds_df.selectExpr(
        "node", f"concat({random_ids_expr}, ids) AS members"
    )
    reached = _pack_links(
        entry_points_df, _make_link_dtype(graph.n_nodes, 2 * width), n_probe_blocks
    )
    beams, n_unexpanded = (
        PackedBlocks(
            create_small_df(probes.sparkSession, [], CHUNK_SCHEMA),
            ENTRY_DTYPE,
            n_probe_blocks,
        ),
        graph.n_nodes,
    )
    with (
        stored(pack_points(probes, graph.dimension, n_probe_blocks)) as probe_points,
        stored(pack_points(graph.nodes, graph.dimension, n_blocks)) as points,
        stored(
            sort_within_blocks(_pack_links(graph.links, link_dtype, n_blocks))
        ) as links,
        ExitStack() as exit_stack,
    ):
        while n_unexpanded:
            candidates = cogroup_to_blocks(
                [
                    points,
                    _build_score_requests(probe_points, reached, n_slots, n_blocks),
                ],
                _score_candidates,
                ENTRY_DTYPE,
                n_probe_blocks,
            )
            beams, n_unexpanded = update_neighbour_lists(
                beams, candidates, width, n_expansions, exit_stack
            )
            frontier = send(beams, select_frontier, FRONTIER_DTYPE, n_blocks)
            reached = cogroup_to_blocks(
                [links, frontier], _expand_frontier, link_dtype, n_probe_blocks
            )
        return unpack_blocks(
            beams,
            _beams_to_batch,
            "node bigint, ids array<bigint>, scores array<double>",
        )


def _beams_to_batch(beams: np.ndarray) -> pa.RecordBatch:
    offsets = find_run_offsets(beams["node"])
    ids, scores = (lists(offsets, beams[name].copy()) for name in ("id", "score"))
    return pa.record_batch(
        {"node": beams["node"][offsets[:-1]], "ids": ids, "scores": scores}
    )


def _make_link_dtype(n_nodes: int, n_members: int) -> np.dtype:
    """Return the adjacency list dtype: a ``node``, its neighbours (``members``) and, for probes, a score threshold (``bar``)."""
    return np.dtype(
        [
            ("node", "i8"),
            ("bar", "f8"),
            ("members", get_node_dtype(n_nodes), (n_members,)),
        ]
    )


def _pack_links(df: DataFrame, link_dtype: np.dtype, n_blocks: int) -> PackedBlocks:
    def batch_to_links(batch: pa.RecordBatch) -> np.ndarray:
        members = pad_to_matrix(
            *flat(batch["members"]), *link_dtype["members"].shape, ABSENT
        )
        return make_records(link_dtype, batch["node"].to_numpy(), UNSCORED, members)

    return pack_blocks(df, batch_to_links, link_dtype, n_blocks)


def _expand_frontier(
    links: np.ndarray, frontier: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the adjacency lists of the frontier nodes in this block, keyed by the probe expanding them."""
    for chunk in frontier:
        entries = chunk.compress(np.isin(chunk["node"], links["node"]))
        link_indices = np.searchsorted(links["node"], entries["node"])
        for row_slice in spans(len(entries), links.itemsize):
            yield make_records(
                links.dtype,
                entries["probe"][row_slice],
                entries["bar"][row_slice],
                links["members"][link_indices[row_slice]],
            )


def _build_score_requests(
    probes: PackedBlocks, reached: PackedBlocks, n_slots: int, n_blocks: int
) -> PackedBlocks:
    """Route each probe to the blocks storing its distinct ``reached`` nodes, with up to ``n_slots`` nodes per request."""
    request_dtype = np.dtype(
        [
            ("block", "i8"),
            ("bar", "f8"),
            ("probe", probes.dtype),
            ("places", "i4", (n_slots,)),
        ]
    )
    return cogroup_to_blocks(
        [probes, reached],
        partial(_emit_score_requests, request_dtype, n_blocks),
        request_dtype,
        n_blocks,
    )


def _emit_score_requests(
    request: np.dtype, n_blocks: int, probes: np.ndarray, reached: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    chunks, (n_slots,) = list(reached), request["places"].shape
    if not chunks:
        return
    links = concat_records(*chunks)
    thresholds = np.empty(len(probes))
    probe_indices = np.searchsorted(probes["node"], links["node"])
    thresholds[probe_indices] = links["bar"]
    # The high 32 bits of a key encode the block and the probe; the low 32 bits are the position within the block.
    positions, block_ids = np.divmod(links["members"], n_blocks)
    packed_keys = (
        (block_ids.astype(np.int64) * len(probes) + probe_indices[:, None]) << 32
        | positions
    )[links["members"] != ABSENT]
    packed_keys.sort()
    packed_keys = packed_keys[find_run_offsets(packed_keys)[:-1]]
    group_offsets = find_run_offsets(packed_keys >> 32)
    n_requests = -(-np.diff(group_offsets) // n_slots)
    positions = np.full((n_requests.sum(), n_slots), ABSENT, np.int32)
    positions.reshape(-1)[
        ranges(lengths_to_offsets(n_requests)[:-1] * n_slots, np.diff(group_offsets))
    ] = packed_keys.astype(np.int32)
    block_ids, probe_indices = np.divmod(
        np.repeat(packed_keys[group_offsets[:-1]] >> 32, n_requests), len(probes)
    )
    for row_slice in spans(len(positions), request.itemsize):
        yield make_records(
            request,
            block_ids[row_slice],
            thresholds[probe_indices[row_slice]],
            probes.take(probe_indices[row_slice]),
            positions[row_slice],
        )


def _score_candidates(
    points: np.ndarray, requests: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Score the requested nodes in this block and yield those that exceed their probe's beam threshold."""
    unit_vectors = normalise_points(points)
    for chunk in requests:
        probes = normalise_points(chunk["probe"])
        positions = chunk["places"]
        scores = np.empty(chunk["places"].shape)
        for row_slice in spans(
            len(chunk), positions.shape[1] * unit_vectors[0].nbytes, CACHE_BYTES
        ):
            scores[row_slice] = (
                unit_vectors.take(positions[row_slice], axis=0)
                @ probes[row_slice, :, None]
            )[:, :, 0]
        above_threshold = (scores > chunk["bar"][:, None]) & (positions != ABSENT)
        probe_ids = np.repeat(chunk["probe"]["node"], above_threshold.sum(axis=1))
        yield make_records(
            ENTRY_DTYPE,
            probe_ids,
            points["node"][positions[above_threshold]],
            scores[above_threshold],
            True,
        )


def measure_recall(
    graph: NeighbourGraph,
    neighbours_df: DataFrame,
    *,
    k: int = 5,
    max_queries: int = 500,
) -> float:
    """Return the recall@k of ``neighbours_df``, whose queries must come from the graph's own rows.

    Up to ``max_queries`` queries are compared against all rows by brute force, one batch at a time. A neighbour is
    correct if fewer than ``k`` other rows are nearer, so ties are not penalised. Keys with multiple vectors are
    excluded because their results cannot be attributed to one vector. Returns 1 if there is nothing to measure.
    """
    top_k_df = neighbours_df.filter(col("rank") <= k).select(
        col("query_id").alias("id"), "score"
    )
    eligible_ids_df = (
        graph.rows.groupBy("id")
        .count()
        .filter("count = 1")
        .select("id")
        .join(top_k_df, "id", "left_semi")
    )
    sampled_ids_df = broadcast(take_bounded_sample(eligible_ids_df, max_queries))
    query_scores_df = (
        top_k_df.join(sampled_ids_df, "id")
        .groupBy("id")
        .agg(collect_list("score").alias("scores"))
    )
    sample = graph.rows.join(broadcast(query_scores_df), "id").toArrow()
    (scores, offsets), dimension = flat(sample["scores"]), graph.dimension
    probes = to_unit_matrix(sample["vector"], dimension)
    probe_ids = sample["id"].to_numpy()
    probe_indices = offsets_to_parent_indices(offsets)

    def count_nearer_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nearer_counts = np.zeros(len(scores), np.int64)
        row_bytes = 8 * max(len(probes), dimension)
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in spans(len(input_batch), row_bytes)
        ):
            similarities = probes @ to_unit_matrix(batch["vector"], dimension).T
            similarities[probe_ids[:, None] == batch["id"].to_numpy()] = -np.inf
            nearer_counts += [
                np.count_nonzero(similarities[i] > score + 1e-12)
                for i, score in zip(probe_indices, scores)
            ]
        yield pa.record_batch(
            {"answer": np.arange(len(scores)), "nearer": nearer_counts}
        )

    if not len(scores):
        return 1.0
    counts_df = graph.rows.mapInArrow(count_nearer_rows, "answer bigint, nearer bigint")
    totals_df = counts_df.groupBy("answer").agg(F.sum("nearer").alias("n"))
    with default_settings(neighbours_df.sparkSession, SMALL_BATCH_CONF):
        return totals_df.filter(col("n") < k).count() / (
            len(sample) * min(k, graph.rows.count() - 1)
        )
