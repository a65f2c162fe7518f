from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from keyload.llm import queries
from keyload.llm.graph_search import (
    measure_recall,
    find_nearest_neighbours,
    find_neighbours_with_recall,
)
from keyload.llm.neighbour_graph import build_graph
from keyload.workspace import materialize, create_small_df
from tests.llm.texts import add_conflicting_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def reference_recall(neighbours: list[tuple], scores: np.ndarray, k: int = 5) -> float:
    assert all(
        score == pytest.approx(scores[query_id, vec_id], abs=1e-12)
        for query_id, _, vec_id, score in neighbours
    )
    return np.mean(
        [
            scores[query_id, vec_id] >= np.sort(scores[query_id])[-k] - 1e-12
            for query_id, _, vec_id, _ in neighbours
        ]
    )


def test_recall_with_many_duplicates_and_near_duplicates(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 12))
    vectors[0::3], vectors[1::3] = vectors[0], vectors[1] + 0.01 * vectors[1::3]
    embeddings_df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    graph = build_graph(embeddings_df, degree=12)
    assert (
        graph.n_nodes == 1001
        and graph.links.selectExpr("max(size(members))").first()[0] <= 25
    )

    neighbours_df = materialize(
        find_nearest_neighbours(graph, embeddings_df.filter("vec_id % 10 = 0"), beam=12)
    )
    recall = reference_recall(
        collect_sorted_rows(neighbours_df), cosine_similarity_matrix(vectors)
    )
    assert (
        neighbours_df.count() == 750
        and recall > 0.97
        and measure_recall(graph, neighbours_df) == pytest.approx(recall)
    )
    assert [
        row[2] for row in collect_sorted_rows(neighbours_df.filter("query_id = 30"))
    ] == [0, 3, 6, 9, 12]
    assert (
        measure_recall(
            graph, neighbours_df.selectExpr("query_id", "rank", "score - 0.5 AS score")
        )
        == 0
    )


def test_recall_penalizes_missing_results_and_skips_keys_with_multiple_vectors(spark):
    vectors = np.random.default_rng(12).normal(size=(30, 4)).tolist()
    embeddings_df = create_small_df(
        spark, zip([0] * 10 + [*range(1, 21)], vectors), VECTORS_SCHEMA
    )
    graph = build_graph(embeddings_df, max_passes=0)
    exact_df = materialize(find_nearest_neighbours(graph, embeddings_df))
    assert exact_df.count() == 150 and measure_recall(graph, exact_df) == 1
    assert measure_recall(graph, exact_df.filter("rank <= 2")) == 0.4


def test_beam_widens_until_target_recall_is_reached(spark):
    vectors = np.random.default_rng(11).normal(size=(20, 4))
    embeddings_df = create_small_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    graph = build_graph(embeddings_df, max_passes=0)
    neighbours_df = find_neighbours_with_recall(
        replace(graph, links=graph.links.limit(0)), embeddings_df, beam=10
    )
    assert (
        reference_recall(
            collect_sorted_rows(neighbours_df.drop("measured_recall")),
            cosine_similarity_matrix(vectors),
        )
        == neighbours_df.first().measured_recall
        == 1
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (4, [1e300, 1e300]),
        *[(3, [1.0, -1.0])] * 2,
        (2, [-1e-320]),
        (1, [2.0, -0.0]),
    ]
    invalid_rows = [
        *enumerate(
            [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]],
            start=5,
        ),
        (None, [1.0]),
    ]
    embeddings_df = add_conflicting_columns(
        create_small_df(
            spark, [*valid_rows, *invalid_rows, (11, [4.0, -4.0])], VECTORS_SCHEMA
        )
    )
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(build_graph(embeddings_df), embeddings_df, k=9)
    )
    assert {query_id for query_id, *_ in neighbours} == {0, 1, 2, 3, 4, 11} and len(
        neighbours
    ) == 30
    cos_45 = math.sqrt(0.5)
    expected = [
        (3, 1, 11, 1),
        (3, 2, 0, cos_45),
        (3, 3, 1, cos_45),
        (3, 4, 4, 0),
        (3, 5, 2, -cos_45),
    ]
    assert [row for row in neighbours if row[0] == 3] == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings_df = create_small_df(spark, rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(build_graph(embeddings_df), embeddings_df).isEmpty()


def test_similar_embeddings_has_high_recall_against_brute_force(spark, sample_dir):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result_df = queries.similar_embeddings(spark, sample_dir)
    neighbours = collect_sorted_rows(
        result_df.select("query_id", "rank", "vec_id", "score")
    )
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert [row[:2] for row in neighbours] == [
        (query_id, rank)
        for query_id in range(0, len(vectors), 50)
        for rank in range(1, 6)
    ]
    assert reference_recall(neighbours, cosine_similarity_matrix(vectors)) >= 0.98
