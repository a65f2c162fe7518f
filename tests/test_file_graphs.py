"""Tests for the file graph operators, checked against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from keyload import Binding
from keyload.operators import files, graphs
from keyload.workspace import create_small_df
from tests.support import NOTES_SPEC, create_lines_df, collect_sorted_rows

CHAIN_EDGES = [(i, i + 1) for i in range(60)]
STAR_EDGES = [(100, i) for i in range(101, 130)]
RANDOM_EDGES = [
    tuple(sorted(random.Random(seed).sample(range(200, 260), 2))) for seed in range(50)
]
EDGES = sorted({*CHAIN_EDGES, *STAR_EDGES, *RANDOM_EDGES})


def connected_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    components = set()
    for edge in edges:
        overlapping = {nodes for nodes in components if nodes.intersection(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def compute_chain_lengths(edges: list[tuple[int, int]]) -> dict[int, int]:
    lengths = {}
    for src, dst in sorted(edges):
        lengths[dst] = max(lengths.get(dst, 0), lengths.get(src, 1) + 1)
    return lengths


@pytest.mark.parametrize("edges_per_task", [40, 1000])
def test_connected_components(spark, edges_per_task):
    edges_df = create_small_df(spark, EDGES, "before bigint, after bigint")
    nodes_by_component = defaultdict(set)
    for node, component in graphs.connected_components(
        edges_df, edges_per_task
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == connected_components(
        EDGES
    )


@pytest.mark.parametrize("edges_per_task", [40, 1000])
def test_longest_path_lengths(spark, edges_per_task):
    edges_df = create_small_df(spark, EDGES, "before bigint, after bigint")
    assert dict(
        graphs.longest_path_lengths(edges_df, edges_per_task).collect()
    ) == compute_chain_lengths(EDGES)


def test_converged_blocks_are_not_recomputed(spark, monkeypatch):
    relax_inputs = []
    original_relax = graphs._relax_blocks
    monkeypatch.setattr(
        graphs,
        "_relax_blocks",
        lambda df: relax_inputs.append(df) or original_relax(df),
    )
    edges = [*CHAIN_EDGES, *((i, i + 1) for i in range(100, 220, 2))]
    lengths_df = graphs.longest_path_lengths(
        create_small_df(spark, edges, "before bigint, after bigint"), edges_per_task=20
    )
    assert dict(lengths_df.collect()) == compute_chain_lengths(edges)
    assert [{row.block for row in df.collect()} for df in relax_inputs] == [
        set(range(6)),
        {1, 2},
        {2},
    ]


def test_join_output_scales_linearly_with_file_count_for_hot_keys(spark, monkeypatch):
    joined_dfs, df_class = [], type(spark.range(0))
    original_join = df_class.join
    monkeypatch.setattr(
        df_class,
        "join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )

    def count_joined_rows(n_files: int) -> int:
        joined_dfs.clear()
        keys_df = spark.range(n_files).selectExpr(
            "id AS file_id", "explode(array(1, 2, 3)) AS key"
        )
        shared_keys_df = keys_df.filter("file_id % 50 != key")
        assert (
            files.count_earlier_files(shared_keys_df)
            .filter("n_before = file_id")
            .count()
            == n_files
        )
        return sum(df.count() for df in joined_dfs)

    assert count_joined_rows(16_000) <= 4.1 * count_joined_rows(4_000)


def test_file_without_valid_records_is_superseded(spark):
    lines_df = create_lines_df(
        spark, {1: ["1,1", "2,1"], 2: ["bad", ""], 3: ["1,1"], 4: ["1,1"]}
    )
    expected = [(1, 2, 1, False), (2, 0, 0, True), (3, 1, 0, True), (4, 1, 1, False)]
    assert (
        collect_sorted_rows(
            files.count_surviving_keys(lines_df, Binding(NOTES_SPEC, "kt"))
        )
        == expected
    )


@pytest.mark.parametrize("common_key_words", [1, 16])
def test_wave_scheduling_and_file_grouping_with_hot_key(
    spark, monkeypatch, common_key_words
):
    monkeypatch.setattr(files, "COMMON_KEY_WORDS", common_key_words)
    monkeypatch.setattr("keyload.operators.skew.HOT_GROUP_ROWS", 30)
    rng = random.Random(1)
    keys = {
        7 * i - 99: {*rng.sample(range(1, 500), rng.randint(0, 3)), *[0] * (i % 3 == 0)}
        for i in range(200)
    }
    lines_df = create_lines_df(
        spark,
        {
            file_id: ["header", *(f"{key},1" for key in keys[file_id])]
            for file_id in keys
        },
    )
    edges = [(a, b) for a in keys for b in keys if a < b and keys[a] & keys[b]]

    lengths = compute_chain_lengths(edges)
    expected_waves = [
        (file_id, lengths.get(file_id, 1), sum(dst == file_id for _, dst in edges))
        for file_id in keys
    ]
    assert (
        collect_sorted_rows(files.schedule_waves(lines_df, Binding(NOTES_SPEC, "kt")))
        == expected_waves
    )

    groups = connected_components(edges + [(file_id, file_id) for file_id in keys])
    expected_members = sorted(
        (file_id, min(group), len(group)) for group in groups for file_id in group
    )
    assert (
        collect_sorted_rows(
            files.group_by_shared_keys(lines_df, Binding(NOTES_SPEC, "kt"))
        )
        == expected_members
    )


def test_duplicate_files_have_same_lines_in_same_order(spark, monkeypatch):
    monkeypatch.setattr("keyload.operators.skew.HOT_GROUP_ROWS", 3)
    contents = {
        1: "aabb",
        2: "abab",
        3: "aabb",
        4: "aab",
        5: "ccdd",
        6: ["aa", "", "b", "b"],
        7: "aab",
    }
    duplicates_df = files.find_duplicate_files(create_lines_df(spark, contents)).select(
        "file_id", "n_copies", "keep_file_id"
    )
    assert collect_sorted_rows(duplicates_df) == [
        (1, 2, 3),
        (2, 1, 2),
        (3, 2, 3),
        (4, 2, 7),
        (5, 1, 5),
        (6, 1, 6),
        (7, 2, 7),
    ]
