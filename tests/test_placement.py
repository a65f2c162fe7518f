"""Test token rings, routing and token ranges against brute-force reference implementations."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pytest

from keyload import LoadRefused, Ring
from keyload.functions.token import MAX_TOKEN, MIN_TOKEN
from keyload.operators.ranges import bisect_token_counts
from keyload.operators.routing import with_owner
from keyload.sinks.folders import write_by_node
from keyload.workspace import create_small_df
from tests.support import plan_of, collect_sorted_rows

RINGS = {
    "one range": [0],
    "both ends": [MIN_TOKEN, -1, 0, MAX_TOKEN],
    "crowded": [*range(100), 2**62],
    "random": sorted(
        random.Random(seed).getrandbits(64) - 2**63 for seed in range(300)
    ),
}


@pytest.mark.parametrize("tokens", RINGS.values(), ids=RINGS)
def test_token_range_excludes_lower_bound_and_wraps_around(spark, tokens):
    ring = Ring(tuple(tokens), tuple(f"node{token % 7}" for token in tokens))
    probes = {
        min(max(token + offset, MIN_TOKEN), MAX_TOKEN)
        for token in tokens
        for offset in (-(2**64), -1, 0, 1, 2**64)
    }
    range_ends = {
        probe: min((token for token in tokens if token >= probe), default=tokens[0])
        for probe in probes
    }
    routed_df = with_owner(
        create_small_df(spark, [(probe,) for probe in probes], "_token bigint"), ring
    )
    assert "BroadcastHashJoin" in plan_of(routed_df)
    assert collect_sorted_rows(routed_df) == sorted(
        (probe, end, f"node{end % 7}") for probe, end in range_ends.items()
    )
    assert sum(ring.shares()) == pytest.approx(1)


def test_replicas_are_next_distinct_nodes_on_ring():
    ring = Ring((1, 2, 3, 4, 5), tuple("aabca"))
    assert ["".join(nodes) for nodes in ring.replicas(2)] == [
        "ab",
        "ab",
        "bc",
        "ca",
        "ab",
    ]
    assert ["".join(nodes) for nodes in ring.replicas(9)] == [
        "abc",
        "abc",
        "bca",
        "cab",
        "abc",
    ]


@pytest.mark.parametrize(
    ("tokens", "nodes"), [((), ""), ((2, 1), "ab"), ((1, 1), "ab"), ((1, 2), "a")]
)
def test_invalid_rings_are_rejected(tokens, nodes):
    with pytest.raises(LoadRefused):
        Ring(tokens, tuple(nodes))


def test_write_by_node_partitions_output_and_preserves_all_columns(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "if(id < 3, '007', 'b') AS owner")
    assert collect_sorted_rows(
        write_by_node(df, "owner", f"{tmp_path}/nodes")
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/nodes/node=007")) == [
        (i, "007") for i in range(3)
    ]


@pytest.mark.parametrize(
    "partitions",
    [
        pytest.param([(5, 100), (5, 100)], id="one token"),
        pytest.param(
            [
                (MIN_TOKEN, 50),
                (MIN_TOKEN + 1, 50),
                (MAX_TOKEN - 2**20, 1),
                (MAX_TOKEN, 99),
            ],
            id="neighbours",
        ),
        pytest.param(
            [(token, token % 9 + 1) for token in RINGS["random"]] + [(0, 700)],
            id="hot partition",
        ),
    ],
)
def test_token_ranges_are_bisected_to_arbitrary_depth(spark, partitions):
    total_rows = sum(size for _, size in partitions)

    def bisect_range(first: int, last: int, depth: int) -> Iterator[tuple]:
        partitions_in_range = [
            (token, size) for token, size in partitions if first <= token <= last
        ]
        n_rows = sum(size for _, size in partitions_in_range)
        midpoint = (first + last) // 2
        if n_rows * 8 > total_rows and len(dict(partitions_in_range)) > 1:
            yield from bisect_range(first, midpoint, depth + 1)
            yield from bisect_range(midpoint + 1, last, depth + 1)
        else:
            yield first, last, depth, n_rows, len(partitions_in_range)

    ranges_df = bisect_token_counts(
        create_small_df(spark, partitions, "_token bigint, n_rows bigint"), n_units=8
    )
    assert collect_sorted_rows(ranges_df) == list(bisect_range(MIN_TOKEN, MAX_TOKEN, 0))
