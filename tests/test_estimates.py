"""Tests that each approximate query stays within its stated error bound of the exact result."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from keyload import Binding
from keyload.filesystem import FileSystem
from keyload.operators import overlap
from keyload.operators.key_filter import KeyBloomFilter
from keyload.queries import estimates
from keyload.queries.estimates_sql import (
    EXACT_FILE_OVERLAP,
    EXACT_KEY_COUNTS,
    EXACT_STORED_KEYS,
    EXACT_VALUE_COUNTS,
    RECORD_TOKENS,
)
from tests.support import NOTES_SPEC, create_lines_df, run_sql


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_key_counts(spark, data_dir):
    estimated = {
        key: counts
        for key, *counts in estimates.approx_key_counts(spark, data_dir).collect()
    }
    assert estimated == {
        key: [n_records, pytest.approx(n_keys, rel=0.03, abs=2)]
        for key, n_records, n_keys in query_exact_rows(data_dir, EXACT_KEY_COUNTS)
    }


def test_approx_token_splits(spark, data_dir):
    tokens = sorted(token for (token,) in query_exact_rows(data_dir, RECORD_TOKENS))
    splits = dict(sorted(estimates.approx_token_splits(spark, data_dir).collect()))
    assert list(splits) == list(range(1, 16)) and list(splits.values()) == sorted(
        splits.values()
    )
    tolerance = 0.002 * len(tokens) + 1
    for split_no, token in splits.items():
        assert (
            bisect_left(tokens, token) - tolerance
            <= split_no / 16 * len(tokens)
            <= bisect_right(tokens, token) + tolerance
        )


def test_approx_hot_partitions(spark, data_dir):
    counts = {
        (column, value): count
        for column, value, count in query_exact_rows(data_dir, EXACT_VALUE_COUNTS)
    }
    n_records = sum(
        count for (column, _), count in counts.items() if column == "part_id"
    )
    estimated = {
        (column, value): n
        for column, value, n in estimates.approx_hot_partitions(
            spark, data_dir
        ).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.01 * n_records} <= set(
        estimated
    )
    for key, estimate in estimated.items():
        assert (
            counts[key] >= 0.005 * n_records
            and abs(estimate - counts[key]) <= 0.001 * n_records + 1
        )


def test_approx_new_keys(spark, data_dir):
    is_stored = {
        repr(key): stored
        for *key, stored in query_exact_rows(data_dir, EXACT_STORED_KEYS)
    }
    results = [
        (repr(key), maybe_stored)
        for *key, maybe_stored in estimates.approx_new_keys(spark, data_dir).collect()
    ]
    assert sorted(key for key, _ in results) == sorted(is_stored)
    assert all(maybe_stored for key, maybe_stored in results if is_stored[key])
    false_positive_flags = [
        maybe_stored for key, maybe_stored in results if not is_stored[key]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_and_can_be_reopened(spark, tmp_path):
    KeyBloomFilter.build(spark.range(50_000), ["id"], f"{tmp_path}/filter")
    assert FileSystem(spark, str(tmp_path)).size(f"{tmp_path}/filter") < 2 * 50_000
    int_keys_df = spark.range(49_000, 60_000).selectExpr("int(id) AS id")
    matched_df = (
        KeyBloomFilter.open(spark, f"{tmp_path}/filter")
        .screen(int_keys_df)
        .filter("maybe_stored")
    )
    assert matched_df.filter("id < 50000").count() == 1000 and matched_df.count() < 1100


def test_approx_file_overlap(spark, data_dir):
    overlaps = {
        (a, b): ratio for a, b, ratio in query_exact_rows(data_dir, EXACT_FILE_OVERLAP)
    }
    estimated = estimates.approx_file_overlap(spark, data_dir).collect()
    pairs = {(a, b) for a, b, _ in estimated}
    assert (
        len(pairs) == len(estimated) > 0
        and {pair for pair, ratio in overlaps.items() if ratio >= 0.5} <= pairs
    )
    assert all(
        overlaps[a, b] >= 0.3 and abs(estimate - overlaps[a, b]) < 0.1
        for a, b, estimate in estimated
    )


def test_key_shared_by_all_files_does_not_make_every_pair_a_candidate(spark):
    keys = {
        file_id: [0, *range(10 * file_id, 10 * file_id + 3)]
        for file_id in range(1, 301)
    }
    keys |= {1000: keys[1], 1001: [*keys[2], 9999], 2000: [0], 2001: [0, 8888]}
    lines_df = create_lines_df(
        spark, {file_id: [f"{key},1" for key in keys[file_id]] for file_id in keys}
    )
    similar_df = overlap.find_similar_files(
        lines_df, Binding(NOTES_SPEC, "kt"), min_overlap=0.5
    )
    assert {(a, b): ratio for a, b, ratio in similar_df.collect()} == {
        (1, 1000): 1,
        (2, 1001): 0.8,
        (2000, 2001): 0.5,
    }

    minhash_expr = "array(0L, xxhash64(id), xxhash64(id, 1), xxhash64(id, 2)) AS minima"
    assert overlap.find_candidate_pairs(
        spark.range(300).selectExpr("id AS shape", minhash_expr)
    ).isEmpty()
