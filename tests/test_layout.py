"""Tests for the file layout of token-sorted tables."""

from __future__ import annotations

from dataclasses import replace
from itertools import chain, pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from keyload import LoadRefused, Table, bulk_write
from keyload.operators import layout
from keyload.queries import loads, placement
from tests.support import (
    NOTES_SPEC,
    read_rows_per_file,
    create_lines_df,
    collect_sorted_rows,
    session_settings,
)

DESCENDING_SPEC = replace(NOTES_SPEC, descending=["t"])
# Skewed keys: partition 0 holds a third of the rows.
KEYS = [(0, t) for t in range(300)] + [(k, t) for k in range(1, 201) for t in range(3)]


@pytest.fixture(autouse=True)
def small_files(monkeypatch):
    for name, limit in {
        "MIN_FILE_ROWS": 50,
        "MAX_FILE_ROWS": 500,
        "RUN_ROWS": 40,
    }.items():
        monkeypatch.setattr(layout, name, limit)


def read_and_check_sorted_files(
    df: DataFrame, key: list[str], descending: str | None = None
) -> list[list[tuple]]:
    """Assert that rows are sorted by token and key across files, and return each file's tokens and keys."""
    files = read_rows_per_file(df, ["_token", *key])
    signs = [-1 if name == descending else 1 for name in ["_token", *key]]
    sort_keys = [
        [sign * value for sign, value in zip(signs, row)] for row in chain(*files)
    ]
    assert len(files) > 1 and all(
        prev_key < next_key for prev_key, next_key in pairwise(sort_keys)
    )
    return files


def find_tokens_spanning_files(files: list[list[tuple]]) -> set[int]:
    return {
        next_file[0][0]
        for prev_file, next_file in pairwise(files)
        if prev_file[-1][0] == next_file[0][0]
    }


@pytest.fixture(params=["loaded", "written"])
def make_table(request, spark, tmp_path):
    def build_table() -> Table:
        lines_df = create_lines_df(
            spark,
            {file_id: [f"{k},{t},v{file_id}" for k, t in KEYS] for file_id in (1, 2)},
        )
        table = bulk_write(
            spark, lines_df, list("kta"), DESCENDING_SPEC, str(tmp_path)
        ).table
        return (
            table
            if request.param == "loaded"
            else table.write(table.read().repartition(3))
        )

    return build_table


@pytest.mark.parametrize(
    "session",
    [{}, {"spark.sql.adaptive.enabled": False, "spark.sql.files.maxRecordsPerFile": 9}],
)
def test_files_are_sorted_with_disjoint_token_ranges(spark, make_table, session):
    with session_settings(spark, session):
        df = make_table().read()
    assert collect_sorted_rows(df) == [(k, t, "v2", None) for k, t in KEYS]
    assert not find_tokens_spanning_files(
        read_and_check_sorted_files(df, ["k", "t"], descending="t")
    )


@pytest.mark.parametrize("wide_rows", [200, 2])
def test_wide_partition_with_duplicates_is_written_to_one_dedicated_file(
    make_table, monkeypatch, wide_rows
):
    monkeypatch.setattr(layout, "WIDE_PARTITION_ROWS", wide_rows)
    monkeypatch.setattr(layout, "SORTED_RUN_ROWS", 16)
    df = make_table().read_with_token()
    files = read_and_check_sorted_files(df, ["k", "t"], descending="t")
    assert not find_tokens_spanning_files(files) and [0] * 300 in [
        [k for _, k, _ in file] for file in files
    ]

    numbered_rows = collect_sorted_rows(
        layout.with_row_numbers(df, ["k"]).select(
            "row_no", "k", "t", "row_in_partition"
        )
    )
    assert numbered_rows == [
        (i, k, t, (3 if k else 300) - t)
        for i, (_, k, t) in enumerate(chain(*files), start=1)
    ]


def test_wide_partition_sort_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "WIDE_PARTITION_ROWS", 1000)
    df = spark.range(9000).selectExpr("int(if(id % 3 = 0, 0, id)) AS k", "int(id) AS t")
    sort_inputs = []
    original_sort = type(df).sortWithinPartitions
    monkeypatch.setattr(
        type(df),
        "sortWithinPartitions",
        lambda *args: sort_inputs.append(args[0]) or original_sort(*args),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert layout.sort_by_token(df, NOTES_SPEC).count() == 9000
        partition_sizes = [
            size
            for input_df in sort_inputs
            for _, size in input_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1000


@pytest.mark.parametrize(
    ("job", "key", "descending"),
    [
        (
            loads.bulk_write_by_subdomain,
            ["subdom", "family", "time", "part_id"],
            "time",
        ),
        (placement.bucket_wide_partitions, ["part_id", "bucket_no", "time"], None),
    ],
)
def test_jobs_with_composite_keys_write_sorted_files(
    spark, sample_dir, job, key, descending
):
    assert not find_tokens_spanning_files(
        read_and_check_sorted_files(job(spark, sample_dir), key, descending)
    )


def test_manifest_reports_row_counts_and_token_ranges(spark, sample_dir):
    manifest_df = placement.table_manifest(spark, sample_dir)
    files = manifest_df.orderBy("file_name").collect()
    assert (
        sum(file.n_rows for file in files)
        == spark.read.parquet(f"{sample_dir}/particle.parquet").count()
    )
    assert all(
        file.first_token <= file.last_token < next_file.first_token
        for file, next_file in pairwise(files)
    )


def test_checksum_depends_on_row_content_not_partitioning(spark, tmp_path):
    def compute_checksum(name: str, n_files: int, a_expr: str, b_expr: str) -> int:
        df = spark.range(50, numPartitions=n_files).selectExpr(
            "id", f"string({a_expr}) AS a", f"string({b_expr}) AS b"
        )
        df.write.parquet(f"{tmp_path}/{name}")
        file_stats_df = layout.describe_files(
            spark.read.parquet(f"{tmp_path}/{name}"), "id"
        )
        return file_stats_df.selectExpr("bit_xor(checksum)").first()[0]

    assert (
        compute_checksum("one", 1, "id", "NULL")
        == compute_checksum("many", 4, "id", "NULL")
        != compute_checksum("moved", 1, "NULL", "id")
    )


def test_smaller_sample_is_subset_of_larger_sample(spark):
    df = spark.range(2000).selectExpr("int(id div 2) AS k", "int(id % 2) AS t")
    tenth_sample, half_sample, full_sample = (
        set(collect_sorted_rows(layout.sample_partitions(df, NOTES_SPEC, fraction)))
        for fraction in (0.1, 0.5, 1)
    )
    assert (
        tenth_sample < half_sample < full_sample
        and len(full_sample) == 2000
        and 900 < len(half_sample) < 1100
    )
    assert all((k, 1 - t) in half_sample for k, t in half_sample)
    with pytest.raises(LoadRefused):
        layout.sample_partitions(df, NOTES_SPEC, 0)
