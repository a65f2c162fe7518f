"""Tests that rolling back files with `withdraw_files` avoids redundant scans and handles edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from keyload import Binding, LoadRefused, Table, load, read_sources, withdraw_files
from keyload.queries import dataset, edits
from keyload.workspace import create_small_df
from tests.support import (
    NOTES_SPEC,
    create_lines_df,
    plan_of,
    collect_sorted_rows,
    write_files,
)

INSERT_BINDING = Binding(NOTES_SPEC, "kta")
# All input lines in this module are synthetic, and some are intentionally malformed.
FILES = {1: ["2,1,kept", "3,1,same"], 2: ["1,1,p", "2,1,q", "3,1,same", "4,1,r", "bad"]}
CORRECTED_ROWS = [(1, 1, "x", "y"), (2, 1, "kept", None), (3, 1, "same", None)]


@pytest.fixture(params=[False, True], ids=["small table", "large table"])
def is_large(request) -> bool:
    return request.param


@pytest.fixture
def table(spark, tmp_path, monkeypatch, is_large) -> Table:
    if is_large:
        monkeypatch.setattr("keyload.table.LARGE_TABLE_BYTES", 0)
    return Table.define(spark, str(tmp_path), NOTES_SPEC).write(
        spark.sql("SELECT 1 k, 1 t, 'x' a, 'y' b")
    )


def test_rollback_reads_each_dump_line_once(spark, sample_dir, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda line: read_count.add(1) or line).asNondeterministic()
    lines_df = create_lines_df(
        spark, {1: ["0,-1,0,0,0,0,0,0,1,1,1"], 2: ["0,-2,0,0,0,0,0,0,1,1,1", "bad"]}
    )
    monkeypatch.setattr(
        dataset,
        "dump_lines",
        lambda *_: lines_df.withColumn("line", count_reads_udf("line")),
    )
    corrections_df = edits.back_out_files(spark, sample_dir)
    assert collect_sorted_rows(
        corrections_df["part_id", "action", "withdrawn_file_id"]
    ) == [(-2, "delete", 2)]
    assert read_count.value == 3


def test_rollback_rewrite_scans_loaded_table_once(spark, tmp_path, table, monkeypatch):
    lines_df = create_lines_df(spark, FILES)
    plans = []
    original_commit = Table._commit
    loaded_table = load(table, [(lines_df, INSERT_BINDING)]).table
    monkeypatch.setattr(
        Table,
        "_commit",
        lambda *args: plans.append(plan_of(args[2]["rows"])) or original_commit(*args),
    )
    rollback = withdraw_files(
        table,
        lines_df,
        INSERT_BINDING,
        loaded_table.quarantine(),
        f"{tmp_path}/corrections",
    )
    assert collect_sorted_rows(rollback.table.read()) == CORRECTED_ROWS
    # Expect one scan each for the table and the corrections, plus one if the correction keys are broadcast.
    assert plans[0].count("FileScan") == 2 + ("LeftAnti" in plans[0])


def test_shared_source_cache_is_unpersisted_before_table_rewrite(
    tmp_path, table, monkeypatch
):
    input_dir = write_files(
        tmp_path / "input",
        {str(file_id): "\n".join(lines) for file_id, lines in FILES.items()},
    )
    cached_at_merge, original_merge = [], Table.merge
    with read_sources(table, [(input_dir, INSERT_BINDING)]) as sources:
        cached_df = sources.intake.cache
        monkeypatch.setattr(
            Table,
            "merge",
            lambda *args: cached_at_merge.append(cached_df.storageLevel.useDisk)
            or original_merge(*args),
        )
        quarantine_df = load(table, sources).table.quarantine()
        with pytest.raises(LoadRefused, match="another binding"):
            withdraw_files(
                table,
                sources,
                Binding(NOTES_SPEC, "ktb"),
                quarantine_df,
                f"{tmp_path}/other",
            )
        rollback = withdraw_files(
            table, sources, INSERT_BINDING, quarantine_df, f"{tmp_path}/corrections"
        )
    assert collect_sorted_rows(
        rollback.table.read()
    ) == CORRECTED_ROWS and cached_at_merge == [True, False]


def test_rollback_handles_null_keys_null_lines_and_duplicate_lines(
    spark, tmp_path, table, is_large
):
    existing_rows = [
        (None, 1, "no k", None),
        (1, None, "no t", None),
        (1, 1, None, "y"),
    ]
    base_table = table.write(create_small_df(spark, existing_rows, NOTES_SPEC.ddl))
    lines_df = create_lines_df(
        spark,
        {**FILES, 3: [None, "5,1,s", "bad"], 4: ["", "6,1,t"], None: ["7,1,u", "bad"]},
    )
    lines_df = lines_df.union(lines_df)
    loaded_table = load(base_table, [(lines_df, INSERT_BINDING)]).table
    rollback = withdraw_files(
        base_table,
        lines_df,
        INSERT_BINDING,
        loaded_table.quarantine(),
        f"{tmp_path}/corrections",
    )
    expected = [
        *existing_rows,
        *CORRECTED_ROWS[1:],
        (6, 1, "t", None),
        (7, 1, "u", None),
    ]
    # A null line loads as an all-null row. Large tables look up rows with a join, where null keys never match.
    assert collect_sorted_rows(rollback.table.read()) == (
        [(None,) * 4, *expected] if is_large else expected
    )
    assert collect_sorted_rows(rollback.corrections) == [
        (None, None, None, None, False, 3),
        (1, 1, None, "y", True, 2),
        (2, 1, "kept", None, True, 2),
        (4, 1, None, None, False, 2),
        (5, 1, None, None, False, 3),
    ]


def test_rollback_of_empty_load_is_noop(spark, tmp_path, table):
    with read_sources(table, [(create_lines_df(spark, {}), INSERT_BINDING)]) as sources:
        quarantine_df = load(table, sources).table.quarantine()
        rollback = withdraw_files(
            table, sources, INSERT_BINDING, quarantine_df, f"{tmp_path}/corrections"
        )
    assert (
        rollback.corrections.isEmpty()
        and collect_sorted_rows(rollback.table.read()) == CORRECTED_ROWS[:1]
    )
