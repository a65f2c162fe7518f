"""Tests that a load computes line counts while reading and that later steps reuse them."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from keyload import Action, Binding, Table, bulk_write, load, scan_text
from keyload.operators import layout, skew
from keyload.operators.changes import ChangeCounts
from keyload.operators.records import validate_lines
from keyload.sources.intake import LineCounts, take_in
from tests.support import (
    NOTES_SPEC,
    read_rows_per_file,
    jobs_started,
    create_lines_df,
    plan_of,
    collect_sorted_rows,
    write_files,
)

# All input lines in this module are synthetic, and some are deliberately malformed.
INSERT_BINDING = Binding(NOTES_SPEC, "kta")
ROW_DELETES, PARTITION_DELETES = (
    Binding(NOTES_SPEC, key, action=Action.DELETE) for key in ("kt", "k")
)
REMAINING_ROWS = [(1, 2, "after", None), (3, 1, "kept", None)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Create a table with two pending batches containing a null line, malformed lines, and repeated writes/deletes."""
    table = Table.define(spark, str(tmp_path), NOTES_SPEC).write(
        spark.sql("SELECT 1 k, 1 t, 'x' a, 'y' b")
    )
    for batch in (
        [
            ({3: ["1,2,after", None, "bad"]}, INSERT_BINDING),
            ({2: ["1", "1", "bad"]}, PARTITION_DELETES),
        ],
        [
            ({1: ["1,2,before", "2,1,gone", "3,1,kept"]}, INSERT_BINDING),
            ({4: ["2,1"]}, ROW_DELETES),
        ],
    ):
        table = load(
            table,
            [(create_lines_df(spark, files), binding) for files, binding in batch],
            rewrite=False,
        ).table
    return table.latest()


@pytest.mark.parametrize(
    ("files", "counts", "last_file_id"),
    [
        (
            {7: ["1,1,a", "1,1,a", "", None], None: ["bad"]},
            LineCounts(5, 1, 1, 3, 17),
            7,
        ),
        ({}, LineCounts(0, 0, 0, 0, 0), None),
    ],
)
def test_reads_and_counts_batch_in_single_job(spark, files, counts, last_file_id):
    with jobs_started(spark) as jobs, take_in(
        validate_lines(create_lines_df(spark, files), INSERT_BINDING)
    ) as intake:
        assert (intake.counts, intake.last_file_id) == (counts, last_file_id)
    assert len(jobs) == 1


def test_null_line_and_duplicate_deletes_do_not_affect_results(table):
    assert (
        collect_sorted_rows(table.read()) == REMAINING_ROWS
        and table.quarantine().count() == 2
    )


def test_read_planning_does_not_scan_pending_changes(spark, table, monkeypatch):
    def check_read(expected_joins: set[str]) -> None:
        with jobs_started(spark) as jobs:
            df = table.read()
        assert not jobs and "SortMergeJoin" not in plan_of(df)
        assert {
            join for join in ("LeftOuter", "LeftAnti") if join in plan_of(df)
        } == expected_joins
        assert collect_sorted_rows(df) == REMAINING_ROWS

    check_read({"LeftOuter"})
    monkeypatch.setattr("keyload.table.LARGE_TABLE_BYTES", 0)
    check_read({"LeftOuter", "LeftAnti"})
    # This broadcast threshold fits the deleted partitions, but not all changed keys.
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 200)
    check_read({"LeftOuter"})


def test_counts_include_only_pending_changes(spark, table):
    assert table.version.counts == ChangeCounts(8, 2)
    updated = load(
        table.compact(),
        [(create_lines_df(spark, {0: ["1,3,late"]}), INSERT_BINDING)],
        rewrite=False,
    ).table
    assert (
        updated.version.counts == ChangeCounts(1, 0)
        and collect_sorted_rows(updated.read()) == REMAINING_ROWS
    )


def test_reads_pending_changes_when_version_file_has_no_counts(spark, table):
    path = max(Path(table.folder, "_versions").glob("*.json"))
    metadata = json.loads(path.read_text())
    del metadata["counts"]
    path.write_text(json.dumps(metadata))
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    updated = load(
        table.latest(), [(create_lines_df(spark, {}), INSERT_BINDING)], rewrite=False
    ).table
    assert (
        updated.version.counts is None
        and collect_sorted_rows(updated.read()) == REMAINING_ROWS
    )


def test_can_broadcast_measures_size_when_bounds_are_inconclusive(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 200)
    assert skew.can_broadcast(spark.range(1), max_rows=10**9)
    assert not skew.can_broadcast(
        spark.sql("SELECT struct(repeat('x', 200)) AS text"), 1, 1
    )


@pytest.mark.parametrize(
    ("files", "counts", "last_file_id"),
    [
        (
            {"a": "1,1,a\n1,1,a\n\n", "b": "bad\n", "c": ""},
            LineCounts(4, 1, 1, 2, 17),
            11,
        ),
        ({"file_id=3": "1,1,a\n"}, LineCounts(1, 0, 0, 1, 6), 3),
        ({"a": ""}, LineCounts(0, 0, 0, 0, 0), None),
    ],
)
def test_text_file_counts_are_aggregated_during_write(
    spark, tmp_path, files, counts, last_file_id
):
    validated_lines = validate_lines(
        scan_text(spark, write_files(tmp_path, files)), INSERT_BINDING
    )
    with jobs_started(spark) as jobs, take_in(
        validated_lines, first_file_id=10
    ) as intake:
        assert (intake.counts, intake.last_file_id) == (counts, last_file_id)
    # One job each to read the lines, count them per split, and write those counts.
    assert len(jobs) <= 3


def test_bulk_write_sizes_files_without_recounting_records(
    spark, tmp_path, monkeypatch
):
    def write_lines(*lines: str | None) -> Table:
        return bulk_write(
            spark,
            create_lines_df(spark, {1: lines}),
            list("kta"),
            NOTES_SPEC,
            str(tmp_path),
        ).table

    df_class = type(spark.range(0))
    counted_plans = []
    file_counts = []
    original_count = df_class.count
    equal_range = layout._equal_range
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: counted_plans.append(plan_of(df)) or original_count(df),
    )
    monkeypatch.setattr(
        layout,
        "_equal_range",
        lambda n_files: file_counts.append(n_files) or equal_range(n_files),
    )
    monkeypatch.setattr(layout, "MAX_FILE_ROWS", 1)

    assert not read_rows_per_file(write_lines("", "bad").read(), ["k"])
    write_lines("1,1,old", "1,1,new", "2,1,b", None, "bad")
    rows = collect_sorted_rows(write_lines("2,1,c", "3,1,d").read()["k", "a"])
    assert rows == [(None, None), (1, "new"), (2, "c"), (3, "d")] and file_counts == [
        1,
        4,
        5,
    ]
    assert not any("InMemoryTableScan" in plan for plan in counted_plans)
