"""Tests for table versioning under interrupted, concurrent and rolled-back writes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from keyload import (
    Binding,
    ConcurrentCommit,
    LoadRefused,
    Table,
    load_table,
    withdraw_files,
)
from keyload.filesystem import FileSystem
from tests.support import NOTES_SPEC, create_lines_df, collect_sorted_rows, write_files

INITIAL_ROWS = [(1, 1, "x", "y")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table.define(spark, str(tmp_path), NOTES_SPEC).write(
        spark.sql("SELECT 1 k, 1 t, 'x' a, 'y' b")
    )


def load_lines(table: Table, *lines: str, **options) -> Table:
    return load_table(
        create_lines_df(table.spark, {1: lines}), table, list("kta"), **options
    ).table


def snapshot_files(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_table_does_not_exist_until_first_write(spark, tmp_path):
    assert Table.define(spark, str(tmp_path), NOTES_SPEC).read().isEmpty()
    with pytest.raises(LoadRefused, match="no table"):
        Table.open(spark, str(tmp_path), NOTES_SPEC.name)


def test_redefining_table_with_different_keys_is_rejected(spark, tmp_path, table):
    with pytest.raises(LoadRefused, match="other columns or keys"):
        Table.define(spark, str(tmp_path), replace(NOTES_SPEC, clustering=["a"]))


def test_failed_write_leaves_table_unchanged(spark, table):
    files_before = snapshot_files(table.folder)
    with pytest.raises(Exception, match="disk on fire"):
        table.write(
            spark.range(1, numPartitions=1).selectExpr(
                "id k", "id t", "raise_error('disk on fire') a", "'' b"
            )
        )
    assert snapshot_files(table.folder) == files_before


def test_load_interrupted_before_commit_is_ignored(table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", raise_interrupted)
        load_lines(table, "1,1,lost", "bad")
    assert (
        collect_sorted_rows(table.latest().read()) == INITIAL_ROWS
        and table.latest().quarantine().isEmpty()
    )
    assert collect_sorted_rows(load_lines(table.latest(), "2,2,new").read()) == [
        *INITIAL_ROWS,
        (2, 2, "new", None),
    ]


def test_second_concurrent_writer_fails(table):
    load_lines(table, "1,1,first")
    with pytest.raises(ConcurrentCommit):
        load_lines(table, "1,1,second")
    assert collect_sorted_rows(table.latest().read()) == [(1, 1, "first", "y")]


def test_time_travel_reads_earlier_version(spark, tmp_path, table):
    load_lines(table, "1,1,wrong", "bad")
    table_v1 = Table.open(spark, str(tmp_path), NOTES_SPEC.name, number=1)
    assert (
        collect_sorted_rows(table_v1.read()) == INITIAL_ROWS
        and table_v1.quarantine().isEmpty()
    )
    with pytest.raises(LoadRefused, match="with version 9"):
        Table.open(spark, str(tmp_path), NOTES_SPEC.name, number=9)


def test_adopted_source_files_are_never_modified(spark, tmp_path):
    spark.sql("SELECT 1 k, 1 t, 'x' a, 'y' b").write.parquet(f"{tmp_path}/source")
    files_before = snapshot_files(f"{tmp_path}/source")
    adopted_table = Table.adopt(
        spark, f"{tmp_path}/tables", NOTES_SPEC, f"{tmp_path}/source"
    )
    assert collect_sorted_rows(load_lines(adopted_table, "1,1,z").read()) == [
        (1, 1, "z", "y")
    ]
    assert snapshot_files(f"{tmp_path}/source") == files_before
    with pytest.raises(LoadRefused, match="already holds"):
        Table.adopt(spark, f"{tmp_path}/tables", NOTES_SPEC, f"{tmp_path}/source")


def test_merge_on_read_version_lists_only_added_directories(table):
    for value in "uvz":
        table = load_lines(table, f"1,1,{value}", value, rewrite=False)
    assert {
        name: len(directories) for name, directories in table.version.folders.items()
    } == {"changes": 1, "quarantine": 1}
    for snapshot in (table.latest(), table.compact()):
        assert (
            collect_sorted_rows(snapshot.read()) == [(1, 1, "z", "y")]
            and snapshot.quarantine().count() == 3
        )


@pytest.mark.parametrize("n_versions", [2, 3, 512, 1000])
def test_latest_version_lookup_needs_few_existence_checks(
    table, monkeypatch, n_versions
):
    for version_number in range(2, n_versions + 1):
        Path(table.folder, f"_versions/{version_number:010d}.json").write_text(
            replace(table.version, number=version_number).to_json()
        )
    original_exists = FileSystem.exists
    exists_calls = []
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert table.latest().version.number == n_versions and len(exists_calls) <= 21
    exists_calls.clear()
    assert table.latest().version.number == n_versions and len(exists_calls) == 2


def test_file_rollback_restores_overwritten_rows(spark, tmp_path, table):
    input_dir = write_files(
        tmp_path / "input",
        {"1": "2,1,kept\n3,1,same", "2": "1,1,p\n2,1,q\n3,1,same\n4,1,r\nbad"},
    )
    loaded_table = load_table(input_dir, table, list("kta")).table
    rollback = withdraw_files(
        table,
        input_dir,
        Binding(NOTES_SPEC, "kta"),
        loaded_table.quarantine(),
        f"{tmp_path}/corrections",
    )
    assert collect_sorted_rows(rollback.table.read()) == [
        *INITIAL_ROWS,
        (2, 1, "kept", None),
        (3, 1, "same", None),
    ]
    assert collect_sorted_rows(rollback.corrections["k", "_is_restored"]) == [
        (1, True),
        (2, True),
        (4, False),
    ]
    with pytest.raises(LoadRefused, match="last load"):
        withdraw_files(
            table,
            input_dir,
            Binding(NOTES_SPEC, "kta"),
            loaded_table.quarantine(),
            f"{tmp_path}/again",
        )
