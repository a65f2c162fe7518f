from __future__ import annotations

import json
from dataclasses import asdict
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from keyload import FolderSink, Table
from keyload.cli import main
from tests.support import NOTES_SPEC, collect_sorted_rows, write_files


@pytest.fixture
def keyload(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns stdout, or stderr on failure."""
    (tmp_path / "notes.json").write_text(json.dumps(asdict(NOTES_SPEC)))

    def run(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


def test_table_lifecycle(spark, tmp_path, keyload):
    def read_rows(root: str = "tables") -> list[tuple]:
        return collect_sorted_rows(
            Table.open(spark, f"{tmp_path}/{root}", NOTES_SPEC.name).read()
        )

    write_files(
        tmp_path,
        {"dump": "1;1;a\n2;1;b\nbad\n", "keys": "2\n", "inbox/more": "z,1,1\n"},
    )
    table_args = "--root ~/tables --table test.notes"
    report = json.loads(
        keyload(
            "bulk-write ~/dump --root ~/tables --spec ~/notes.json --columns k,t,a --sep ;"
        )
    )
    assert (report["version"], report["n_valid"], report["n_rejected"]) == (1, 2, 1)

    keyload("bundle ~/keys --output ~/packed")
    keyload(
        f"load ~/packed/lines.bundle {table_args} --columns k --action delete --defer"
    )
    keyload(f"stream ~/inbox {table_args} --columns b,k,t --checkpoint ~/progress")
    assert json.loads(keyload(f"compact {table_args}")) == {
        "table": "test.notes",
        "version": 4,
    }
    keyload(f"export ~/export {table_args}")
    keyload("import ~/export --root ~/copies --spec ~/notes.json")
    assert read_rows() == read_rows("copies") == [(1, 1, "a", "z")]


def test_send_with_mocked_cassandra_sink(spark, tmp_path, keyload, monkeypatch):
    sink = FolderSink(f"{tmp_path}/store")
    monkeypatch.setattr(
        "keyload.cli.CassandraSink", mock_sink_cls := MagicMock(return_value=sink)
    )
    write_files(tmp_path, {"dump": "1,1,more\n2,1\n1,1\n"})
    binding_args = '--spec ~/notes.json --columns k,t --constants {"a":"run"} --ignore-extra-fields'
    cluster_args = (
        "--statement CQL --servers one,two --port 9 --writers 1 --batch-size 1"
    )
    assert (
        json.loads(
            keyload(f"send ~/dump {binding_args} {cluster_args} --output ~/receipts")
        )["n_batches"]
        == 2
    )
    mock_sink_cls.assert_called_once_with(
        "CQL", ("k", "t", "a"), ["one", "two"], 9, None
    )
    assert collect_sorted_rows(
        sink.received(spark, "k int, a string").select("k", "a")
    ) == [(1, "run"), (2, "run")]


def test_send_reads_schema_from_catalog_and_routes_by_token_ring(
    spark, tmp_path, keyload, monkeypatch
):
    sink = FolderSink(f"{tmp_path}/store")
    monkeypatch.setattr("keyload.cli.CassandraSink", MagicMock(return_value=sink))
    catalog_sql = "SELECT 'a.b' target_table, 'k' column_name, 1 column_no, 'int' column_type, 'partition' key_role"
    ring_sql = f"VALUES (0, 'low', 'normal'), ({2**63 - 1}, 'high', 'normal') t(ring_token, node_name, node_state)"
    for name, sql in {"catalog": catalog_sql, "ring": ring_sql}.items():
        spark.sql(sql).write.parquet(f"{tmp_path}/{name}")
    write_files(tmp_path, {"dump": "1\n3\nx\n"})
    assert "either" in keyload(
        "send ~/dump --columns k --statement CQL --output ~/receipts", status=1
    )
    keyload(
        "send ~/dump --catalog ~/catalog --table a.b --ring ~/ring --columns k --statement CQL --output ~/receipts"
    )
    assert collect_sorted_rows(sink.received(spark, "k int")["k", "destination"]) == [
        (1, "low"),
        (3, "high"),
    ]


def test_scan_reads_text_files_without_table(spark, tmp_path, keyload):
    write_files(tmp_path, {"dump": "a;b\n\nc"})
    keyload("scan ~/dump --sep ; --output ~/fields")
    scanned_df = spark.read.parquet(f"{tmp_path}/fields")[
        "line_no", "fields", "file_width"
    ]
    assert collect_sorted_rows(scanned_df) == [(1, ["a", "b"], 2), (3, ["c"], 2)]


def test_errors_print_message_and_exit_nonzero(tmp_path, keyload):
    write_files(tmp_path, {"dump": "1,x\n"})
    assert "no table" in keyload(
        "load ~/dump --root ~ --table test.notes --columns k,t", status=1
    )
    assert "does not define" in keyload(
        "bulk-write ~/dump --root ~ --spec ~/dump --columns k,t", status=1
    )
    assert "column t" in keyload(
        "validate ~/dump --spec ~/notes.json --columns k,t --strict --output ~/bad",
        status=1,
    )


def test_lists_and_runs_builtin_jobs(spark, tmp_path, sample_dir, keyload):
    assert "trajectory_gaps" in keyload("jobs")
    keyload(f"run trajectory_gaps {sample_dir} --output ~/gaps")
    assert not spark.read.parquet(f"{tmp_path}/gaps").isEmpty()


def test_docs_cover_every_builtin_job(keyload):
    guide = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    for name, summary in (
        line.split(maxsplit=1) for line in keyload("jobs").splitlines()
    ):
        assert f"| `{name}` | {summary} |" in guide
