from __future__ import annotations

import pytest

from keyload import (
    Binding,
    RejectedLine,
    Table,
    TableSpec,
    load_whole_files,
    repair,
    validate,
)
from tests.support import NOTES_SPEC, collect_sorted_rows, write_files


def test_strict_validation_writes_all_rejects_before_raising(spark, tmp_path):
    files = write_files(tmp_path / "input", {"a": "1,1\n1\n", "b": "x,1\n"})
    with pytest.raises(RejectedLine, match=r"line 2 of \S+/a: too_few_fields"):
        validate(
            spark, files, Binding(NOTES_SPEC, "kt"), f"{tmp_path}/rejects", strict=True
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("file_id", "line")
    ) == [(1, "1"), (2, "x,1")]


def test_invalid_line_fails_only_its_own_file(spark, tmp_path):
    files = write_files(
        tmp_path / "input",
        {"1": "1,1,a\n2,1,a", "2": "1,1,b\n3,x,b\n3", "3": "2,1,c", "4": "\n"},
    )
    table, outcomes_df = load_whole_files(
        files,
        Table.define(spark, str(tmp_path), NOTES_SPEC),
        Binding(NOTES_SPEC, "kta"),
    )
    assert collect_sorted_rows(table.read()) == [(1, 1, "a", None), (2, 1, "c", None)]
    assert collect_sorted_rows(outcomes_df.drop("path")) == [
        (1, "loaded", None, None, 2, 1),
        (2, "failed", 2, "bad_value", 0, 0),
        (3, "loaded", None, None, 1, 1),
        (4, "loaded", None, None, 0, 0),
    ]
    assert outcomes_df.filter("status = 'failed'").first().path.endswith("input/2")


def test_repair_fixes_recoverable_lines_and_quarantines_the_rest(spark, tmp_path):
    spec = TableSpec("test.levels", {"id": "int", "level": "double"}, ["id"])
    # Synthetic lines, deliberately malformed for this test.
    files = write_files(
        tmp_path / "input", {"a": '"1";"1.5D+1"\n2, \N{MINUS SIGN}3\n2,4\n3,***\n'}
    )
    repaired_df = repair(spark, files, Binding(spec, spec.columns), f"{tmp_path}/out")
    assert collect_sorted_rows(repaired_df) == [
        (1, 1, 1, 15.0, True),
        (1, 2, 2, -3.0, False),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_no", "reason", "column_name", "line"
    )
    assert collect_sorted_rows(quarantined_df) == [(4, "bad_value", "level", "3,***")]
