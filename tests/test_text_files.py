"""Tests that every line gets the correct file ID and line number when text files are read in parallel."""

from __future__ import annotations

import bz2
import gzip

import pytest
from pyspark.sql import SparkSession

from keyload import (
    Binding,
    LoadRefused,
    TableSpec,
    bundle_files,
    open_files,
    probe_widths,
    report_files,
    scan_fields,
)
from keyload.operators.records import validate_lines, with_line_numbers
from keyload.sinks.text import write_bundle
from keyload.sources.intake import LineCounts, take_in
from keyload.sources.text import Files, list_files, escape_glob_path, scan_text
from keyload.workspace import create_small_df
from tests.support import collect_sorted_rows, session_settings, write_files

WHOLE_LINE_BINDING = Binding(
    TableSpec("test.lines", {"content": "text"}, ["content"]), ["content"]
)


def read_numbered_lines(
    spark: SparkSession, files: Files
) -> list[tuple[int, int, str]]:
    with take_in(
        validate_lines(scan_text(spark, files), WHOLE_LINE_BINDING)
    ) as ingested:
        return collect_sorted_rows(with_line_numbers(ingested.records))


@pytest.mark.parametrize(
    ("split_bytes", "few_splits"), [(701, 0), (701, 1000), (1 << 20, 1000)]
)
def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, monkeypatch, split_bytes, few_splits
):
    monkeypatch.setattr("keyload.sources.numbering.MAX_BROADCAST_SPLITS", few_splits)
    lines = [f"line {i}" + "x" * (i % 7) * (i % 200 == 0) * 300 for i in range(1, 1001)]
    input_dir = write_files(
        tmp_path, {"a": "\r\n".join(lines), "b": "\n".join(lines[:400]) + "\n"}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        numbered_lines = read_numbered_lines(spark, input_dir)
    assert numbered_lines == [
        (file_id, i + 1, lines[i])
        for file_id, n_lines in ((1, 1000), (2, 400))
        for i in range(n_lines)
    ]


def test_line_numbers_are_stable_after_cache_loss(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": "".join(f"{i}\n" for i in range(1, 501))})
    small_split_settings = session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": 300}
    )
    with small_split_settings, take_in(
        validate_lines(scan_text(spark, input_dir), WHOLE_LINE_BINDING)
    ) as ingested:
        # Simulate executor loss where the replacement executors would split the file differently.
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        for rdd in cached_rdds:
            rdd.unpersist(True)
        spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
        assert cached_rdds and collect_sorted_rows(
            with_line_numbers(ingested.records)
        ) == [(1, i, str(i)) for i in range(1, 501)]


def test_changed_input_splits_raise_instead_of_misnumbering_lines(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": "".join(f"{i}\n" for i in range(500))})
    with take_in(
        validate_lines(scan_text(spark, input_dir), WHOLE_LINE_BINDING)
    ) as ingested:
        spark.catalog.clearCache()
        changed_split_settings = session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": 300}
        )
        with changed_split_settings, pytest.raises(Exception, match="split anew"):
            ingested.records.collect()


def test_handles_mixed_line_endings_blank_lines_and_empty_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a": "", "b": "\N{BYTE ORDER MARK}one\r\n\ntwo\rthree"}
    )
    assert read_numbered_lines(spark, input_dir) == [
        (1, 1, "one"),
        (1, 3, "two"),
        (1, 4, "three"),
    ]


def test_file_ids_follow_natural_sort_order_regardless_of_compression(spark, tmp_path):
    (tmp_path / "part-10.gz").write_bytes(gzip.compress(b"ten\n"))
    (tmp_path / "part-9.bz2").write_bytes(bz2.compress(b"nine\n"))
    input_dir = write_files(tmp_path, {"part-100/deeper": "hundred\n"})
    assert read_numbered_lines(spark, input_dir) == [
        (1, 1, "nine"),
        (2, 1, "ten"),
        (3, 1, "hundred"),
    ]


def test_file_id_is_parsed_from_path(spark, tmp_path):
    files = {
        "a/file_id=70/x": "b\n",
        "a/file_id=70/y": "c\n",
        "z/file_id=-4.txt": "a\n",
    }
    assert read_numbered_lines(spark, write_files(tmp_path, files)) == [
        (-4, 1, "a"),
        (70, 1, "b"),
        (70, 2, "c"),
    ]


def test_listed_files_with_special_characters_in_names_are_readable(spark, tmp_path):
    names = ["1 [a].txt", "2 {b,c}*.txt", "3 100%é#.txt"]
    files_df = list_files(
        spark, write_files(tmp_path, {name: name.replace(",", "") for name in names})
    )
    contents = [
        read_numbered_lines(spark, escape_glob_path(uri))[0][2]
        for uri, _ in collect_sorted_rows(files_df)
    ]
    assert contents == [name.replace(",", "") for name in names]


def test_lines_are_counted_by_validation_result(spark, tmp_path):
    with take_in(
        validate_lines(
            scan_text(spark, write_files(tmp_path, {"a": "é\n\nb,c\nd\n"})),
            WHOLE_LINE_BINDING,
        )
    ) as ingested:
        assert ingested.counts == LineCounts(
            n_lines=4, n_blank=1, n_rejected=1, n_valid=2, n_bytes=10
        )


@pytest.mark.parametrize("files", [[], "/no/such/file", "/no/such/*.txt"])
def test_missing_files_are_rejected(spark, files):
    with pytest.raises(LoadRefused):
        scan_text(spark, files)


@pytest.mark.parametrize("names", [["_run1.csv"], ["run2.csv", ".run3.csv"], ["_run*"]])
def test_explicit_path_to_hidden_file_is_rejected(spark, tmp_path, names):
    write_files(
        tmp_path,
        dict.fromkeys(
            ["_run1.csv", "run2.csv", ".run3.csv", "_folder/run4.csv"], "line"
        ),
    )
    with pytest.raises(LoadRefused, match="hides it"):
        scan_text(spark, [f"{tmp_path}/{name}" for name in names])
    assert scan_text(spark, f"{tmp_path}/_folder").count() == 1


def test_field_count_and_fields_are_read_directly_from_plain_file(spark, tmp_path):
    rows = [
        [
            "0.00016",
            str(11650 + i),
            *(f"{i}.{axis}e-3" for axis in range(6)),
            "2",
            "1520",
            "2",
        ]
        for i in range(10)
    ]
    csv_path = (
        write_files(
            tmp_path, {"dump.csv": "".join(",".join(row) + "\n" for row in rows)}
        )
        + "/dump.csv"
    )
    assert collect_sorted_rows(probe_widths(csv_path)) == [(1, 11, 0, 0)]
    assert collect_sorted_rows(scan_fields(csv_path)) == [
        (1, line_no, row, 11) for line_no, row in enumerate(rows, start=1)
    ]
    assert collect_sorted_rows(open_files(csv_path)["fields", "file_width"]) == [
        (row, 11) for row in rows
    ]
    assert collect_sorted_rows(
        report_files(csv_path, WHOLE_LINE_BINDING, f"{tmp_path}/report").rows[
            "n_lines", "n_rejected"
        ]
    ) == [(10, 10)]


def test_bundle_round_trip_preserves_lines_and_positions(spark, tmp_path):
    rows = [
        (-(2**63), -1, "\N{BYTE ORDER MARK}marked"),
        (5, 7, ""),
        (5, 2**40, ":a:b:"),
        (2**63 - 1, 1, " é "),
    ]
    lines_df = create_small_df(
        spark, rows, "file_id bigint, line_no bigint, line string"
    ).repartition(3)
    write_bundle(lines_df, f"{tmp_path}/all.bundle")
    assert collect_sorted_rows(scan_text(spark, f"{tmp_path}/all.bundle")) == rows
    assert [
        n_files > 1
        for _, n_files in list_files(spark, f"{tmp_path}/*.bundle")
        .groupBy("bundle")
        .count()
        .collect()
    ] == [True]


@pytest.mark.parametrize("line", ["1:2", "one:2:text", ""])
def test_bundle_line_without_valid_position_prefix_raises(spark, tmp_path, line):
    # The malformed lines are synthetic test data.
    write_files(tmp_path, {"bad.bundle": f"1:1:fine\n{line}\n"})
    with pytest.raises(Exception, match="does not start with its place"):
        scan_text(spark, f"{tmp_path}/bad.bundle").collect()


def test_bundles_are_detected_in_directory_but_rejected_when_mixed_with_plain_files(
    spark, tmp_path
):
    assert collect_sorted_rows(
        scan_text(spark, write_files(tmp_path, {"a.bundle": "3:4:text"}))
    ) == [(3, 4, "text")]
    with pytest.raises(LoadRefused, match="bundles"):
        scan_text(spark, write_files(tmp_path, {"plain": "text"}))


def test_plain_files_can_be_combined_into_bundle(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "input", {"part-10": "c\n", "part-9": "a\r\n\r\nb"}
    )
    lines_df = bundle_files(spark, input_dir, f"{tmp_path}/packed", first_file_id=5)
    assert (
        collect_sorted_rows(lines_df)
        == [(5, 1, "a"), (5, 2, ""), (5, 3, "b"), (6, 1, "c")]
        and len(lines_df.inputFiles()) == 1
    )
    index_df = spark.read.parquet(f"{tmp_path}/packed/index").selectExpr(
        "file_id", "substring_index(path, '/', -1)"
    )
    assert collect_sorted_rows(index_df) == [(5, "part-9"), (6, "part-10")]
