from __future__ import annotations

import string

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from keyload import COLLAPSE, POSITIONAL, LoadRefused
from keyload.functions.split import split_fields, split_lines
from keyload.operators.records import scan_fields
from keyload.workspace import create_small_df
from tests.support import create_lines_df

SEPARATORS = [
    *string.punctuation,
    *" \tdEQ0\0",
    "\N{SECTION SIGN}",
    "\N{GRINNING FACE}",
]


def expected_fields(line: str, sep: str, reader: str) -> list[str]:
    if reader == COLLAPSE:
        return [field for field in line.split(sep) if field]
    return line.rstrip(sep).split(sep) if line.rstrip(sep) else []


@pytest.mark.parametrize(
    ("line", "positional", "collapse"),
    [
        ("a,,b", ["a", "", "b"], ["a", "b"]),
        (",a,b", ["", "a", "b"], ["a", "b"]),
        ("a,b,,", ["a", "b"], ["a", "b"]),
        (" a, ,", [" a", " "], [" a", " "]),
        ('"a,b",c', ['"a', 'b"', "c"], ['"a', 'b"', "c"]),
        pytest.param("x" * 100_000, ["x" * 100_000], ["x" * 100_000], id="long field"),
    ],
)
def test_readers_differ_only_in_empty_fields(spark, line, positional, collapse):
    lines_df = create_lines_df(spark, {1: [line]})
    assert scan_fields(lines_df, ",", POSITIONAL).first().fields == positional
    assert scan_fields(lines_df, ",", COLLAPSE).first().fields == collapse


@pytest.mark.parametrize("reader", [POSITIONAL, COLLAPSE])
def test_blank_lines_are_skipped(spark, reader):
    scanned_df = scan_fields(
        create_lines_df(spark, {1: ["", ",,,", " ", "a"]}), ",", reader
    )
    assert sorted(row.line_no for row in scanned_df.collect()) == [3, 4]


@given(st.lists(st.lists(st.text(max_size=3), max_size=6), min_size=20, max_size=30))
def test_any_separator_character_is_matched_literally(spark, field_lists):
    cases = [
        (sep.join(fields), sep, reader)
        for fields in field_lists
        for sep in SEPARATORS
        for reader in (POSITIONAL, COLLAPSE)
    ]
    cases_df = create_small_df(spark, cases, "line string, sep string, reader string")
    for *case, fields in cases_df.select(
        "*", split_fields(col("line"), col("sep"), col("reader"))
    ).collect():
        assert fields == expected_fields(*case), case


def test_split_lines_handles_lf_crlf_cr_and_strips_one_bom(spark):
    text = "\N{BYTE ORDER MARK}" * 2 + "a\nb\r\nc\r\rd\N{LINE SEPARATOR}e"
    (lines,) = spark.range(1).select(split_lines(lit(text))).first()
    assert lines == ["\N{BYTE ORDER MARK}a", "b", "c", "", "d\N{LINE SEPARATOR}e"]


@pytest.mark.parametrize("sep", ["", ",,", "\n", None])
def test_invalid_separators_are_rejected(spark, sep):
    with pytest.raises(LoadRefused, match="separator"):
        scan_fields(create_lines_df(spark, {}), sep)
