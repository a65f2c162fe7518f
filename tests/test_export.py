from __future__ import annotations

import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyload import (
    LoadRefused,
    Table,
    TableSpec,
    bulk_write,
    export_table,
    import_table,
)
from keyload.sinks.text import export_in_order
from keyload.workspace import create_small_df
from tests.support import NOTES_SPEC, assert_same_rows, collect_sorted_rows

VALUES = {
    "text": st.text(),
    "double": st.floats(),
    "float": st.floats(width=32),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "boolean": st.booleans(),
    "decimal(12,4)": st.decimals(-999, 999, places=4),
    "timestamp_ntz": st.datetimes(
        datetime.datetime(1900, 1, 1), datetime.datetime(2200, 1, 1)
    ),
}
MIXED_TYPES_SPEC = TableSpec(
    "test.mixed",
    {"id": "int", **{f"value{i}": dtype for i, dtype in enumerate(VALUES)}},
    ["id"],
)


@pytest.mark.parametrize("sep", ["|", "E"])
@given(
    values=st.lists(
        st.tuples(*(strategy | st.none() for strategy in VALUES.values())),
        min_size=40,
        max_size=40,
    )
)
def test_every_row_round_trips_exactly_or_is_rejected(
    spark, tmp_path_factory, sep, values
):
    folder = tmp_path_factory.mktemp("export")
    rows = [(i, *row) for i, row in enumerate(values)]
    original_df = create_small_df(spark, rows, MIXED_TYPES_SPEC.ddl).coalesce(1)
    rejected_df = export_table(
        original_df, MIXED_TYPES_SPEC, f"{folder}/export", sep
    ).drop("_reason")
    reloaded_df = import_table(
        f"{folder}/export", Table.define(spark, str(folder), MIXED_TYPES_SPEC)
    ).read()
    assert_same_rows(reloaded_df.union(rejected_df), original_df.toArrow())
    assert not reloaded_df.isEmpty()


def test_unserializable_rows_are_rejected_with_reason(spark, tmp_path):
    texts = [
        ("", "b"),
        ("a|", "b"),
        ("a", "\r"),
        ("a", ""),
        ("\N{BYTE ORDER MARK}", "b"),
        (None, "b"),
    ]
    df = create_small_df(
        spark, [(k, 0, a, b) for k, (a, b) in enumerate(texts)], NOTES_SPEC.ddl
    )
    rejected_df = export_in_order(df, list("aktb"), ["k"], f"{tmp_path}/files", "|")
    reasons = [
        "holds_separator",
        "holds_line_end",
        "ends_with_empty_field",
        "starts_with_byte_order_mark",
    ]
    assert collect_sorted_rows(rejected_df.select("k", "_reason")) == list(
        enumerate([*reasons, "holds_null"], start=1)
    )
    result = bulk_write(
        spark,
        f"{tmp_path}/files",
        list("aktb"),
        NOTES_SPEC,
        str(tmp_path),
        "|",
        strict=True,
    )
    assert collect_sorted_rows(result.table.read()) == [(0, 0, "", "b")]


def test_import_overwrites_entire_existing_row(spark, tmp_path):
    table = Table.define(spark, str(tmp_path), NOTES_SPEC).write(
        create_small_df(spark, [(1, 1, "x", "y")], NOTES_SPEC.ddl)
    )
    export_table(
        create_small_df(spark, [(1, 1, None, "")], NOTES_SPEC.ddl),
        NOTES_SPEC,
        f"{tmp_path}/export",
    )
    assert collect_sorted_rows(import_table(f"{tmp_path}/export", table).read()) == [
        (1, 1, None, "")
    ]


@pytest.mark.parametrize("damage", ["1|x", "one|x|y|1"])
def test_import_rejects_corrupt_export(spark, tmp_path, damage):
    export_table(
        create_small_df(spark, [(1, 1, "x", "y")], NOTES_SPEC.ddl),
        NOTES_SPEC,
        f"{tmp_path}/export",
    )
    # Inject a synthetic corrupt line into the export.
    (tmp_path / "export/files/binding=b1111/damaged.txt").write_text(damage)
    table = Table.define(spark, str(tmp_path), NOTES_SPEC)
    with pytest.raises(Exception, match="the export is damaged"):
        import_table(f"{tmp_path}/export", table)
    assert table.latest().version.number == 0


def test_export_rejects_array_columns(spark, tmp_path):
    spec = TableSpec("test.lists", {"id": "int", "tags": "array<string>"}, ["id"])
    with pytest.raises(LoadRefused, match="tags"):
        export_table(create_small_df(spark, [], spec.ddl), spec, f"{tmp_path}/export")
