"""End-to-end tests for loading files into tables."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf, try_to_date

from keyload import (
    Action,
    Binding,
    Converter,
    LoadRefused,
    RejectedLine,
    Table,
    TableSpec,
    bulk_write,
    bundle_files,
    delete_by_key,
    load,
    load_in_steps,
    load_table,
    update_by_key,
)
from keyload.queries import dataset, loads, loads_sql
from keyload.queries.dataset import DUMP_FIELDS, PARTICLE
from keyload.sinks.text import write_plain_files
from tests.support import (
    NOTES_SPEC,
    assert_same_rows,
    create_lines_df,
    collect_sorted_rows,
    run_sql,
    session_settings,
    write_files,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table.define(spark, f"{tmp_path}/tables", NOTES_SPEC).write(
        spark.sql("SELECT 1 k, 1 t, 'x' a, 'y' b")
    )


@pytest.fixture
def text_file(tmp_path):
    return lambda text, name="input": write_files(tmp_path / name, {"lines.csv": text})


def test_solver_dump_loads_without_precision_loss(spark, tmp_path, text_file):
    def make_dump_row(i: int) -> tuple:
        position = (
            Decimal(start) + Decimal("0.0001") * i
            for start in ("0.0838947", "0.0253881", "0.00635271")
        )
        return (
            "0.00016",
            11650 + i,
            *position,
            "0.001569789950735867",
            "3.4e-3",
            "-0.002",
            2,
            1520,
            2,
        )

    rows = [make_dump_row(i) for i in range(10)]
    files = text_file("".join(",".join(map(str, row)) + "\n" for row in rows))
    result = bulk_write(spark, files, DUMP_FIELDS, PARTICLE, f"{tmp_path}/new/root")

    assert (result.counts.n_lines, result.counts.n_valid) == (
        10,
        10,
    ) and result.seconds > 0
    assert (tmp_path / "new/root/flow/particle").is_dir()
    stored_df = Table.open(spark, f"{tmp_path}/new/root", "flow.particle").read()
    assert stored_df.columns == list(PARTICLE.columns)
    expected = [
        (*(value if isinstance(value, int) else float(value) for value in row), None)
        for row in rows
    ]
    assert collect_sorted_rows(stored_df.select(*DUMP_FIELDS, "block")) == expected


@pytest.mark.parametrize(
    ("text", "columns", "options", "expected"),
    [
        ("1,1,p,q\n+1,01,c,d", "ktab", {}, [(1, 1, "c", "d")]),
        ("p,1,1\np,2,1", "akt", {}, [(1, 1, "p", "y"), (2, 1, "p", None)]),
        ("1,1,p", "kta", {"constants": {"b": None}}, [(1, 1, "p", None)]),
        ("1,p", "ka", {"constants": {"t": 2}}, [(1, 1, "x", "y"), (1, 2, "p", None)]),
        ("1,1,p,q,r", "kta", {"ignore_extra_fields": True}, [(1, 1, "p", "y")]),
        (",1,,1,p,", "kta", {}, [(1, 1, "p", "y")]),
        ("1;1;;q", "ktab", {"sep": ";", "reader": "positional"}, [(1, 1, "", "q")]),
        ("", "ktab", {}, [(1, 1, "x", "y")]),
    ],
)
def test_load_upserts_only_bound_columns(
    table, text_file, text, columns, options, expected
):
    assert (
        collect_sorted_rows(
            load_table(text_file(text), table, list(columns), **options).table.read()
        )
        == expected
    )


def test_reloading_same_files_is_idempotent(spark, tmp_path, text_file):
    args = (
        spark,
        text_file("1,1,p\n2,1,q\n1,1,r\n"),
        list("kta"),
        NOTES_SPEC,
        str(tmp_path),
    )
    first = bulk_write(*args).table
    second = bulk_write(*args).table
    assert second.version.number == 2
    assert (
        collect_sorted_rows(first.read())
        == collect_sorted_rows(second.read())
        == [(1, 1, "r", None), (2, 1, "q", None)]
    )


def test_update_upserts_and_delete_ignores_missing_keys(table, text_file):
    table = update_by_key(
        text_file("z,2,1\nz,2,2\nw,1,1", "updates"), table, ["a"]
    ).table
    assert collect_sorted_rows(table.read()) == [
        (1, 1, "w", "y"),
        (2, 1, "z", None),
        (2, 2, "z", None),
    ]
    table = delete_by_key(text_file("2,1\n9,9", "rows"), table, ["k", "t"]).table
    assert collect_sorted_rows(table.read()) == [(1, 1, "w", "y"), (2, 2, "z", None)]
    assert collect_sorted_rows(
        delete_by_key(text_file("1\n1\n9", "partitions"), table, ["k"]).table.read()
    ) == [(2, 2, "z", None)]


def test_invalid_lines_are_quarantined_verbatim(table, text_file):
    table = load_table(
        text_file("1,1,p\n\n1,1,p,q,r\n1,one,p,q\n2,2,p,q"), table, list("ktab")
    ).table
    assert collect_sorted_rows(table.read()) == [(1, 1, "x", "y"), (2, 2, "p", "q")]
    assert collect_sorted_rows(
        table.quarantine().select("line_no", "reason", "column_name", "line")
    ) == [
        (1, "too_few_fields", None, "1,1,p"),
        (3, "too_many_fields", None, "1,1,p,q,r"),
        (4, "bad_value", "t", "1,one,p,q"),
    ]
    assert table.quarantine().first().path.endswith("input/lines.csv")


def test_strict_load_reports_first_invalid_line_without_committing(table, text_file):
    with pytest.raises(
        RejectedLine, match=r"line 2 of \S+lines.csv: bad_value in column k"
    ):
        load_table(text_file("2,2,p,q\none,1,p,q\n3"), table, list("ktab"), strict=True)
    assert table.latest().version == table.version


def test_empty_string_partition_key_is_rejected(spark, tmp_path, text_file):
    spec = TableSpec("test.names", {"name": "text", "n": "int"}, ["name"])
    table = bulk_write(
        spark, text_file(",1\n ,2"), ["name", "n"], spec, str(tmp_path)
    ).table
    assert collect_sorted_rows(table.read()) == [(" ", 2)]
    assert table.quarantine().first().column_name == "name"


def test_user_columns_do_not_collide_with_internal_columns(spark, tmp_path, text_file):
    names = [
        "file_id",
        "line_no",
        "line",
        "path",
        "fields",
        "record",
        "verdict",
        "row_id",
        "start",
        "count",
        "select",
    ]
    spec = TableSpec("test.clash", dict.fromkeys(names, "int"), ["line"], ["file_id"])
    table = bulk_write(
        spark, text_file(",".join(map(str, range(11)))), names, spec, str(tmp_path)
    ).table
    assert collect_sorted_rows(table.read()) == [tuple(range(11))]


def test_load_supports_custom_converters_and_typed_constants(
    spark, tmp_path, text_file
):
    @pandas_udf("int")
    def from_hex(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: int(text, 16))

    spec = TableSpec(
        "test.typed", {"id": "int", "day": "date", "loaded_at": "timestamp_ntz"}, ["id"]
    )
    noon = datetime.datetime(2025, 3, 30, 12)
    converters = {
        "id": from_hex,
        "day": Converter(lambda text: try_to_date(text, "d/M/y"), missing="?"),
    }
    binding = Binding(
        spec, ["id", "day"], converters=converters, constants={"loaded_at": noon}
    )
    files = text_file("ff,1/2/2025\n10,?\n11,30/2/2025")
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result = load(Table.define(spark, str(tmp_path), spec), [(files, binding)])
    assert collect_sorted_rows(result.table.read()) == [
        (16, None, noon),
        (255, datetime.date(2025, 2, 1), noon),
    ]
    assert result.counts.n_rejected == 1


def test_incompatible_sources_are_rejected(spark, table, text_file):
    files = text_file("1,1")
    insert_binding = Binding(NOTES_SPEC, "kt")
    delete_binding = Binding(NOTES_SPEC, "kt", action=Action.DELETE)
    for sources, expected_error in [
        ([], "at least one source"),
        ([(files, Binding(PARTICLE, PARTICLE.key))], "bound to"),
        (
            [(files, insert_binding), (create_lines_df(spark, {}), delete_binding)],
            "all plain files",
        ),
        ([(files, insert_binding), (files, delete_binding)], "more than one source"),
    ]:
        with pytest.raises(LoadRefused, match=expected_error):
            load(table, sources)


@pytest.mark.parametrize("steps_before_stop", [0, 1, 2])
def test_resumed_load_applies_each_file_exactly_once(
    spark, tmp_path, steps_before_stop
):
    files = write_files(
        tmp_path / "input",
        {f"part-{i}": f"0,0,v{i}\n{i},0,own\nbad\n" for i in range(8, 13)},
    )
    table = Table.define(spark, str(tmp_path), NOTES_SPEC)

    def start_load():
        return load_in_steps(files, table, Binding(NOTES_SPEC, "kta"), files_per_step=2)

    interrupted_load = start_load()
    for _ in range(steps_before_stop):
        next(interrupted_load)
    assert len(list(start_load())) == 3 - steps_before_stop
    assert not list(start_load())
    history_df = table.latest().read_with_history().select("k", "a", "_writes")
    assert collect_sorted_rows(history_df) == [
        (0, "v12", 5),
        *((i, "own", 1) for i in range(8, 13)),
    ]
    assert table.latest().quarantine().count() == 5
    loaded_files = table.latest().log("loaded_files").orderBy("file_id").collect()
    assert [(row.path.rpartition("/")[2], row.n_valid) for row in loaded_files] == [
        (f"part-{i}", 2) for i in range(8, 13)
    ]


def test_parts_with_same_file_id_load_in_one_step(spark, tmp_path):
    parts = {
        "file_id=7/a": "2,1,x\n1,1,old",
        "file_id=7/b": "1,1,new",
        "file_id=8": "3,1,y",
    }
    files = write_files(tmp_path / "input", parts)
    table = Table.define(spark, str(tmp_path), NOTES_SPEC)
    steps = list(
        load_in_steps(files, table, Binding(NOTES_SPEC, "kta"), files_per_step=1)
    )
    assert len(steps) == 2 and collect_sorted_rows(
        steps[-1].table.read()["k", "a"]
    ) == [(1, "new"), (2, "x"), (3, "y")]


def test_load_resume_job_is_interrupted_even_with_only_two_files(spark, tmp_path):
    lines_df = create_lines_df(spark, dict.fromkeys([1, 2], ["0,1,0,0,0,0,0,0,1,1,1"]))
    lines_df.write.parquet(f"{tmp_path}/particle_lines.parquet")
    result_df = loads.load_resume(spark, str(tmp_path))
    assert collect_sorted_rows(result_df["file_id", "n_writes"]) == [(2, 2)]
    assert len({uri.rpartition("/")[0] for uri in result_df.inputFiles()}) == 2


def test_bundles_and_plain_loads_apply_in_creation_order(
    spark, tmp_path, table, text_file
):
    def create_bundle(name: str, text: str, **options) -> str:
        bundle_files(
            spark, text_file(text, name), f"{tmp_path}/{name} packed", **options
        )
        return f"{tmp_path}/{name} packed/lines.bundle"

    table = load_table(text_file("1,1,sunday"), table, list("kta"), rewrite=False).table
    bundles = [
        create_bundle("monday", "\n1,1,monday"),
        create_bundle("tuesday", "1,1,tuesday"),
    ]
    table = load_table(bundles[::-1], table, list("kta"), rewrite=False).table
    assert table.read().first().a == "tuesday"
    table = load_table(
        text_file("1,1,friday", "friday"), table, list("kta"), rewrite=False
    ).table
    assert table.read().first().a == "friday"

    conflicting_bundles = [
        create_bundle(name, "1,1,z", first_file_id=1) for name in ("one", "two")
    ]
    for sources in (
        [conflicting_bundles],
        conflicting_bundles,
        [f"{tmp_path}/* packed/lines.bundle"],
    ):
        with pytest.raises(LoadRefused, match="same file ids"):
            load(table, [(files, Binding(NOTES_SPEC, "kta")) for files in sources])


def test_dumps_load_identically_from_plain_files_and_bundles(
    spark, sample_dir, tmp_path
):
    write_plain_files(
        dataset.dump_lines(spark, sample_dir), files := f"{tmp_path}/dumps"
    )
    bulk_table = bulk_write(
        spark, files, DUMP_FIELDS, PARTICLE, f"{tmp_path}/tables"
    ).table
    assert_same_rows(
        bulk_table.read_with_token(), run_sql(sample_dir, loads_sql.BULK_WRITE)
    )
    loaded_table = load_table(
        files, dataset.copy_stored_table(spark, sample_dir, "plain_load"), DUMP_FIELDS
    ).table
    assert_same_rows(loaded_table.read(), run_sql(sample_dir, loads_sql.LOAD_TABLE))
