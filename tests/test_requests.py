"""Tests for the side outputs of load requests: target tables, refused requests and rejected lines."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from keyload import (
    Batch,
    Catalog,
    Dispatcher,
    FolderSink,
    LoadRefused,
    Ring,
    Schedule,
    Sender,
    Table,
    merge_requests,
    run_requests,
)
from keyload.operators.inference import suggest_formats
from keyload.queries.dataset import SCHEMAS
from keyload.queries.requests import send_load_requests
from keyload.queries.requests_sql import SENT_CELLS
from keyload.sources.requests import get_runnable_requests
from keyload.streaming.tables import RequestService
from keyload.workspace import create_small_df
from tests.support import (
    NOTES_SPEC,
    assert_same_rows,
    uncommit_last_batch,
    collect_sorted_rows,
    run_sql,
)


def make_request(
    file_id: int,
    columns: str,
    text: str | None,
    sep=None,
    reader=None,
    target="test.notes",
) -> tuple:
    return file_id, f"inbox/{file_id}.csv", sep, reader, target, list(columns), text


EARLY_REQUESTS = [
    make_request(3, "bkt", "late|1|1\r\nbad", sep="|"),
    make_request(4, "k", "1"),
    make_request(5, "kt", None),
]
LATE_REQUESTS = [
    make_request(1, "ktab", "1,1,kept,lost\n2,1,,b"),
    make_request(2, "nv", ",1\nx,2.5", target="test.names"),
    *EARLY_REQUESTS[:2],
]
EXPECTED_TABLES = {
    "test.names": [("x", 2.5)],
    "test.notes": [(1, 1, "kept", "late"), (2, 1, "", "b")],
}


def create_requests_df(spark: SparkSession, requests: list[tuple]) -> DataFrame:
    return create_small_df(spark, requests, SCHEMAS["load_requests"])


@pytest.fixture
def catalog(spark) -> Catalog:
    columns = [
        ("test.notes", "k", 1, "int", "partition"),
        ("test.notes", "t", 2, "int", "clustering"),
        ("test.notes", "a", 3, "text", None),
        ("test.notes", "b", 4, "text", None),
        ("test.names", "n", 1, "text", "partition"),
        ("test.names", "v", 2, "float", None),
    ]
    return Catalog(create_small_df(spark, columns[::-1], SCHEMAS["target_columns"]))


def test_run_requests_writes_target_tables_refusals_and_rejects(
    spark, tmp_path, catalog
):
    results = run_requests(
        create_requests_df(spark, EARLY_REQUESTS + LATE_REQUESTS),
        catalog,
        str(tmp_path),
        f"{tmp_path}/report",
    )
    assert {
        name: collect_sorted_rows(Table.open(spark, str(tmp_path), name).read())
        for name in results.tables
    } == EXPECTED_TABLES
    assert collect_sorted_rows(results.refused) == [
        (4, "inbox/4.csv", "missing_key"),
        (5, "inbox/5.csv", "file_not_found"),
    ]
    assert collect_sorted_rows(results.rejects) == [
        (3, 2, "too_few_fields", None, "bad", "inbox/3.csv")
    ]


def test_request_service_is_idempotent_under_replay_and_redelivery(
    spark, tmp_path, catalog
):
    service = RequestService(spark, catalog, str(tmp_path), f"{tmp_path}/log")
    for requests in (EARLY_REQUESTS, LATE_REQUESTS):
        create_requests_df(spark, requests).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        request_stream = spark.readStream.schema(SCHEMAS["load_requests"]).parquet(
            f"{tmp_path}/inbox"
        )
        service.start(
            request_stream, Schedule(f"{tmp_path}/progress")
        ).awaitTermination()
        uncommit_last_batch(tmp_path / "progress")

    assert {
        name: collect_sorted_rows(Table.open(spark, str(tmp_path), name).read())
        for name in EXPECTED_TABLES
    } == EXPECTED_TABLES
    assert [
        file_id for file_id, *_ in collect_sorted_rows(service.outcomes.read())
    ] == [1, 2, 3, 4, 5]
    assert service.quarantine.read().count() == 1


def test_merge_allows_reordered_columns_but_rejects_type_mismatch(
    spark, tmp_path, catalog
):
    reordered_table = Table.define(
        spark, str(tmp_path), replace(NOTES_SPEC, columns=NOTES_SPEC.types("batk"))
    )
    merged_table = merge_requests(
        create_requests_df(spark, EARLY_REQUESTS + LATE_REQUESTS),
        catalog,
        reordered_table,
    )
    assert (
        collect_sorted_rows(merged_table.read().select(*NOTES_SPEC.columns))
        == EXPECTED_TABLES["test.notes"]
    )

    mismatched_table = Table.define(
        spark,
        f"{tmp_path}/other",
        replace(NOTES_SPEC, columns={**NOTES_SPEC.columns, "k": "bigint"}),
    )
    with pytest.raises(LoadRefused, match="other columns"):
        merge_requests(
            create_requests_df(spark, EARLY_REQUESTS), catalog, mismatched_table
        )


def test_suggest_formats_distinguishes_wrong_format_from_invalid_lines(spark, catalog):
    requests = [
        make_request(1, "kta", "1,1,a;b\nheader"),
        make_request(2, "kta", "1;1;a,b\n2;1;c\n3,1,d"),
        make_request(3, "kt", "  1   1\n 2 2", sep="|"),
        make_request(4, "kt", "1**1\n2*2", sep="*"),
        make_request(5, "kat", "1,,1\n2,,1", reader="collapse"),
        make_request(6, "kt", "no numbers; at all"),
        make_request(7, "kt", ""),
        make_request(8, "kt", "k§t\n1§1"),
        make_request(9, "kt", "1\\1\n2\\2", sep=";"),
        make_request(10, "kt", "1x1"),
        make_request(11, "kt", "1,,1"),
    ]
    assert collect_sorted_rows(
        suggest_formats(
            get_runnable_requests(create_requests_df(spark, requests), catalog)
        )
    ) == [
        (2, ";", "positional", 1, 2),
        (3, " ", "collapse", 0, 2),
        (5, ",", "positional", 0, 2),
        (8, "§", "positional", 0, 1),
        (9, "\\", "positional", 0, 2),
        (10, "x", "positional", 0, 1),
    ]


def test_requests_are_delivered_exactly_once_across_failed_and_overlapping_runs(
    spark, tmp_path, catalog
):
    node_sink = FolderSink(f"{tmp_path}/nodes")
    ring = Ring((0, 2**63 - 1), ("low", "high"))

    def fail_on_notes_table(batch: Batch) -> None:
        if batch.label.startswith("test.notes"):
            raise ConnectionError("the table is away")
        node_sink(batch)

    def dispatch(sink, requests: list[tuple]) -> Dispatcher:
        dispatcher = Dispatcher(
            spark, catalog, ring, Sender(sink, attempts=1), f"{tmp_path}/log"
        )
        dispatcher.send(create_requests_df(spark, requests))
        return dispatcher

    with pytest.raises(Exception, match="the table is away"):
        dispatch(fail_on_notes_table, LATE_REQUESTS)
    dispatch(node_sink, EARLY_REQUESTS)
    dispatcher = dispatch(node_sink, EARLY_REQUESTS + LATE_REQUESTS)
    cells_df = dispatcher.received_cells(node_sink)
    assert collect_sorted_rows(cells_df.groupBy("file_id", "line_no").count()) == [
        (1, 1, 4),
        (1, 2, 4),
        (2, 2, 2),
        (3, 1, 3),
    ]
    batch_counts_df = (
        cells_df.select("batch_id", "file_id", "line_no")
        .distinct()
        .groupBy("batch_id")
        .count()
    )
    assert collect_sorted_rows(batch_counts_df) == collect_sorted_rows(
        dispatcher.receipts.read()["batch_id", "n_rows"]
    )
    reasons = collect_sorted_rows(dispatcher.quarantine.read()["file_id", "reason"])
    assert reasons == [(2, "no_partition_key"), (3, "too_few_fields")]
    assert [row[1] for row in collect_sorted_rows(dispatcher.outcomes.read())] == [
        *["ok"] * 3,
        "missing_key",
        "file_not_found",
    ]


def test_send_load_requests_routes_cells_to_owner_nodes(spark, data_dir):
    cells_df = send_load_requests(spark, data_dir)
    assert_same_rows(cells_df.drop("batch_id"), run_sql(data_dir, SENT_CELLS))
    batch_stats_df = cells_df.groupBy("batch_id").agg(
        count_distinct("target_table", "node_name"),
        count_distinct("file_id", "line_no"),
    )
    assert all(
        batch_id and n_destinations == 1 and n_records <= 1024
        for batch_id, n_destinations, n_records in batch_stats_df.collect()
    )
