"""Tests that streaming jobs neither lose nor duplicate records, regardless of where they are interrupted."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery

from keyload import (
    Action,
    Binding,
    FolderSink,
    Ring,
    Schedule,
    Sender,
    Table,
    stream_into,
    stream_text,
)
from keyload.queries import streams, streams_sql
from keyload.sinks.batches import RECEIPT_DDL
from keyload.sinks.folders import BatchLog
from keyload.streaming import feeds, tables
from tests.support import (
    NOTES_SPEC,
    assert_same_rows,
    uncommit_last_batch,
    create_lines_df,
    collect_sorted_rows,
    run_sql,
    write_files,
)

INSERT_BINDING = Binding(NOTES_SPEC, "kta")
# The second micro-batch is a late-arriving file that duplicates one record from the first.
MICRO_BATCHES = [
    {2: ["1,5,new", "2,1,b", "bad"]},
    {1: ["1,5,old", "1,4,older", "+2,1,b"]},
]


@pytest.fixture
def run_with_replays(
    spark, tmp_path
) -> Callable[[Callable[..., StreamingQuery]], None]:
    """Run a job twice per micro-batch, simulating a crash after the write but before the checkpoint commit."""

    def run(start_query: Callable[..., StreamingQuery]) -> None:
        for micro_batch in MICRO_BATCHES:
            lines_df = create_lines_df(spark, micro_batch).withColumn(
                "arrived_at", expr("TIMESTAMP_NTZ '2025-03-30 02:30'")
            )
            lines_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
            stream_df = spark.readStream.schema(lines_df.schema).parquet(
                f"{tmp_path}/inbox"
            )
            start_query(
                stream_df, schedule=Schedule(f"{tmp_path}/progress")
            ).awaitTermination()
            uncommit_last_batch(tmp_path / "progress")
            start_query(
                stream_df, schedule=Schedule(f"{tmp_path}/progress")
            ).awaitTermination()

    return run


def test_replayed_batch_is_not_loaded_twice(spark, tmp_path, run_with_replays):
    table = Table.define(spark, str(tmp_path), NOTES_SPEC)
    run_with_replays(
        lambda lines_df, schedule: stream_into(
            table, [(lines_df, INSERT_BINDING)], schedule
        )
    )
    result_df = table.latest().read_with_history().select("k", "t", "a", "_writes")
    assert collect_sorted_rows(result_df) == [
        (1, 4, "older", 1),
        (1, 5, "new", 2),
        (2, 1, "b", 2),
    ]
    assert table.latest().quarantine().count() == 1


def test_latest_record_stream_is_idempotent_on_replay(
    spark, tmp_path, run_with_replays
):
    table = Table.define(
        spark,
        str(tmp_path),
        tables.build_latest_record_spec(INSERT_BINDING, "test.newest"),
    )
    run_with_replays(partial(tables.stream_newest, binding=INSERT_BINDING, table=table))
    assert collect_sorted_rows(table.latest().read()) == [
        (1, 5, "new", 3),
        (2, 1, "b", 2),
    ]


def test_hourly_totals_are_idempotent_on_replay(spark, tmp_path, run_with_replays):
    table = Table.define(
        spark, str(tmp_path), feeds.build_progress_spec("test.progress")
    )
    run_with_replays(
        partial(feeds.stream_progress, binding=INSERT_BINDING, table=table)
    )
    assert collect_sorted_rows(table.latest().read()) == [
        (datetime.datetime(2025, 3, 30, 2), 6, 5, 1, 43)
    ]


def test_deduplicated_archive_is_idempotent_on_replay(
    spark, tmp_path, run_with_replays
):
    archive = BatchLog(spark, f"{tmp_path}/archive", INSERT_BINDING.ddl)
    run_with_replays(
        partial(feeds.stream_distinct, binding=INSERT_BINDING, archive=archive)
    )
    assert collect_sorted_rows(archive.read()) == [
        (1, 4, "older"),
        (1, 5, "new"),
        (1, 5, "old"),
        (2, 1, "b"),
    ]


def test_quarantine_router_is_idempotent_on_replay(spark, tmp_path, run_with_replays):
    router = feeds.QuarantineRouter(spark, INSERT_BINDING, f"{tmp_path}/triage")
    run_with_replays(router.start)
    assert collect_sorted_rows(router.records.read().select("file_id", "line_no")) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(router.reject_counts()) == [
        (2, "too_few_fields", 1, 3, "bad")
    ]


def test_node_outage_fails_stream_and_restart_adds_only_missing_rows(spark, tmp_path):
    node_sink = FolderSink(f"{tmp_path}/nodes")
    receipt_log = BatchLog(spark, f"{tmp_path}/receipts", RECEIPT_DDL)
    lines_df = create_lines_df(spark, {1: [f"{k},1,a" for k in range(20)]})
    lines_df.write.parquet(f"{tmp_path}/inbox")

    def fail_on_second_node(batch):
        if batch.destination == "second":
            raise ConnectionError("the node is down")
        node_sink(batch)

    def run_stream(sink) -> None:
        stream_df = spark.readStream.schema(lines_df.schema).parquet(
            f"{tmp_path}/inbox"
        )
        ring = Ring((0, 2**63 - 1), ("first", "second"))
        sender = Sender(sink, writers=1, batch_size=3, attempts=1)
        schedule = Schedule(f"{tmp_path}/progress")
        feeds.stream_to_nodes(
            stream_df, INSERT_BINDING, ring, sender, receipt_log, schedule
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_stream(fail_on_second_node)
    assert 0 < node_sink.received(spark, "k int").count() < 20
    run_stream(node_sink)
    assert collect_sorted_rows(node_sink.received(spark, "k int").select("k")) == [
        (k,) for k in range(20)
    ]
    assert sum(receipt.n_rows for receipt in receipt_log.read().collect()) == 20


@pytest.mark.parametrize("settle_every", [1, 100])
def test_late_write_does_not_resurrect_deleted_partition(
    spark, tmp_path, monkeypatch, settle_every
):
    monkeypatch.setattr(tables, "SETTLE_EVERY", settle_every)
    table = Table.define(spark, str(tmp_path), NOTES_SPEC)

    def ingest_files(inserts: dict[str, str], deletes: dict[str, str]) -> DataFrame:
        sources = [
            (
                stream_text(spark, write_files(tmp_path / "inserts", inserts)),
                INSERT_BINDING,
            ),
            (
                stream_text(spark, write_files(tmp_path / "deletes", deletes)),
                Binding(NOTES_SPEC, "k", action=Action.DELETE),
            ),
        ]
        stream_into(table, sources, Schedule(f"{tmp_path}/progress")).awaitTermination()
        assert table.latest().version.has_pending == (settle_every > 1)
        return table.latest().read()

    assert collect_sorted_rows(
        ingest_files({"file_id=3.csv": "1,2,after"}, {"file_id=2.csv": "1"})
    ) == [(1, 2, "after", None)]
    assert collect_sorted_rows(
        ingest_files({"file_id=1.csv": "1,1,before\n1,2,before"}, {})
    ) == [(1, 2, "after", None)]


def test_running_stream_applies_plain_files_in_arrival_order(spark, tmp_path):
    input_dir = Path(write_files(tmp_path / "inbox", {"z": "1,1,first"}))
    table = Table.define(spark, str(tmp_path), NOTES_SPEC)
    schedule = Schedule(f"{tmp_path}/progress", interval="1 second")
    query = stream_into(
        table, [(stream_text(spark, str(input_dir)), INSERT_BINDING)], schedule
    )
    try:
        query.processAllAvailable()
        table.latest().compact()
        Path(write_files(tmp_path, {"a": "1,1,second"}), "a").rename(input_dir / "a")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.latest().read()) == [(1, 1, "second", None)]


def test_routing_job_sends_each_record_to_owning_node_exactly_once(spark, data_dir):
    received_df = streams.stream_route_to_nodes(spark, data_dir)
    assert_same_rows(
        received_df.drop("batch_id"), run_sql(data_dir, streams_sql.FORWARDED_RECORDS)
    )
    batch_stats = (
        received_df.groupBy("batch_id")
        .agg(count_distinct("node_name"), count("*"))
        .collect()
    )
    assert all(
        batch_id and n_nodes == 1 and n_rows <= 1024
        for batch_id, n_nodes, n_rows in batch_stats
    )
