"""Tests for delivering rows to external sinks."""

from __future__ import annotations

import sqlite3
import sys
from collections import Counter
from contextlib import closing
from unittest.mock import MagicMock, call

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from keyload import (
    Action,
    Batch,
    Binding,
    CassandraSink,
    FolderSink,
    LoadRefused,
    RejectedLine,
    Ring,
    Sender,
    StatementSink,
    deliver,
)
from keyload.queries import loads, loads_sql
from tests.support import (
    NOTES_SPEC,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    session_settings,
    write_files,
)


def make_batch(**columns: list) -> Batch:
    return Batch("test", "node", 0, 1, pa.table(columns))


@pytest.mark.parametrize("arrow_rows", [1, 3, 4, 100])
def test_flushes_final_partial_batch(spark, tmp_path, arrow_rows):
    sink = FolderSink(str(tmp_path))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_rows}
    ):
        receipts = (
            Sender(sink, writers=1, batch_size=4)
            .receipts(spark.range(10), ["id"])
            .collect()
        )
    assert [(receipt.batch_no, receipt.n_rows) for receipt in receipts] == [
        (1, 4),
        (2, 4),
        (3, 2),
    ]
    assert collect_sorted_rows(
        sink.received(spark, "id bigint").select("id", "batch_no")
    ) == [(i, i // 4 + 1) for i in range(10)]


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_resend_is_deterministic_and_idempotent(spark, tmp_path, scheme):
    sink = FolderSink(f"{scheme}{tmp_path}/the store é")
    received = []
    for n_partitions in (2, 5):
        Sender(sink, writers=3, batch_size=7).receipts(
            spark.range(99).repartition(n_partitions), ["id"]
        ).collect()
        received.append(collect_sorted_rows(sink.received(spark, "id bigint")))
    assert received[0] == received[1] and len(received[0]) == 99


def test_retries_transient_errors_and_fails_when_attempts_are_exhausted(spark):
    attempt_counts = Counter()

    def flaky_sink(batch: Batch) -> None:
        attempt_counts[batch.batch_id] += 1
        if attempt_counts[batch.batch_id] <= 2:
            raise ConnectionError("the store is away")

    succeeding_sender, failing_sender = (
        Sender(flaky_sink, writers=1, attempts=attempts, pause=0) for attempts in (3, 2)
    )
    assert succeeding_sender.receipts(spark.range(5), ["id"]).first().n_attempts == 3
    with pytest.raises(PythonException, match="the store is away"):
        failing_sender.receipts(spark.range(5), ["id"]).collect()


def test_strict_delivery_sends_nothing_on_malformed_line(spark, tmp_path):
    input_dir = write_files(tmp_path / "input", {"a": "1,1\nbad"})
    sender = Sender(FolderSink(f"{tmp_path}/store"))
    with pytest.raises(RejectedLine):
        deliver(
            spark,
            input_dir,
            Binding(NOTES_SPEC, "kt"),
            sender,
            f"{tmp_path}/report",
            strict=True,
        )
    assert not (tmp_path / "store").exists()


def test_statements_are_routed_to_owning_node(spark, tmp_path):
    def connect(node: str) -> sqlite3.Connection:
        connection = sqlite3.connect(tmp_path / f"{node}.db", timeout=60)
        connection.execute(
            "CREATE TABLE IF NOT EXISTS notes (k, t, a, PRIMARY KEY (k, t))"
        )
        return connection

    def run_delivery(
        name: str, text: str, binding: Binding, statement: str
    ) -> dict[str, list[tuple]]:
        sender = Sender(
            StatementSink(connect, statement, binding.columns), writers=2, batch_size=2
        )
        input_dir = write_files(tmp_path / name, {"a": text})
        deliver(
            spark, input_dir, binding, sender, f"{tmp_path}/{name} report", ring=ring
        )
        with closing(connect("low")) as low, closing(connect("high")) as high:
            return {
                node: sorted(conn.execute("SELECT * FROM notes"))
                for node, conn in zip(ring.nodes, (low, high))
            }

    # Keys 1 and 2 hash to negative tokens, and key 3 to a positive one.
    ring = Ring((0, 2**63 - 1), ("low", "high"))
    rows_by_node = run_delivery(
        "inserts",
        "1,1,old\n2,1,b\n3,1,c\n1,1,a",
        Binding(NOTES_SPEC, "kta"),
        "REPLACE INTO notes VALUES (?, ?, ?)",
    )
    assert rows_by_node == {"low": [(1, 1, "a"), (2, 1, "b")], "high": [(3, 1, "c")]}
    rows_by_node = run_delivery(
        "deletes",
        "3\n1",
        Binding(NOTES_SPEC, "k", action=Action.DELETE),
        "DELETE FROM notes WHERE k = ?",
    )
    assert rows_by_node == {"low": [(2, 1, "b")], "high": []}


def test_partially_failed_batch_is_rolled_back(tmp_path):
    with closing(sqlite3.connect(tmp_path / "store.db")) as connection:
        connection.execute("CREATE TABLE levels (level CHECK (level > 0))")
        sink = StatementSink(
            lambda _: sqlite3.connect(tmp_path / "store.db"),
            "INSERT INTO levels VALUES (?)",
            ["n"],
        )
        with pytest.raises(sqlite3.IntegrityError):
            sink(make_batch(n=[1, -1]))
        sink(make_batch(n=[2]))
        sink.close()
        assert connection.execute("SELECT * FROM levels").fetchall() == [(2,)]


@pytest.fixture
def client(monkeypatch) -> MagicMock:
    """Mock the Cassandra driver package, so tests verify only the calls made to it."""
    mock_driver = MagicMock()
    for module in ("cassandra.cluster", "cassandra.query"):
        monkeypatch.setitem(sys.modules, module, mock_driver)
    return mock_driver


def test_cassandra_sink_prepares_once_and_binds_in_marker_order(client):
    sink = CassandraSink(
        "UPDATE test.notes SET a = ? WHERE k = ?",
        ["a", "k"],
        servers=("one", "two"),
        port=1234,
    )
    sink(make_batch(k=[1, 2], a=["x", "y"]))
    sink(make_batch(k=[3], a=[None]))
    sink.close()

    session = client.Cluster.return_value.connect.return_value
    client.Cluster.assert_called_once_with(["one", "two"], port=1234)
    session.prepare.assert_called_once_with(sink.statement)
    expected_calls = [
        call(session.prepare.return_value, values)
        for values in [("x", 1), ("y", 2), (None, 3)]
    ]
    assert client.BatchStatement.return_value.add.call_args_list == expected_calls
    assert (session.execute.call_count, session.cluster.shutdown.call_count) == (2, 1)


def test_cassandra_sink_sends_nothing_on_cluster_name_mismatch(client):
    cluster = client.Cluster.return_value
    cluster.metadata.cluster_name = "production"
    with pytest.raises(LoadRefused, match="production"):
        CassandraSink(
            "DELETE FROM test.notes WHERE k = ?", ["k"], cluster_name="trial"
        )(make_batch(k=[1]))
    assert (
        cluster.connect.return_value.execute.call_count,
        cluster.shutdown.call_count,
    ) == (0, 1)


def test_write_batched_delivers_each_row_once_in_full_batches(spark, data_dir):
    received_df = loads.write_batched(spark, data_dir, writers=3, batch_size=50)
    assert_same_rows(
        received_df.drop("writer_no", "batch_no"),
        run_sql(data_dir, loads_sql.DELIVERED_ROWS),
    )
    batches = collect_sorted_rows(received_df.groupBy("writer_no", "batch_no").count())
    for writer in range(3):
        batch_nos, sizes = zip(
            *(
                (batch_no, size)
                for writer_no, batch_no, size in batches
                if writer_no == writer
            )
        )
        assert batch_nos == tuple(range(1, len(batch_nos) + 1))
        assert set(sizes[:-1]) <= {50} and sizes[-1] <= 50


def test_later_deliveries_append_and_conflicting_batch_ids_are_rejected(
    spark, tmp_path
):
    sink = FolderSink(f"{tmp_path}/store")

    def send(name: str, text: str, **options) -> None:
        input_dir = write_files(tmp_path / name, {"a": text})
        sender = Sender(sink, writers=1, attempts=1)
        deliver(
            spark,
            input_dir,
            Binding(NOTES_SPEC, "kt"),
            sender,
            f"{tmp_path}/{name} report",
            **options,
        )

    send("monday", "1,1")
    send("tuesday", "2,1")
    send("wednesday", "3,1", label="fixed")
    with pytest.raises(Exception, match="other rows under the same batch ids"):
        send("thursday", "4,1", label="fixed")
    assert collect_sorted_rows(sink.received(spark, "k int").select("k")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert FolderSink("/data/store").folder == "viewfs://cluster/data/store"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_skewed_destinations_are_balanced_across_writers_with_few_partial_batches_and_files(
    spark, tmp_path
):
    sink = FolderSink(str(tmp_path))
    skewed_df = spark.range(6000).selectExpr(
        "id", "string(if(id < 2000, 0, id % 12)) AS to"
    )
    receipts = (
        Sender(sink, writers=8, batch_size=100)
        .receipts(skewed_df, ["id"], destination="to")
        .collect()
    )
    received_df = sink.received(spark, "id bigint")
    assert collect_sorted_rows(received_df["id", "destination"]) == collect_sorted_rows(
        skewed_df
    )
    assert (
        sum(receipt.n_rows < 100 for receipt in receipts)
        <= len(received_df.inputFiles())
        < 12 + 8
    )
    assert all(
        650 < size < 850
        for _, size in received_df.groupBy("writer_no").count().collect()
    )
