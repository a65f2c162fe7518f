"""Built-in sinks for a :class:`~keyload.sinks.batches.Sender`."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from importlib import import_module
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keyload.errors import LoadRefused
from keyload.filesystem import FileSystem
from keyload.sinks.batches import Batch
from keyload.workspace import create_small_df

BATCH_METADATA_FIELDS = {
    "destination": pa.string(),
    "batch_id": pa.string(),
    "writer_no": pa.int32(),
    "batch_no": pa.int64(),
}
BATCH_METADATA_DDL = (
    "destination string, batch_id string, writer_no int, batch_no bigint"
)


@dataclass
class FolderSink:
    """Buffers a writer's batches into Parquet files of about ``file_rows`` rows, with one directory per destination.

    Each file is named after its first batch and written atomically. Resending a batch is idempotent, and reusing
    a batch ID with different rows raises an error. A ``folder`` without a URI scheme is resolved against the
    active session's default file system.
    """

    folder: str
    file_rows: int = 500_000
    _held: list[pa.Table] = field(default_factory=list, init=False, repr=False)
    _n_held: int = field(default=0, init=False, repr=False)

    def __post_init__(self):
        self.folder = FileSystem(SparkSession.active(), self.folder).qualified(
            self.folder
        )

    def __call__(self, batch: Batch) -> None:
        arrow_table = batch.rows
        for name, data_type in BATCH_METADATA_FIELDS.items():
            arrow_table = arrow_table.append_column(
                name,
                pa.repeat(pa.scalar(getattr(batch, name), data_type), len(arrow_table)),
            )
        if batch.is_last or self._n_held + len(arrow_table) >= self.file_rows:
            self._store(pa.concat_tables([*self._held, arrow_table]), batch.destination)
            self._held, self._n_held = [], 0
        else:
            self._held.append(arrow_table)
            self._n_held += len(arrow_table)

    def _store(self, arrow_table: pa.Table, destination: str | None) -> None:
        fs, output_dir = pyarrow.fs.FileSystem.from_uri(
            quote(re.sub(r"^s3a:", "s3:", self.folder), safe="/:@")
        )
        if destination is not None:
            output_dir += f"/node={quote(destination, safe='')}"
        path = f"{output_dir}/batch-{arrow_table['batch_id'][0]}.parquet"
        if fs.get_file_info(path).is_file:
            with pq.ParquetFile(path, filesystem=fs) as existing_file:
                # Compare by repr so that NaN equals NaN.
                column_pairs = zip(
                    existing_file.read().columns, arrow_table.columns, strict=True
                )
                if any(
                    repr(old.to_pylist()) != repr(new.to_pylist())
                    for old, new in column_pairs
                ):
                    raise LoadRefused(
                        f"{path} holds other rows under the same batch ids; use another label"
                    )
            return
        temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
        fs.create_dir(output_dir)
        pq.write_table(arrow_table, temp_path, filesystem=fs)
        fs.move(temp_path, path)

    def received(self, spark: SparkSession, ddl: str, label: str = "*") -> DataFrame:
        """Read the rows written under labels matching the glob ``label``, with schema ``ddl`` plus batch metadata."""
        schema = f"{ddl}, {BATCH_METADATA_DDL}"
        if not FileSystem(spark, self.folder).exists(self.folder):
            return create_small_df(spark, [], schema)
        reader = spark.read.schema(schema)
        return reader.parquet(
            self.folder, recursiveFileLookup=True, pathGlobFilter=f"batch-{label}-*"
        )


@dataclass
class StatementSink:
    """Executes a prepared database statement once per row, in one transaction per batch.

    The statement is passed to the database as is. It can be any insert, update or delete, as long as it is
    idempotent.

    Attributes:
        connect: opens a DB-API 2.0 connection to the given node. Called on the executors.
        markers: the columns bound to the statement's parameter markers, in order.
    """

    connect: Callable[[str | None], Any]
    statement: str
    markers: Sequence[str]
    _connections: dict[str | None, Any] = field(
        default_factory=dict, init=False, repr=False
    )

    def __call__(self, batch: Batch) -> None:
        node = batch.destination
        if node not in self._connections:
            self._connections[node] = self.connect(node)
        try:
            self._connections[node].cursor().executemany(
                self.statement, batch.values(self.markers)
            )
            self._connections[node].commit()
        except Exception:
            # Closing the connection rolls back the batch and makes the next attempt reconnect.
            with suppress(Exception):
                self._connections.pop(node).close()
            raise

    def close(self) -> None:
        while self._connections:
            self._connections.popitem()[1].close()


@dataclass
class CassandraSink:
    """Executes a prepared CQL statement once per row, in one unlogged batch per :class:`Batch`.

    Requires the ``cassandra-driver`` package on the executors. The server rejects batches larger than a few
    dozen kilobytes, so set the sender's batch size to about a hundred rows.

    Attributes:
        markers: the columns bound to the statement's bind markers, in order.
        servers: the initial contact points. Each batch is then routed to a replica of its first row.
        cluster_name: the expected cluster name. If set, nothing is sent to a cluster with a different name.
        options: extra keyword arguments for the driver's ``Cluster``, such as ``auth_provider``.
    """

    statement: str
    markers: Sequence[str]
    servers: Sequence[str] = ("localhost",)
    port: int = 9042
    cluster_name: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict)
    _session: Any = field(default=None, init=False, repr=False)
    _prepared: Any = field(default=None, init=False, repr=False)

    def __call__(self, batch: Batch) -> None:
        cassandra_query = import_module("cassandra.query")
        if self._session is None:
            self._connect()
        batch_statement = cassandra_query.BatchStatement(
            batch_type=cassandra_query.BatchType.UNLOGGED
        )
        for values in batch.values(self.markers):
            batch_statement.add(self._prepared, values)
        self._session.execute(batch_statement)

    def _connect(self) -> None:
        cluster = import_module("cassandra.cluster").Cluster(
            list(self.servers), port=self.port, **self.options
        )
        try:
            session = cluster.connect()
            if self.cluster_name not in (None, cluster.metadata.cluster_name):
                raise LoadRefused(
                    f"{self.servers} belong to {cluster.metadata.cluster_name}, not {self.cluster_name}"
                )
            self._session, self._prepared = session, session.prepare(self.statement)
        except Exception:
            cluster.shutdown()
            raise

    def close(self) -> None:
        if self._session is not None:
            self._session.cluster.shutdown()
            self._session = None
