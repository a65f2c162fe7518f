"""Batched, parallel writes to an external store."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from keyload.errors import LoadRefused
from keyload.workspace import create_small_df

RECEIPT_SCHEMA = pa.schema(
    [
        ("batch_id", pa.string()),
        ("destination", pa.string()),
        ("writer_no", pa.int32()),
        ("batch_no", pa.int64()),
        ("n_rows", pa.int64()),
        ("n_attempts", pa.int32()),
    ]
)
RECEIPT_DDL = "batch_id string, destination string, writer_no int, batch_no bigint, n_rows bigint, n_attempts int"


@dataclass(frozen=True)
class Batch:
    """The rows passed to a sink in a single call.

    Each writer numbers its batches from 1 and sets ``is_last`` on its final batch for each destination.
    """

    label: str
    destination: str | None
    writer_no: int
    batch_no: int
    rows: pa.Table
    is_last: bool = True

    @property
    def batch_id(self) -> str:
        return f"{self.label}-{self.writer_no}-{self.batch_no}"

    def values(self, columns: Sequence[str]) -> list[tuple]:
        """Return the given columns as one tuple of Python values per row."""
        return list(zip(*(self.rows.column(name).to_pylist() for name in columns)))


Sink = Callable[[Batch], None]


@dataclass(frozen=True)
class Sender:
    """Sends rows to ``sink`` in fixed-size batches. A writer's last batch for a destination may be smaller.

    Spark retries a task when an executor is lost. Batching is deterministic, so a retried task sends the same
    batches with the same IDs, and the sink must be idempotent. If the sink has a ``close`` method, each writer
    calls it when it finishes.

    Attributes:
        writers: the number of writer tasks, which also caps the concurrent connections per store node.
        attempts: the maximum number of attempts per batch, with exponential backoff starting at ``pause``
            seconds. The job fails if all attempts fail.
    """

    sink: Sink
    writers: int = 16
    batch_size: int = 1024
    attempts: int = 3
    pause: float = 0.5

    def __post_init__(self):
        if min(self.writers, self.batch_size, self.attempts) < 1:
            raise LoadRefused(
                "writers, batch size and attempts must each be at least 1"
            )

    def receipts(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        label: str = "load",
        destination: str | None = None,
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        """Return a lazy DataFrame with one receipt per batch.

        Batches are sent as a side effect of evaluating the result, so materialize it exactly once.

        Args:
            key_columns: columns that uniquely identify a row. Hashing them avoids skew, even for wide partitions.
            label: a batch ID prefix that distinguishes this run from other runs.
            destination: a string column holding the node name. If set, each batch contains rows for one node only.
            sized_by: a DataFrame with the same distribution of destinations as ``df`` that is cheaper to count.
        """
        if destination is None:
            partitioned_df = df.repartition(
                self.writers, *key_columns
            ).sortWithinPartitions(*key_columns)
        else:
            row_counts = dict(
                (df if sized_by is None else sized_by)
                .groupBy(destination)
                .count()
                .collect()
            )
            partitioned_df = self._deal_by_destination(
                df, key_columns, destination, row_counts
            ).sortWithinPartitions(destination, *key_columns)
        return partitioned_df.mapInArrow(
            lambda chunks: self._write(chunks, label, destination), RECEIPT_DDL
        )

    def _deal_by_destination(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        destination: str,
        row_counts: dict[str, int],
    ) -> DataFrame:
        """Range-partition rows by destination so that each writer gets a roughly equal, contiguous range.

        A hot node is split across several writers, while the number of partial batches stays below nodes + writers.
        """
        node_names = sorted(row_counts, key=str)
        n_rows = max(sum(row_counts.values()), 1)
        n_writers = max(min(self.writers, n_rows // self.batch_size), 1)
        offset_ranges = zip(
            node_names,
            accumulate(map(row_counts.get, node_names), initial=0),
            map(row_counts.get, node_names),
        )
        offsets_df = create_small_df(
            df.sparkSession,
            offset_ranges,
            f"`{destination}` string, _start bigint, _size bigint",
        )
        row_offset = coalesce(
            col("_start") + pmod(xxhash64(*key_columns), "_size"), lit(0)
        )
        joined_df = df.join(broadcast(offsets_df), destination, "left")
        return joined_df.repartitionById(
            n_writers, (row_offset * n_writers / n_rows).cast("int")
        ).select(*df.columns)

    def _write(
        self, chunks: Iterable[pa.RecordBatch], label: str, destination: str | None
    ) -> Iterator[pa.RecordBatch]:
        writer_no = TaskContext.get().partitionId()
        batch_no = 0
        try:
            for node_name, runs in groupby(
                _runs(chunks, destination), key=lambda run: run[0]
            ):
                for rows, next_rows in pairwise(
                    chain(_rebatch((rows for _, rows in runs), self.batch_size), [None])
                ):
                    batch_no += 1
                    batch = Batch(
                        label,
                        node_name,
                        writer_no,
                        batch_no,
                        rows,
                        is_last=next_rows is None,
                    )
                    receipt = (
                        batch.batch_id,
                        node_name,
                        writer_no,
                        batch_no,
                        len(rows),
                        self._deliver(batch),
                    )
                    yield pa.record_batch(
                        [[value] for value in receipt], schema=RECEIPT_SCHEMA
                    )
        finally:
            if hasattr(self.sink, "close"):
                self.sink.close()

    def _deliver(self, batch: Batch) -> int:
        """Send one batch, retrying with exponential backoff, and return the number of attempts made."""
        for attempt in range(1, self.attempts):
            try:
                self.sink(batch)
                return attempt
            except Exception:
                time.sleep(self.pause * 2 ** (attempt - 1))
        self.sink(batch)
        return self.attempts


def _runs(
    chunks: Iterable[pa.RecordBatch], destination: str | None
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Yield ``(node_name, rows)`` for each run of rows with the same destination, dropping the destination column."""
    for chunk in chunks:
        if destination is None:
            yield None, chunk
            continue
        runs = pc.run_end_encode(chunk.column(destination))
        rows = chunk.drop_columns([destination])
        run_ends = runs.run_ends.to_pylist()
        for node_name, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield node_name, rows[start:end]


def _rebatch(chunks: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        while n_buffered + len(chunk) >= batch_size:
            yield pa.Table.from_batches([*buffer, chunk[: batch_size - n_buffered]])
            chunk = chunk[batch_size - n_buffered :]
            buffer = []
            n_buffered = 0
        buffer.append(chunk)
        n_buffered += len(chunk)
    if n_buffered:
        yield pa.Table.from_batches(buffer)
