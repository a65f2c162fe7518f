"""Load files into an external data store."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keyload.filesystem import FileSystem
from keyload.functions.token import TOKEN_COLUMN
from keyload.operators.merge import get_latest_records
from keyload.operators.records import validate_lines, raise_on_first_reject
from keyload.operators.routing import route_rows
from keyload.plans.binding import Binding
from keyload.plans.ring import Ring
from keyload.sinks.batches import Sender
from keyload.sources.intake import LineCounts, take_in
from keyload.sources.text import Source, read_source_lines
from keyload.table import QUARANTINE
from keyload.workspace import run_concurrently, save


@dataclass(frozen=True)
class DeliveryResult:
    """Result of a delivery: one receipt per acknowledged batch, the rejected lines, and the input line counts."""

    receipts: DataFrame
    rejects: DataFrame
    counts: LineCounts


def deliver(
    spark: SparkSession,
    files: Source,
    binding: Binding,
    sender: Sender,
    report_dir: str,
    *,
    ring: Ring | None = None,
    label: str | None = None,
    strict: bool = False,
) -> DeliveryResult:
    """Send the latest record for each key through ``sender``, blocking until every batch is acknowledged.

    Records are deduplicated by key first, so parallel writers never race on the same row.

    Args:
        report_dir: New output directory for the ``receipts`` and the ``quarantine``.
        ring: Token ring. If provided, each batch contains the rows of a single node and is routed to that node.
        label: Batch id prefix. Defaults to a hash of the report directory, so it is unique
            per delivery. Reuse the same label to resume an interrupted run.
        strict: Fail without sending anything if any line is invalid.
    """
    spec, key_columns = binding.table, binding.key
    value_columns = [name for name in binding.bound if name not in key_columns]
    label = (
        label
        or hashlib.sha256(
            FileSystem(spark, report_dir).qualified(report_dir).encode()
        ).hexdigest()[:16]
    )
    with take_in(validate_lines(read_source_lines(spark, files), binding)) as ingested:
        if strict:
            raise_on_first_reject(ingested.rejects)
        latest_df = get_latest_records(
            ingested.records, key_columns, value_columns
        ).select(*binding.bound)
        if ring is None:
            sent_batches_df = sender.receipts(latest_df, key_columns, label)
        else:
            latest_df, records_df = (
                route_rows(df, spec.partition_key, ring)
                for df in (latest_df, ingested.records)
            )
            sent_batches_df = sender.receipts(
                latest_df.drop(TOKEN_COLUMN, "ring_token"),
                key_columns,
                label,
                "node_name",
                sized_by=records_df,
            )
        write_tasks = [
            partial(save, sent_batches_df, f"{report_dir}/receipts"),
            partial(save, ingested.rejects, f"{report_dir}/{QUARANTINE}"),
        ]
        receipts_df, rejects_df = run_concurrently(spark, write_tasks)
    return DeliveryResult(receipts_df, rejects_df, ingested.counts)
