"""Streaming jobs that count, route or forward incoming lines, read from a stream of bundles or numbered lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by
from pyspark.sql.streaming import StreamingQuery

from keyload.functions.convert import FLOATING_TYPES, normalize_negative_zero
from keyload.functions.token import TOKEN_COLUMN
from keyload.operators.records import (
    validate_lines,
    line_count_aggregates,
    read_records,
    get_rejected_lines,
    get_valid_records,
    with_line_numbers,
)
from keyload.operators.routing import route_rows
from keyload.plans.binding import Binding
from keyload.plans.ring import Ring
from keyload.plans.spec import TableSpec
from keyload.sinks.batches import Sender
from keyload.sinks.folders import BatchLog
from keyload.streaming.run import LARGE_STATE_CONF, MicroBatch, Schedule
from keyload.streaming.tables import stream_aggregates
from keyload.table import Table
from keyload.workspace import cached, run_concurrently

LINE_POSITION_SCHEMA = "file_id bigint, line_no bigint"
REJECT_SCHEMA = (
    f"{LINE_POSITION_SCHEMA}, reason string, column_name string, line string"
)
HOURLY_COUNT_COLUMNS = ("n_lines", "n_valid", "n_rejected")


def build_progress_spec(name: str) -> TableSpec:
    """Build the spec of the table maintained by :func:`stream_progress`."""
    metric_types = dict.fromkeys([*HOURLY_COUNT_COLUMNS, "n_bytes"], "bigint")
    return TableSpec(
        name, {"hour_start": "timestamp_ntz", **metric_types}, ["hour_start"]
    )


def stream_progress(
    lines: DataFrame, binding: Binding, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain line and byte counts per clock hour of ``arrived_at``.

    The state is one small row per hour, so no watermark is needed and late lines are always counted.
    """
    # Build the hour from date parts, since truncation would depend on the session time zone and its DST transitions.
    hour_start = expr(
        "timestampadd(HOUR, hour(arrived_at), CAST(to_date(arrived_at) AS timestamp_ntz))"
    )
    count_aggregates = line_count_aggregates()
    validated_df = validate_lines(lines.filter("arrived_at IS NOT NULL"), binding)
    hourly_totals_df = validated_df.groupBy(hour_start.alias("hour_start")).agg(
        *(count_aggregates[name] for name in HOURLY_COUNT_COLUMNS),
        expr("sum(octet_length(line) + 1) AS n_bytes"),
    )
    return stream_aggregates(hourly_totals_df, table, schedule)


class QuarantineRouter:
    """Routes valid lines to a typed ``records`` log and rejected lines to a ``quarantine``, both under ``folder``."""

    def __init__(self, spark: SparkSession, binding: Binding, folder: str):
        self.spark, self.binding = spark, binding
        self.records = BatchLog(
            spark, f"{folder}/records", f"{LINE_POSITION_SCHEMA}, {binding.ddl}"
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", REJECT_SCHEMA)

    def start(self, lines: DataFrame, schedule: Schedule) -> StreamingQuery:
        return schedule.start(
            validate_lines(lines, self.binding), self._sort, self._is_sorted
        )

    def _is_sorted(self, batch: MicroBatch) -> bool:
        return self.records.has(batch.name) and self.quarantine.has(batch.name)

    def _sort(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as validated_df:
            dfs_by_log = {
                self.records: with_line_numbers(get_valid_records(validated_df)),
                self.quarantine: get_rejected_lines(validated_df),
            }
            run_concurrently(
                self.spark,
                [partial(log.append, batch.name, df) for log, df in dfs_by_log.items()],
            )

    def reject_counts(self) -> DataFrame:
        """Count the lines rejected so far by file and reason, and include the first line of each group."""
        return (
            self.quarantine.read()
            .groupBy("file_id", "reason")
            .agg(
                count("*").alias("n_rejected"),
                F.min("line_no").alias("first_line_no"),
                min_by("line", "line_no").alias("first_line"),
            )
        )


def stream_distinct(
    lines: DataFrame, binding: Binding, archive: BatchLog, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate records by parsed value across the stream's entire history and append new ones to ``archive``."""
    # State store keys are compared as bytes, so 0.0 and -0.0 would otherwise be distinct.
    normalized_cols = [
        (
            normalize_negative_zero(col(name)).alias(name)
            if data_type in FLOATING_TYPES
            else name
        )
        for name, data_type in binding.table.types(binding.bound).items()
    ]
    distinct_df = read_records(lines, binding).select(*normalized_cols).dropDuplicates()

    def append_batch(batch: MicroBatch) -> None:
        archive.append(batch.name, batch.rows)

    return schedule.start(
        distinct_df,
        append_batch,
        lambda batch: archive.has(batch.name),
        settings=LARGE_STATE_CONF,
    )


def stream_to_nodes(
    lines: DataFrame,
    binding: Binding,
    ring: Ring,
    sender: Sender,
    receipts: BatchLog,
    schedule: Schedule,
) -> StreamingQuery:
    """Send every record, with its ``file_id`` and ``line_no``, to the node that owns it.

    Progress is checkpointed only after the final partial batches are flushed. A replay resends identical batches,
    provided the ring and the sender's writer count and batch size are changed only after a clean shutdown.
    """
    records_df = with_line_numbers(read_records(lines, binding))
    routed_df = route_rows(records_df, binding.table.partition_key, ring).drop(
        TOKEN_COLUMN, "ring_token"
    )

    def send_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            receipts.append(
                batch.name,
                sender.receipts(
                    batch_df, ["file_id", "line_no"], batch.name, "node_name"
                ),
            )

    return schedule.start(routed_df, send_batch, lambda batch: receipts.has(batch.name))
