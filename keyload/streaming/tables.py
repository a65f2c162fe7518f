"""Streaming jobs that keep keyed tables up to date.

Each micro-batch is appended to its table with its records' source positions, at a cost proportional to the batch
size. The table merges records by position, so a late file never overwrites a newer one, deleted rows are not
resurrected, and no watermark is needed to drop late data. These guarantees still hold after compaction, which each
stream runs periodically to limit the number of batches that readers must merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.streaming import StreamingQuery

from keyload.jobs.load import validate_sources, load_validated
from keyload.jobs.requests import OUTCOME_SCHEMA, RequestBatch, open_requests
from keyload.operators.changes import records_to_changes
from keyload.operators.merge import get_latest_records
from keyload.operators.records import POSITION, read_records
from keyload.plans.binding import Binding
from keyload.plans.catalog import Catalog
from keyload.plans.spec import TableSpec
from keyload.sinks.folders import BatchLog
from keyload.sources.requests import deduplicate_requests
from keyload.streaming.run import LARGE_STATE_CONF, MicroBatch, Schedule
from keyload.table import LOG_SCHEMAS, QUARANTINE, Table
from keyload.workspace import run_concurrently

SETTLE_EVERY = 256


def _compact_if_due(table: Table) -> None:
    if table.version.number - table.version.rewritten_in >= SETTLE_EVERY:
        table.compact()


def stream_into(
    table: Table, sources: Sequence[tuple[DataFrame, Binding]], schedule: Schedule
) -> StreamingQuery:
    """Apply streams of inserts, updates and deletes to ``table``, writing invalid lines to its quarantine.

    Each stream either comes from :func:`~keyload.sources.text.stream_text` or contains already numbered lines.
    """
    validated = validate_sources(table, sources)

    def apply_batch(batch: MicroBatch) -> None:
        load_result = load_validated(
            table.latest(),
            replace(validated, lines=batch.rows),
            rewrite=False,
            marks=batch.mark,
        )
        _compact_if_due(load_result.table)

    return schedule.start(
        validated.lines, apply_batch, lambda batch: batch.is_in(table)
    )


def build_latest_record_spec(binding: Binding, name: str) -> TableSpec:
    """Build the table spec for :func:`stream_newest`: the bound columns and ``n_records``, keyed by partition key only."""
    return TableSpec(
        name,
        {**binding.table.types(binding.bound), "n_records": "bigint"},
        binding.table.partition_key,
    )


def stream_newest(
    lines: DataFrame, binding: Binding, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain the record count and the record with the greatest clustering value for each partition key.

    Spark keeps one state row per partition key, and each micro-batch appends only the keys it updated.
    """
    source_spec = binding.table
    records_df = read_records(lines, binding)
    value_columns = [
        name for name in binding.bound if name not in source_spec.partition_key
    ]
    ordering_key = struct(*source_spec.clustering, POSITION)
    latest_df = get_latest_records(
        records_df,
        source_spec.partition_key,
        value_columns,
        {"n_records": count("*")},
        ordering_key,
    )
    return stream_aggregates(latest_df, table, schedule, LARGE_STATE_CONF)


def stream_aggregates(
    aggregated_df: DataFrame,
    table: Table,
    schedule: Schedule,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into ``table``. The aggregation must group by the table's key."""

    def upsert_batch(batch: MicroBatch) -> None:
        current_table = table.latest()
        position = expr(
            f"struct({current_table.version.number}L AS file_id, 0L AS line_no)"
        )
        changes = records_to_changes(
            batch.rows.withColumn(POSITION, position), table.spec
        )
        _compact_if_due(current_table.append(changes, marks=batch.mark))

    return schedule.start(
        aggregated_df,
        upsert_batch,
        lambda batch: batch.is_in(table),
        "update",
        settings,
    )


class RequestService:
    """Processes a stream of load requests, running each exactly once even if it is redelivered.

    Target tables are stored under ``root``, and the ``outcomes`` and ``quarantine`` logs under ``log_folder``.
    """

    def __init__(
        self, spark: SparkSession, catalog: Catalog, root: str, log_folder: str
    ):
        self.spark = spark
        self.catalog = catalog
        self.root = root
        self.outcomes = BatchLog(spark, f"{log_folder}/outcomes", OUTCOME_SCHEMA)
        self.quarantine = BatchLog(
            spark, f"{log_folder}/{QUARANTINE}", LOG_SCHEMAS[QUARANTINE]
        )

    def start(self, requests_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        def is_processed(batch: MicroBatch) -> bool:
            return self.outcomes.has(batch.name)

        return schedule.start(
            deduplicate_requests(requests_df),
            self._serve,
            is_processed,
            settings=LARGE_STATE_CONF,
        )

    def _serve(self, batch: MicroBatch) -> None:
        with open_requests(batch.rows, self.catalog) as request_batch:
            write_tasks = [
                partial(self._append, batch, request_batch, target)
                for target in request_batch.targets()
            ]
            run_concurrently(
                self.spark,
                [
                    *write_tasks,
                    partial(self.quarantine.append, batch.name, request_batch.rejects),
                ],
            )
            # Write outcomes last, so that a logged request is already committed to its target table.
            self.outcomes.append(batch.name, request_batch.outcomes)

    def _append(
        self, batch: MicroBatch, request_batch: RequestBatch, target: str
    ) -> None:
        table = Table.define(
            batch.rows.sparkSession, self.root, self.catalog.spec(target)
        )
        if not batch.is_in(table):
            _compact_if_due(
                table.append(request_batch.changes(target), marks=batch.mark)
            )
