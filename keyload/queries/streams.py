"""Streaming jobs, backfilled from the input tables.

The input arrives out of order in three batches, and the job is stopped and restarted between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from keyload.functions.split import COLLAPSE
from keyload.plans.binding import Binding
from keyload.queries import dataset
from keyload.queries.dataset import (
    CORRECTIONS,
    DUMP_FIELDS,
    ONLINE_DUMP,
    PADDED_DUMP,
    PARTICLE,
)
from keyload.sinks.batches import RECEIPT_DDL, Sender
from keyload.sinks.folders import BatchLog
from keyload.sinks.stores import FolderSink
from keyload.sources.requests import IS_RUNNABLE
from keyload.streaming import feeds, tables
from keyload.streaming.backfill import StreamingJob, backfill, backfill_files
from keyload.streaming.run import Schedule
from keyload.workspace import new_output_folder

LINES_SENT_TOGETHER = 256


def _backfill_lines(job: StreamingJob, *line_dfs: DataFrame) -> None:
    backfill(
        line_dfs, job, expr(f"xxhash64(file_id, line_no div {LINES_SENT_TOGETHER})")
    )


def stream_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert dump files into the stored table as they arrive. A late-arriving file never overwrites newer data."""
    table = dataset.copy_stored_table(spark, sf_dir, "stream_load")
    binding = Binding(table.spec, DUMP_FIELDS, reader=COLLAPSE)

    def start_query(files_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        return tables.stream_into(table, [(files_df, binding)], schedule)

    backfill_files(dataset.dump_lines(spark, sf_dir), start_query)
    return table.latest().read()


def stream_mutations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply streams of inserts, updates and deletes to the stored table, without resurrecting deleted data."""
    table = dataset.copy_stored_table(spark, sf_dir, "stream_mutations")

    def start_query(
        inserts_df: DataFrame,
        updates_df: DataFrame,
        deletes_df: DataFrame,
        schedule: Schedule,
    ) -> StreamingQuery:
        sources = [
            (inserts_df, ONLINE_DUMP),
            (updates_df, CORRECTIONS),
            *dataset.split_deletes_by_scope(deletes_df),
        ]
        return tables.stream_into(table, sources, schedule)

    table_names = "particle_lines", "update_lines", "delete_lines"
    _backfill_lines(
        start_query, *(dataset.read_table(spark, sf_dir, name) for name in table_names)
    )
    return table.latest().read()


def stream_latest_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of each particle's latest record and record count as dump lines arrive."""
    table = dataset.create_table(
        spark,
        tables.build_latest_record_spec(ONLINE_DUMP, "flow.latest_position"),
        "stream_latest_position",
    )
    _backfill_lines(
        partial(tables.stream_newest, binding=ONLINE_DUMP, table=table),
        dataset.dump_lines(spark, sf_dir),
    )
    return table.latest().read()


def stream_load_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish line, valid record, reject and byte counts per arrival hour as the dumps stream in."""
    table = dataset.create_table(
        spark, feeds.build_progress_spec("flow.load_progress"), "stream_load_progress"
    )
    _backfill_lines(
        partial(feeds.stream_progress, binding=ONLINE_DUMP, table=table),
        dataset.dump_lines(spark, sf_dir),
    )
    return table.latest().read()


def stream_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route incoming padded lines to a typed log or to quarantine; return reject counts by file and reason."""
    router = feeds.QuarantineRouter(
        spark, PADDED_DUMP, new_output_folder(spark, "stream_quarantine")
    )
    _backfill_lines(router.start, dataset.read_table(spark, sf_dir, "padded_lines"))
    return router.reject_counts()


def stream_drop_resent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and archive dump records, so that redelivered lines and files are stored only once."""
    archive = BatchLog(
        spark,
        f"{new_output_folder(spark, 'stream_drop_resent')}/archive",
        ONLINE_DUMP.ddl,
    )
    job = partial(feeds.stream_distinct, binding=ONLINE_DUMP, archive=archive)
    _backfill_lines(job, dataset.dump_lines(spark, sf_dir))
    return archive.read()


def stream_route_to_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send incoming records in batches to their owning nodes, simulated as folders; return the received records."""
    output_dir = new_output_folder(spark, "stream_route_to_nodes")
    ring = dataset.read_current_ring(spark, sf_dir)
    sink = FolderSink(f"{output_dir}/nodes")
    receipt_log = BatchLog(spark, f"{output_dir}/receipts", RECEIPT_DDL)
    sender = Sender(
        sink, writers=spark.sparkContext.defaultParallelism, batch_size=1024
    )
    job = partial(
        feeds.stream_to_nodes,
        binding=ONLINE_DUMP,
        ring=ring,
        sender=sender,
        receipts=receipt_log,
    )
    _backfill_lines(job, dataset.dump_lines(spark, sf_dir))
    received_df = sink.received(
        spark, f"{feeds.LINE_POSITION_SCHEMA}, {ONLINE_DUMP.ddl}"
    )
    return received_df.selectExpr(
        "file_id", "line_no", *PARTICLE.key, "destination AS node_name", "batch_id"
    )


def stream_load_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process each incoming load request exactly once, even if it is redelivered; return the outcome log."""
    output_dir = new_output_folder(spark, "stream_load_requests")
    service = tables.RequestService(
        spark, dataset.catalog(spark, sf_dir), output_dir, f"{output_dir}/log"
    )
    backfill(
        [dataset.read_table(spark, sf_dir, "load_requests")],
        service.start,
        monotonically_increasing_id(),
    )
    status_expr = f"if({IS_RUNNABLE}, 'loaded', 'refused') AS status"
    return service.outcomes.read().selectExpr(
        "file_id", status_expr, "n_valid", "n_rejected"
    )
