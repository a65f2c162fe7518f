"""Dispatch load requests to the nodes that own their keys, using the column types and keys in the catalog."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from keyload.functions.convert import FLOATING_TYPES, INTEGER_TYPES
from keyload.functions.token import TOKEN_COLUMN
from keyload.jobs.requests import OUTCOME_SCHEMA, RequestBatch, open_requests
from keyload.operators.changes import SETS_COLUMN
from keyload.operators.records import IS_VALID, POSITION, get_rejected_lines
from keyload.operators.routing import route_rows
from keyload.plans.catalog import Catalog
from keyload.plans.ring import Ring
from keyload.sinks.batches import RECEIPT_DDL, Sender
from keyload.sinks.folders import BatchLog
from keyload.sinks.stores import FolderSink
from keyload.sources.requests import REQUEST_SCHEMA, deduplicate_requests
from keyload.table import LOG_SCHEMAS, QUARANTINE
from keyload.workspace import cached, run_concurrently, create_small_df

NO_PARTITION_KEY = "no_partition_key"
# Maps each value column in CELL_SCHEMA to the data types it stores, with the widest type last.
VALUE_COLUMN_TYPES = {
    "int_value": INTEGER_TYPES,
    "real_value": FLOATING_TYPES,
    "text_value": ("string",),
}
CELL_SCHEMA = """
    file_id bigint, line_no bigint, column_name string, target_table string, int_value bigint, real_value double,
    text_value string, token bigint, node_name string, batch_id string
"""


class Dispatcher:
    """Sends each request once across any number of runs, batched by target table and node.

    The sink receives rows with ``target_table``, ``file_id``, ``line_no``, ``token``, the typed ``record`` and the
    names of its ``bound_columns``. ``log_folder`` stores the request ``outcomes`` (with the reason if a request cannot
    run), the ``quarantine`` of rejected lines and records without a token, and the batch ``receipts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        ring: Ring,
        sender: Sender,
        log_folder: str,
    ):
        self.spark = spark
        self.catalog = catalog
        self.ring = ring
        self.sender = sender
        self._accepted = BatchLog(
            spark, f"{log_folder}/accepted", f"{REQUEST_SCHEMA}, lot string"
        )
        self.outcomes = BatchLog(spark, f"{log_folder}/outcomes", OUTCOME_SCHEMA)
        self.quarantine = BatchLog(
            spark, f"{log_folder}/{QUARANTINE}", LOG_SCHEMAS[QUARANTINE]
        )
        self.receipts = BatchLog(
            spark, f"{log_folder}/receipts", f"{RECEIPT_DDL}, target_table string"
        )

    def send(self, requests_df: DataFrame) -> None:
        """Send the valid records of all requests not accepted by an earlier run, and resume any interrupted run.

        New requests are first logged as a group, identified by their hash (the ``lot`` column). Batching is
        deterministic for a group, so resuming it sends the same batches with the same ids, provided the ring and the
        sender are unchanged.
        """
        accepted_df = self._accepted.read().drop("lot")
        with cached(
            deduplicate_requests(requests_df.select(*accepted_df.columns)).join(
                accepted_df, "file_id", "left_anti"
            )
        ) as new_df:
            if group_id := new_df.agg(
                F.hex(bit_xor(xxhash64(*new_df.columns)))
            ).first()[0]:
                self._accepted.append(group_id, new_df.withColumn("lot", lit(group_id)))
        pending_df = self._accepted.read().join(
            self.outcomes.read(), "file_id", "left_anti"
        )
        for (group_id,) in pending_df.select("lot").distinct().collect():
            with open_requests(
                self._accepted.read(group_id).drop("lot"), self.catalog
            ) as batch:
                targets = batch.targets()
                routable_targets = [
                    target
                    for target in targets
                    if self.catalog.spec(target).partition_key
                ]
                unroutable_dfs = [
                    self._without_token(batch, target) for target in targets
                ]
                quarantine_df = reduce(DataFrame.union, unroutable_dfs, batch.rejects)
                send_tasks = [
                    partial(self._send_target, batch, target, group_id)
                    for target in routable_targets
                ]
                run_concurrently(
                    self.spark,
                    [
                        *send_tasks,
                        partial(self.quarantine.append, group_id, quarantine_df),
                    ],
                )
                # Write outcomes last, so that an outcome implies the request was delivered to its nodes.
                self.outcomes.append(group_id, batch.outcomes)

    def _without_token(self, batch: RequestBatch, target: str) -> DataFrame:
        spec = self.catalog.spec(target)
        empty_checks = [
            f"get(fields, places[{list(spec.columns).index(name)}]) = ''"
            for name in spec.partition_key
        ]
        valid_df = batch.lines.filter(IS_VALID).filter(col("target_table") == target)
        unroutable_df = valid_df.filter(" OR ".join(empty_checks) or "true").withColumn(
            "verdict", lit(NO_PARTITION_KEY)
        )
        return get_rejected_lines(unroutable_df, "file_path AS path")

    def _send_target(self, batch: RequestBatch, target: str, group_id: str) -> None:
        changes = batch.changes(target)
        spec = changes.spec
        label = f"{changes.spec.name}-{group_id}"
        if self.receipts.has(label):
            return
        bound_name_exprs = [
            when(expr("true" if name in spec.key else changes.sets(name)), catalog_name)
            for name, catalog_name in zip(
                spec.columns, self.catalog.column_names(target)
            )
        ]
        key_cols = {f"_key{i}": col(name) for i, name in enumerate(spec.partition_key)}
        records_df = changes.rows.withColumns(key_cols).select(
            POSITION, SETS_COLUMN, *key_cols, struct(*spec.columns).alias("record")
        )
        routed_df = route_rows(records_df, list(key_cols), self.ring).select(
            lit(target).alias("target_table"),
            f"{POSITION}.*",
            col(TOKEN_COLUMN).alias("token"),
            "record",
            array_compact(array(*bound_name_exprs)).alias("bound_columns"),
            "node_name",
        )
        with cached(routed_df):
            receipts_df = self.sender.receipts(
                routed_df, ["file_id", "line_no"], label, "node_name"
            )
            self.receipts.append(
                label, receipts_df.withColumn("target_table", lit(target))
            )

    def received_cells(self, sink: FolderSink) -> DataFrame:
        """Return the values ``sink`` received for all dispatched targets, one row per record and bound column."""
        cell_dfs = [create_small_df(self.spark, [], CELL_SCHEMA)]
        for (target,) in (
            self.receipts.read().select("target_table").distinct().collect()
        ):
            spec = self.catalog.spec(target)
            base_ddl = "target_table string, file_id bigint, line_no bigint, token bigint, bound_columns array<string>"
            received_df = sink.received(
                self.spark,
                f"{base_ddl}, record struct<{spec.ddl}>",
                label=f"{spec.name}-*",
            )
            cell_structs = [
                struct(
                    lit(catalog_name).alias("column_name"),
                    *(
                        (col("record")[name] if dtype in dtypes else lit(None))
                        .cast(dtypes[-1])
                        .alias(value_col)
                        for value_col, dtypes in VALUE_COLUMN_TYPES.items()
                    ),
                )
                for (name, dtype), catalog_name in zip(
                    spec.columns.items(), self.catalog.column_names(target)
                )
            ]
            unpivoted_df = received_df.select("*", inline(array(*cell_structs))).filter(
                "array_contains(bound_columns, column_name)"
            )
            cell_dfs.append(
                unpivoted_df.withColumnRenamed("destination", "node_name").select(
                    *cell_dfs[0].columns
                )
            )
        return reduce(DataFrame.union, cell_dfs)
