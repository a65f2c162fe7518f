"""Start streaming queries and detect replayed micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyload.session import default_settings, is_local
from keyload.table import Marks, Table

MIN_CLUSTER_PARTITIONS = 200
STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
# Per-key state can outgrow the heap, so use the RocksDB state store.
LARGE_STATE_CONF = {
    f"{STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a restart, Spark may replay the last batch with the same rows and batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number}"

    @property
    def mark(self) -> Marks:
        """The idempotency marker that a table commits together with the batch in order to detect a replay."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        return table.latest().version.marks.get(self.stream_id, -1) >= self.number


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: the checkpoint directory, on shared storage. A query restarted with it resumes where it stopped.
        interval: the processing-time trigger interval, such as ``"1 minute"``. If unset, the query processes all
            available input and then stops, which suits scheduled jobs.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[MicroBatch], object],
        is_applied: Callable[[MicroBatch], bool],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``apply_batch`` on each micro-batch, unless ``is_applied`` reports it as a replay.

        Args:
            settings: default Spark configuration for the query. Values set on the session take precedence.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(
                batch_df,
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            )
            if is_applied(batch):
                # Force evaluation, since Spark commits a batch's state only when its rows are computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(batch)

        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # A streaming query copies the session configuration when it starts.
        with default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": _get_num_state_partitions(spark),
                **(settings or {}),
            },
        ):
            return writer.start(checkpointLocation=self.checkpoint)


def _get_num_state_partitions(spark: SparkSession) -> str:
    """Return one state partition per core, since each partition costs a commit in every micro-batch.

    The count is fixed for the life of the checkpoint, so a minimum applies on clusters, which may scale up later.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return str(num_cores if is_local(spark) else max(num_cores, MIN_CLUSTER_PARTITIONS))
