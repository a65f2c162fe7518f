"""Parquet sinks: output partitioned by destination node, and an append-only log for streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyload.errors import LoadRefused
from keyload.filesystem import FileSystem
from keyload.workspace import create_small_df

NODE_PARTITION_COLUMN = "node"


def write_by_node(df: DataFrame, node_column: str, folder: str) -> DataFrame:
    """Write each row under ``<folder>/node=<node_column value>``, and return the rows read back from ``folder``.

    The rebalance hint avoids small files, while still splitting a node with a hot partition across many tasks.
    """
    if NODE_PARTITION_COLUMN in df.columns:
        raise LoadRefused(
            f"rename the column {NODE_PARTITION_COLUMN}, which is also the name of the nodes' folders"
        )
    output_df = df.withColumn(NODE_PARTITION_COLUMN, col(node_column))
    output_df.hint("rebalance", col(NODE_PARTITION_COLUMN)).write.partitionBy(
        NODE_PARTITION_COLUMN
    ).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(
        folder, recursiveFileLookup=True
    )


class BatchLog:
    """An append-only Parquet log with one subdirectory per micro-batch. Appends are atomic and idempotent."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str):
        self.spark = spark
        self.folder = folder
        self.ddl = ddl
        self._fs = FileSystem(spark, folder)

    def has(self, batch_name: str) -> bool:
        return self._fs.exists(self._batch_folder(batch_name))

    def append(self, batch_name: str, df: DataFrame) -> None:
        if self.has(batch_name):
            return
        with self._fs.new_folder(self.folder, "_unfinished", keep=False) as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            self._fs.move(f"{staging_dir}/rows", self._batch_folder(batch_name))

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_name`` is omitted."""
        folder = self.folder if batch_name is None else self._batch_folder(batch_name)
        if not self._fs.exists(folder):
            return create_small_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(
            folder, recursiveFileLookup=True
        )

    def _batch_folder(self, batch_name: str) -> str:
        return f"{self.folder}/batch-{batch_name}"
