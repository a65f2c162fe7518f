"""Backfill by replaying stored input through a streaming job.

The input is staged and then moved into an inbox directory in several deliveries. After each one, the job resumes
from its checkpoint, processes the new data and stops, just as it does in a scheduled run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from keyload.filesystem import FileSystem
from keyload.sinks.text import write_bundle
from keyload.sources.text import stream_text
from keyload.streaming.run import Schedule
from keyload.workspace import run_concurrently, staging_folder

# Takes one streaming DataFrame per input and a ``schedule`` keyword argument, and starts the query.
StreamingJob = Callable[..., StreamingQuery]

DELIVERY_COLUMN = "delivery"


def backfill(
    input_dfs: Sequence[DataFrame],
    job: StreamingJob,
    bucket_key: Column,
    n_deliveries: int = 3,
) -> None:
    """Stream ``input_dfs`` through ``job`` as Parquet files, split into deliveries by the integer ``bucket_key``."""
    spark = input_dfs[0].sparkSession
    write_tasks = []
    readers = {}
    with staging_folder(spark) as staging_dir:
        for index, df in enumerate(input_dfs):
            bucketed_df = df.withColumn(
                DELIVERY_COLUMN, pmod(bucket_key, lit(n_deliveries))
            )
            write_tasks.append(
                partial(
                    bucketed_df.write.partitionBy(DELIVERY_COLUMN).parquet,
                    f"{staging_dir}/held/{index}",
                )
            )
            readers[str(index)] = partial(
                spark.readStream.schema(df.schema).parquet, recursiveFileLookup=True
            )
        run_concurrently(spark, write_tasks)
        _replay_deliveries(spark, staging_dir, readers, job, n_deliveries)


def backfill_files(
    lines_df: DataFrame, job: StreamingJob, n_deliveries: int = 3
) -> None:
    """Stream numbered lines through ``job`` as text bundles. Files arrive out of order, each in a single delivery."""
    spark = lines_df.sparkSession
    delivery = pmod(xxhash64("file_id"), lit(n_deliveries))
    with staging_folder(spark) as staging_dir:
        write_bundle(
            lines_df, f"{staging_dir}/held/files.bundle", {DELIVERY_COLUMN: delivery}
        )
        _replay_deliveries(
            spark,
            staging_dir,
            {"files.bundle": partial(stream_text, spark)},
            job,
            n_deliveries,
        )


def _replay_deliveries(
    spark: SparkSession,
    staging_dir: str,
    readers: Mapping[str, Callable[[str], DataFrame]],
    job: StreamingJob,
    n_deliveries: int,
) -> None:
    fs, streams = FileSystem(spark, staging_dir), []
    for name, read_stream in readers.items():
        fs.make_folder(f"{staging_dir}/inbox/{name}")
        streams.append(read_stream(f"{staging_dir}/inbox/{name}"))
    for delivery in range(n_deliveries):
        for partition_dir in (
            f"{name}/{DELIVERY_COLUMN}={delivery}" for name in readers
        ):
            if fs.exists(f"{staging_dir}/held/{partition_dir}"):
                fs.move(
                    f"{staging_dir}/held/{partition_dir}",
                    f"{staging_dir}/inbox/{partition_dir}",
                )
        job(*streams, schedule=Schedule(f"{staging_dir}/progress")).awaitTermination()
