"""Helpers for storing intermediate results and running independent Spark actions concurrently."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyload.filesystem import FileSystem, make_unique_path
from keyload.session import default_settings, is_local

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# A task reading or writing a disk cache keeps its last 100 batches on the heap, untracked by Spark's memory manager.
SMALL_CACHE_BLOCKS = {"spark.sql.inMemoryColumnarStorage.batchSize": "1000"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    This is the cluster's ``spark.checkpoint.dir``, which may only be left unset in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyload-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for the persistent output of one job run."""
    return make_unique_path(get_shared_folder(spark), job_name)


def staging_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary folder under the shared folder, deleted when the ``with`` block exits."""
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).new_folder(parent, "staging", keep=False)


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store them in the shared folder until the application ends.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    parent = get_shared_folder(rows.sparkSession)
    return save(
        rows,
        FileSystem(rows.sparkSession, parent).session_folder(parent, "step") + "/rows",
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    The cache is disk-only because it has as many rows as the input, and the heap is better used for sorting.
    """
    with default_settings(rows.sparkSession, SMALL_CACHE_BLOCKS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def observe_aggregates(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return a DataFrame that computes ``aggregates`` as it is written, and the Observation that receives them.

    Do not shuffle between this call and the write: retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        ),
        observation,
    )


def add_column_without_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for later filters on it.

    Catalyst pushes a filter below a projection by inlining the expression once per reference, but does not
    do so for generator output. A single-row generator stays in the same whole-stage codegen stage and starts
    a new method there, which keeps each generated method small enough for the JVM to JIT-compile.
    """
    return rows.withColumn(name, value).withColumn(
        name, expr(f"explode(array(`{name}`))")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from in-memory metadata. Converting through Arrow keeps Python workers out of its plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
