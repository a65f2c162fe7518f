"""Spark helpers shared by the operators: reading text columns, running Arrow kernels and checkpointing iterations."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyload.llm.arrays import find_run_offsets
from keyload.session import default_settings
from keyload.workspace import materialize

SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_of(name: str) -> Column:
    """Cast the column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def make_temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(
    values: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or list array into balanced row slices of about ``slice_bytes``. Values are never split."""
    lengths = (
        4 * pc.list_value_length(values).to_numpy()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(np.asarray(lengths, np.int64) + ROW_OVERHEAD_BYTES)
    total_bytes = end_offsets.max(initial=1)
    slice_ids = (
        (end_offsets - 1) * max(round(total_bytes / slice_bytes), 1) // total_bytes
    )
    return (
        slice(start, end)
        for start, end in pairwise(find_run_offsets(slice_ids).tolist())
    )


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to small slices, sized by its first argument, which must be non-null.

    Kernels need many times their input size in working memory, and slicing bounds this regardless of the session's
    batch size. Each batch is also copied several times off-heap, so the Arrow batch size is set to 4 MB unless the
    session already configures it. The setting is not restored, because the column is evaluated lazily.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0], slice_bytes)
        )
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return arrow_udf(apply_in_slices, spark_type)


def checkpoint_iteration(df: DataFrame) -> DataFrame:
    """Materialize one iteration's result to shared storage and clean up its shuffle files, which are not reused."""
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)
