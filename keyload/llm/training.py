"""Train online learners with Spark by sharding a bounded sample and averaging the per-shard parameters."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

MAX_STRATA = 512

Learner = Callable[[pa.Table, np.ndarray, np.random.Generator], None]


def take_bounded_sample(
    df: DataFrame, max_rows: int, per: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, either overall or for each value of the string column ``per``.

    Sampling is hash-based, so it is independent of row order and duplicates count once. A hash threshold reduces
    the input to about twice the requested size before any rows are shuffled.
    """
    stratum = col(per) if per else lit("")
    row_hash = xxhash64(*df.columns)
    stratum_sizes = df.groupBy(stratum).count().take(MAX_STRATA + 1)
    if len(stratum_sizes) > MAX_STRATA:
        raise ValueError(f"{per} has over {MAX_STRATA} distinct values")
    if not stratum_sizes:
        return df
    fractions = create_map(
        *chain.from_iterable(
            (lit(name), lit(2 * max_rows / size)) for name, size in stratum_sizes
        )
    )
    sampled_df = df.filter(row_hash / 2.0**64 + 0.5 <= fractions[stratum]).distinct()
    if not per:
        return sampled_df.orderBy(row_hash).limit(max_rows)
    row_number = F.row_number().over(Window.partitionBy(per).orderBy(row_hash))
    return (
        sampled_df.withColumn("_place", row_number)
        .filter(col("_place") <= max_rows)
        .drop("_place")
    )


def train_in_shards(
    sample_df: DataFrame,
    state: np.ndarray,
    learner: Learner,
    epochs: int,
    rows_per_shard: int,
) -> np.ndarray:
    """Train a model using iterative parameter mixing (McDonald, Hall and Mann, 2010).

    In each epoch, ``learner`` updates a per-shard copy of ``state`` in place, and the copies are averaged. Shard
    assignment and row order are derived from row hashes, so training is deterministic. ``sample_df`` is scanned
    every epoch and should be cheap to re-read.
    """
    n_shards = math.ceil(sample_df.count() / rows_per_shard)
    if not n_shards:
        return state
    hashed_df = sample_df.withColumn(
        "order", xxhash64(lit("order"), *sample_df.columns)
    )
    shards = hashed_df.withColumn("shard", pmod("order", lit(n_shards))).groupBy(
        "shard"
    )
    for epoch in range(epochs):
        state = _run_mixing_epoch(shards, state, learner, epoch)
    return state


def _run_mixing_epoch(
    shards: GroupedData, state: np.ndarray, learner: Learner, epoch: int
) -> np.ndarray:
    def train_shard(rows: pa.Table) -> pa.Table:
        local_state = state.copy()
        shard_id = rows["shard"][0].as_py()
        learner(
            rows.sort_by("order"), local_state, np.random.default_rng([epoch, shard_id])
        )
        return pa.table({"shard": [shard_id], "state": [local_state.tobytes()]})

    shard_states = sorted(
        shards.applyInArrow(train_shard, "shard bigint, state binary").collect()
    )
    return (
        sum(np.frombuffer(state_bytes, state.dtype) for _, state_bytes in shard_states)
        / len(shard_states)
    ).reshape(state.shape)
