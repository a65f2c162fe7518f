"""Estimate load statistics in a single pass over the records. Only fixed-size sketches are shuffled, never rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from keyload.errors import LoadRefused
from keyload.functions.token import TOKEN_COLUMN, with_token

# 2^15 HyperLogLog registers give a standard error of 0.6%.
HLL_LOG_REGISTERS = 15
# A KLL sketch of this size keeps the quantile rank error within 0.1%.
KLL_SIZE = 4096
# With this many counters per potential heavy hitter, the count error is at most 3% of the minimum share.
COUNTERS_PER_HEAVY_HITTER = 100


def estimate_key_counts(
    records_df: DataFrame, candidate_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the exact record count and the approximate distinct count for each candidate key."""
    estimates = [
        struct(
            lit(",".join(key)).alias("key_columns"),
            count("*").alias("n_records"),
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64(*key), HLL_LOG_REGISTERS)
            ).alias("est_keys"),
        )
        for key in candidate_keys
    ]
    return records_df.agg(array(*estimates).alias("estimates")).select(
        inline("estimates")
    )


def estimate_token_splits(
    records_df: DataFrame, partition_key: Sequence[str], n_splits: int
) -> DataFrame:
    """Return the ``n_splits - 1`` boundary tokens that divide the records into roughly equal splits.

    The sketch stores tokens as 64-bit integers. A percentile over doubles would lose precision on the token of
    a hot partition and assign all of its rows to the wrong split.
    """
    if n_splits < 2:
        raise LoadRefused("ask for at least two splits")
    tokens_df = with_token(records_df.select(*partition_key), partition_key)
    sketch_df = tokens_df.agg(
        kll_sketch_agg_bigint(TOKEN_COLUMN, KLL_SIZE).alias("sketch"),
        count(TOKEN_COLUMN).alias("n"),
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([i / n_splits for i in range(1, n_splits)])
    )
    boundaries_df = sketch_df.filter("n > 0").select(
        posexplode(quantiles).alias("index", "split_token")
    )
    return boundaries_df.selectExpr("index + 1 AS split_no", "split_token")


def estimate_heavy_hitters(
    records_df: DataFrame,
    columns: Sequence[str],
    min_share: float,
    value_type: str = "string",
) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of the records, for each of ``columns``.

    There are no false negatives. Values with a share as low as 75% of ``min_share`` may also be returned.
    """
    if not 0.001 <= min_share <= 1:
        raise LoadRefused("the share must lie between 0.001 and 1")
    threshold = 0.75 * min_share
    top_k = math.ceil(1 / threshold)
    top_k_exprs = [
        f"struct('{name}' AS key_column, "
        f"approx_top_k(CAST(`{name}` AS {value_type}), {top_k}, {top_k * COUNTERS_PER_HEAVY_HITTER}) AS top)"
        for name in columns
    ]
    top_k_df = records_df.selectExpr(
        "count(*) AS n", f"array({', '.join(top_k_exprs)}) AS tops"
    ).selectExpr("n", "inline(tops)")
    counts_df = top_k_df.selectExpr(
        "n", "key_column", "inline(top) AS (key_value, est_records)"
    )
    return counts_df.filter(col("est_records") >= col("n") * threshold).drop("n")
