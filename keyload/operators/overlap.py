"""Find files with similar key sets using MinHash and locality-sensitive hashing (LSH), avoiding all-pairs comparison.

Each file's sketch holds the minimum key hash in each of 1,024 bins (Li, Owen and Zhang, "One Permutation
Hashing", 2012). Two sketches match in a bin with probability equal to the Jaccard similarity of their key sets.
Files become a candidate pair when all three bins of any band match, and only candidates are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    posexplode,
    sort_array,
    xxhash64,
)

from keyload.operators.files import extract_file_keys
from keyload.operators.skew import lookup_join, salted_join
from keyload.plans.binding import Binding
from keyload.workspace import cached, materialize

# 1,024 bins give a standard error of at most 0.016. 64 bands of 3 give over 99.7% recall at Jaccard similarity 0.5.
NUM_BINS = 1024
NUM_BANDS = 64
BINS_PER_BAND = 3
# A key is common if it appears in more than this many distinct sketches.
COMMON_KEY_FILES = 100


def find_similar_files(
    lines_df: DataFrame, binding: Binding, min_overlap: float = 0.4
) -> DataFrame:
    """Return file pairs whose key sets have an estimated Jaccard similarity of at least ``min_overlap``."""
    sketches_df = materialize(_sketch_files(lines_df, binding))
    # Duplicate files share a sketch. Deduplicating sketches keeps large duplicate groups out of the band joins.
    distinct_sketches_df = sketches_df.groupBy("shape").agg(
        first("minima").alias("minima"), count("*").alias("n_files")
    )
    distinct_sketches_df = materialize(distinct_sketches_df)
    duplicates_df = distinct_sketches_df.filter("n_files > 1").selectExpr(
        "shape AS shape_a", "shape AS shape_b", "1D AS est_overlap"
    )
    pairs_df = (
        _estimate_jaccard(
            find_candidate_pairs(distinct_sketches_df), distinct_sketches_df
        )
        .filter(col("est_overlap") >= min_overlap)
        .unionByName(duplicates_df)
    )

    files_a_df, files_b_df = (
        sketches_df.selectExpr(f"shape AS shape_{side}", f"file_id AS file_{side}")
        for side in "ab"
    )
    pairs_df = salted_join(
        salted_join(files_a_df, pairs_df, ["shape_a"], ["file_a"]),
        files_b_df,
        ["shape_b"],
        ["file_a"],
    )
    return pairs_df.filter("shape_a != shape_b OR file_a < file_b").selectExpr(
        "least(file_a, file_b) AS file_a",
        "greatest(file_a, file_b) AS file_b",
        "est_overlap",
    )


def _bin_index_sql(hash_sql: str) -> str:
    return f"({hash_sql} & {NUM_BINS - 1})"


def _sketch_files(lines_df: DataFrame, binding: Binding) -> DataFrame:
    hashed_df = extract_file_keys(lines_df, binding).selectExpr(
        "file_id", "xxhash64(key) AS hashed"
    )
    bins_df = hashed_df.groupBy("file_id", expr(_bin_index_sql("hashed"))).agg(
        F.min("hashed").alias("minimum")
    )
    sketches_df = bins_df.groupBy("file_id").agg(
        sort_array(collect_list("minimum")).alias("minima")
    )
    return sketches_df.withColumn(
        "shape",
        expr("struct(xxhash64(1, minima) AS lane1, xxhash64(2, minima) AS lane2)"),
    )


def find_candidate_pairs(sketches_df: DataFrame) -> DataFrame:
    """Return pairs of sketches that match in any LSH band, given each one's ``shape`` fingerprint and ``minima``.

    A key shared by most files would put them all in one bucket, so a band made up entirely of common keys is used
    only for files that are at least one third common keys. Other files share rarer keys with their similar files.
    """
    min_hashes_df = sketches_df.select("shape", explode("minima").alias("minimum"))
    common_hashes_df = materialize(
        min_hashes_df.groupBy("minimum")
        .count()
        .filter(col("count") > COMMON_KEY_FILES)
        .drop("count")
    )
    common_matches_df = lookup_join(
        min_hashes_df, common_hashes_df, ["minimum"], ["shape"], "left_semi"
    )
    common_by_sketch_df = materialize(
        common_matches_df.groupBy("shape").agg(collect_list("minimum").alias("common"))
    )
    ignored_hashes = expr(
        "if(3 * size(common) < size(minima), common, array()) AS ignored"
    )
    bands = posexplode(
        arrow_udf(_compute_lsh_bands, "array<array<bigint>>")("minima")
    ).alias("band", "slots")
    bands_df = lookup_join(
        sketches_df, common_by_sketch_df, ["shape"], [], "left"
    ).select("shape", ignored_hashes, bands)
    selective_bands_df = bands_df.filter(
        "size(ignored) = 0 OR size(array_except(slots, ignored)) > 0"
    )
    with cached(
        selective_bands_df.select("shape", xxhash64("band", "slots").alias("bucket"))
    ) as bucketed_df:
        # Nearly all buckets hold a single file, so filter those out before the self-join.
        shared_buckets_df = materialize(
            bucketed_df.groupBy("bucket").count().filter("count > 1").drop("count")
        )
        collisions_df = materialize(
            lookup_join(
                bucketed_df, shared_buckets_df, ["bucket"], ["shape"], "left_semi"
            )
        )
    left_df, right_df = (
        collisions_df.withColumnRenamed("shape", f"shape_{side}") for side in "ab"
    )
    return (
        lookup_join(left_df, right_df, ["bucket"], ["shape_a"])
        .filter("shape_a < shape_b")
        .drop("bucket")
        .distinct()
    )


def _compute_lsh_bands(sketches: pa.Array) -> pa.Array:
    """Compute LSH bands. Each slot takes the first non-empty bin in its own permutation, so sparse sketches work too."""
    bin_ranks = (
        np.random.RandomState(0)
        .rand(NUM_BINS, NUM_BANDS * BINS_PER_BAND)
        .argsort(axis=0)
        .astype(np.int16)
    )
    signatures = np.empty((len(sketches), NUM_BANDS * BINS_PER_BAND), np.int64)
    for i, min_hashes in enumerate(sketches.to_numpy(zero_copy_only=False)):
        signatures[i] = min_hashes[
            bin_ranks[min_hashes & (NUM_BINS - 1)].argmin(axis=0)
        ]
    bands = pa.FixedSizeListArray.from_arrays(
        pa.FixedSizeListArray.from_arrays(signatures.ravel(), BINS_PER_BAND), NUM_BANDS
    )
    return bands.cast(pa.list_(pa.list_(pa.int64())))


def _estimate_jaccard(pairs_df: DataFrame, sketches_df: DataFrame) -> DataFrame:
    pairs_df = materialize(pairs_df)
    candidate_ids_df = pairs_df.selectExpr("explode(array(shape_a, shape_b)) AS shape")
    candidate_sketches_df = materialize(
        sketches_df.join(candidate_ids_df, "shape", "left_semi")
    )
    for side, other_side in ("ab", "ba"):
        side_sketches_df = candidate_sketches_df.selectExpr(
            f"shape AS shape_{side}", f"minima AS minima_{side}"
        )
        pairs_df = lookup_join(
            pairs_df, side_sketches_df, [f"shape_{side}"], [f"shape_{other_side}"]
        )
    matching_bins_sql = "size(array_intersect(minima_a, minima_b))"
    non_empty_bins_sql = f"size(array_distinct(transform(concat(minima_a, minima_b), hashed -> {_bin_index_sql('hashed')})))"
    return pairs_df.selectExpr(
        "shape_a",
        "shape_b",
        f"{matching_bins_sql} / {non_empty_bins_sql} AS est_overlap",
    )
