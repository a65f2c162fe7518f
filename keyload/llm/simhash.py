"""Near-duplicate detection using SimHash (Charikar, 2002), with Golay-code fuzzy hashing for candidate generation.

Each text is read once and reduced to an 8-byte fingerprint. Fingerprints are deduplicated before comparison, so any
number of exact copies costs one row. The search is exact: no match within the given Hamming distance is missed.
"""

from __future__ import annotations

from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    struct,
    to_json,
)

from keyload.llm.arrays import lists
from keyload.llm.frames import (
    checkpoint_iteration,
    make_temp_column_name,
    sliced_udf,
    text_of,
)
from keyload.llm.golay import MAX_DISTANCE, enumerate_bit_patterns, compute_fuzzy_keys
from keyload.operators.graphs import connected_components
from keyload.operators.skew import lookup_join
from keyload.workspace import materialize

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
HOT_BUCKET_THRESHOLD = 16


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a bigint. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle is treated as a single
    shingle. Null, empty and blank texts hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return sliced_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        text_of(text).cast("binary")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(bit_votes, texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        for hashes in batched(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)),
            SHINGLE_BATCH_SIZE,
        ):
            bits = np.unpackbits(
                np.fromiter(hashes, np.uint64, len(hashes)).view(np.uint8)
            ).reshape(-1, 64)
            text_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hashes
            )
    return pa.array(np.packbits(bit_votes > 0).view(np.int64))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (``before``, ``after``) that connect all distinct ``fingerprint`` values within ``max_distance``.

    Fingerprints are self-joined on their fuzzy keys and then filtered by Hamming distance. Buckets larger than
    ``hot_bucket_threshold``, typical of large near-duplicate groups, skip the self-join and are linked through hubs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    @arrow_udf("array<bigint>")
    def fuzzy_keys_udf(values: pa.Array) -> pa.Array:
        keys = compute_fuzzy_keys(values.to_numpy(), max_distance)
        return lists(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())

    keyed_df = fingerprints.select(
        "fingerprint",
        explode(array_distinct(fuzzy_keys_udf("fingerprint"))).alias("key"),
    )
    collisions_df = checkpoint_iteration(
        keyed_df.withColumn("size", count("*").over(Window.partitionBy("key"))).filter(
            "size > 1"
        )
    )
    cold_df = collisions_df.filter(col("size") <= hot_bucket_threshold)
    hot_df = collisions_df.filter(col("size") > hot_bucket_threshold)
    left_df, right_df = (
        cold_df.select("key", col("fingerprint").alias(col_name))
        for col_name in ("before", "after")
    )
    pairs_df = left_df.join(right_df, "key").filter("before < after").drop("key")
    candidates_df = pairs_df.union(
        _find_hub_edges(hot_df.select("fingerprint").distinct(), max_distance)
    )
    return candidates_df.filter(
        expr("bit_count(before ^ after)").between(1, max_distance)
    ).distinct()


def _find_hub_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate edges that link fingerprints through hubs, avoiding an all-pairs comparison.

    Two near fingerprints have a midpoint, and both are near the fingerprint closest to it (the hub). Each fingerprint
    therefore probes the points within half the distance and is paired only with each point's hub. At distance two,
    a fingerprint probes 65 points, and no point is probed by more than 65 fingerprints.
    """
    flip_masks = lit(enumerate_bit_patterns(64, (max_distance + 1) // 2))
    probes_df = fingerprints.select("fingerprint", explode(flip_masks).alias("flip"))
    midpoint_window = Window.partitionBy(expr("fingerprint ^ flip")).orderBy(
        bit_count("flip"), "fingerprint"
    )
    with_hub_df = probes_df.withColumn(
        "hub", first("fingerprint").over(midpoint_window)
    )
    return with_hub_df.selectExpr(
        "least(hub, fingerprint) AS before", "greatest(hub, fingerprint) AS after"
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_fingerprint`` for each input row.

    The last two identify the group's leader: the row with the smallest key that is reachable through edges of at
    most ``max_distance`` differing bits. Null keys sort last, and ties are broken by fingerprint.

    Texts are never truncated. Null, empty and blank texts form one group. Duplicate rows are preserved, empty input
    produces empty output, and other columns are ignored regardless of their names.
    """
    fingerprints_df = materialize(
        docs.select(
            col(key).alias("doc_id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("size")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
    )
    labeled_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates_df = labeled_df.filter("size > 1 OR component IS NOT NULL")
    members_df = materialize(
        duplicates_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    sort_key = struct(isnull("first").alias("unknown"), "first", "fingerprint")
    leaders_df = materialize(
        members_df.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    leader_lookup_df = materialize(
        lookup_join(members_df, leaders_df, ["component"], ["fingerprint"]).select(
            "fingerprint", "leader"
        )
    )
    return lookup_join(
        fingerprints_df, leader_lookup_df, ["fingerprint"], ["doc_id"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("leader.first", "doc_id").alias("component_id"),
        coalesce("leader.fingerprint", "fingerprint").alias("component_fingerprint"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, the leader, per group from :func:`group_near_duplicates`, with all columns of ``docs``.

    Rows are dropped by key. Only rows with a null or duplicate key are fingerprinted again to disambiguate them.
    Ties on both key and fingerprint are broken by the other columns. Empty input produces empty output.
    """
    groups_df = group_near_duplicates(
        docs, key=key, text=text, shingle_words=shingle_words, max_distance=max_distance
    )
    is_leader = expr("doc_id <=> component_id AND fingerprint = component_fingerprint")
    key_stats_df = groups_df.groupBy("doc_id").agg(
        count("*").alias("n_rows"), bool_or(is_leader).alias("leads")
    )
    flagged_keys_df = materialize(
        key_stats_df.filter("doc_id IS NULL OR n_rows > 1 OR NOT leads")
    )
    keyed_df = docs.filter(col(key).isNotNull())
    null_key_df = docs.filter(col(key).isNull())
    deduplicated_df = _filter_by_lookup(
        keyed_df, col(key), flagged_keys_df.select("doc_id"), "left_anti"
    )
    ambiguous_keys_df = flagged_keys_df.filter("leads")
    if ambiguous_keys_df.isEmpty():
        return deduplicated_df

    identity_col = make_temp_column_name()
    rank_col = make_temp_column_name()
    candidates_df = _filter_by_lookup(
        keyed_df, col(key), ambiguous_keys_df.select("doc_id"), "left_semi"
    ).union(null_key_df)
    identity = struct(
        col(key).alias("doc_id"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    leaders_df = groups_df.filter(is_leader).select(struct("doc_id", "fingerprint"))
    tied_df = _filter_by_lookup(
        candidates_df.withColumn(identity_col, identity),
        col(identity_col),
        leaders_df,
        "left_semi",
    )
    row_number = F.row_number().over(Window.partitionBy(identity_col).orderBy(rank_col))
    ranked_df = tied_df.withColumn(rank_col, to_json(struct("*"))).withColumn(
        rank_col, row_number
    )
    return deduplicated_df.union(
        ranked_df.filter(col(rank_col) == 1).drop(identity_col, rank_col)
    )


def _filter_by_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    key_col = make_temp_column_name()
    return lookup_join(
        df.withColumn(key_col, join_key), lookup_df.toDF(key_col), [key_col], [], how
    ).drop(key_col)
