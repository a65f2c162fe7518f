"""Route rows to the nodes that own their token ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, posexplode

from keyload.functions.token import MAX_TOKEN, MIN_TOKEN, TOKEN_COLUMN, with_token
from keyload.plans.ring import Ring
from keyload.plans.spec import TableSpec
from keyload.workspace import create_small_df


def with_owner(df: DataFrame, ring: Ring) -> DataFrame:
    """Add the ``ring_token`` and ``node_name`` of the range containing each row's ``_token``, without a shuffle."""
    return _join_range_attributes(
        df,
        ring,
        list(zip(ring.tokens, ring.nodes)),
        "ring_token bigint, node_name string",
    )


def route_rows(df: DataFrame, partition_key: Sequence[str], ring: Ring) -> DataFrame:
    """Add ``_token``, ``ring_token`` and ``node_name``."""
    return with_owner(with_token(df, partition_key), ring)


def _join_range_attributes(
    df: DataFrame, ring: Ring, range_attributes: Sequence[tuple], ddl: str
) -> DataFrame:
    """Join each row to the attributes of its token range.

    A naive range join would compare every row with every range. Instead, the token space is divided into about
    as many equal-width bins as there are ranges, and a hash join on the bin leaves one or two candidates per row.
    The lookup table is broadcast: it has at most three rows per range, and :class:`Ring` caps the range count.
    """
    shift = 64 - len(ring.tokens).bit_length()
    range_starts = [MIN_TOKEN, *(token + 1 for token in ring.tokens)]
    range_ends = [*ring.tokens, MAX_TOKEN]
    lookup_rows = [
        (bin_id, start, end, *attributes)
        for start, end, attributes in zip(
            range_starts, range_ends, [*range_attributes, range_attributes[0]]
        )
        for bin_id in range(start >> shift, (end >> shift) + 1)
    ]
    lookup_df = create_small_df(
        df.sparkSession,
        lookup_rows,
        f"_cell bigint, _first bigint, _last bigint, {ddl}",
    )
    in_range = expr(
        f"shiftright({TOKEN_COLUMN}, {shift}) = _cell AND {TOKEN_COLUMN} >= _first AND {TOKEN_COLUMN} <= _last"
    )
    return df.join(broadcast(lookup_df), in_range, "left").drop(
        "_cell", "_first", "_last"
    )


def compute_partition_sizes(df: DataFrame, partition_key: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``_token`` for each partition. Aggregating first means each key is hashed only once."""
    return with_token(
        df.groupBy(*partition_key).agg(count("*").alias("n_rows")), partition_key
    )


def compute_replica_placement(
    df: DataFrame, partition_key: Sequence[str], ring: Ring, replication_factor: int
) -> DataFrame:
    """Return one row per partition and replica node. Replica 1 is the primary owner."""
    replicas = [(nodes,) for nodes in ring.replicas(replication_factor)]
    placement_df = _join_range_attributes(
        compute_partition_sizes(df, partition_key),
        ring,
        replicas,
        "_nodes array<string>",
    )
    replicas_df = placement_df.select(
        *partition_key, "n_rows", posexplode("_nodes").alias("_index", "node_name")
    )
    return replicas_df.select(
        *partition_key, expr("_index + 1 AS replica_no"), "node_name", "n_rows"
    )


def find_rows_changing_owner(
    df: DataFrame, partition_key: Sequence[str], current_ring: Ring, planned_ring: Ring
) -> DataFrame:
    """Return the rows whose owner differs between the two rings, with ``from_node`` and ``to_node``."""
    before_df = (
        route_rows(df, partition_key, current_ring)
        .withColumnRenamed("node_name", "from_node")
        .drop("ring_token")
    )
    after_df = (
        with_owner(before_df, planned_ring)
        .withColumnRenamed("node_name", "to_node")
        .drop("ring_token", TOKEN_COLUMN)
    )
    return after_df.filter("from_node != to_node")


def compute_node_load(records_df: DataFrame, spec: TableSpec, ring: Ring) -> DataFrame:
    """Return each node's share of the ring and the writes, rows and partitions it would receive from ``records_df``."""
    key_counts_df = records_df.groupBy(*spec.key).agg(count("*").alias("_writes"))
    partitions_df = key_counts_df.groupBy(*spec.partition_key).agg(
        F.sum("_writes").alias("n_writes"), count("*").alias("n_rows")
    )
    routed_df = route_rows(partitions_df, spec.partition_key, ring)
    load_df = routed_df.selectExpr(
        "node_name", "n_writes", "n_rows", "1L AS n_partitions"
    )

    ranges = [(node, 1, share) for node, share in zip(ring.nodes, ring.shares())]
    ownership_df = create_small_df(
        records_df.sparkSession,
        ranges,
        "node_name string, n_ranges bigint, ring_share double",
    )
    union_df = ownership_df.unionByName(load_df, allowMissingColumns=True)
    return union_df.groupBy("node_name").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in union_df.columns[1:])
    )
