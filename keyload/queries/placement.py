"""Data placement queries: partition tokens, sort order, node routing and token range splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from keyload.functions.token import TOKEN_COLUMN, with_tokens
from keyload.operators import layout, ranges, routing
from keyload.operators.profile import compute_partition_stats
from keyload.plans.ring import Ring
from keyload.queries import dataset
from keyload.queries.dataset import ONLINE_DUMP, PARTICLE
from keyload.sinks.folders import write_by_node
from keyload.workspace import new_output_folder, save

CANDIDATE_PARTITION_KEYS = {
    "token_particle": ["part_id"],
    "token_subdom": ["subdom"],
    "token_time": ["time"],
    "token_block": ["block"],
    "token_composite": ["block", "part_id"],
}


def _rename_partition_count(report_df: DataFrame) -> DataFrame:
    return report_df.withColumnRenamed("n_partitions", "n_particles")


def partition_token(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored row's token for integer, double, text and composite partition keys."""
    stored_df = dataset.read_stored_rows(spark, sf_dir).select(
        *PARTICLE.key, "subdom", "block"
    )
    return with_tokens(stored_df, CANDIDATE_PARTITION_KEYS).select(
        *PARTICLE.key, *CANDIDATE_PARTITION_KEYS
    )


def cluster_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the stored table in token and clustering order; return rows with global and per-particle row numbers."""
    table = dataset.create_table(spark, PARTICLE, "cluster_sort", token_sorted=True)
    return layout.with_row_numbers(
        table.write(dataset.read_stored_rows(spark, sf_dir)).read_with_token(),
        PARTICLE.partition_key,
    )


def table_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored table as sorted files, and list each file's token range and checksum for downstream checks."""
    table = dataset.create_table(spark, PARTICLE, "table_manifest", token_sorted=True)
    manifest_df = layout.describe_files(
        table.write(dataset.read_stored_rows(spark, sf_dir)).read_with_token(), "token"
    )
    return save(manifest_df, f"{table.folder}/manifest")


def bucket_wide_partitions(
    spark: SparkSession, sf_dir: str, bucket_rows: int = 128
) -> DataFrame:
    """Rewrite the stored table with a bucket number in its partition key, so a long trajectory spans many nodes."""
    bucketed_df, spec = layout.bucket_partitions(
        dataset.read_stored_rows(spark, sf_dir), PARTICLE, "flow.bucketed", bucket_rows
    )
    table = dataset.create_table(
        spark, spec, "bucket_wide_partitions", token_sorted=True
    )
    return table.write(bucketed_df, widest=bucket_rows).read_with_token()


def sample_by_token(
    spark: SparkSession, sf_dir: str, fraction: float = 0.25
) -> DataFrame:
    """Copy a deterministic sample of complete particle partitions into a smaller table for test loads."""
    sample_df = layout.sample_partitions(
        dataset.read_stored_rows(spark, sf_dir), PARTICLE, fraction
    )
    return (
        dataset.create_table(spark, PARTICLE, "sample_by_token")
        .write(sample_df)
        .read_with_token()
    )


def route_by_token(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored table partitioned by owning node, and return each row's node assignment."""
    stored_df = dataset.read_stored_rows(spark, sf_dir)
    ring = dataset.read_current_ring(spark, sf_dir)
    routed_df = routing.route_rows(
        stored_df, PARTICLE.partition_key, ring
    ).withColumnRenamed(TOKEN_COLUMN, "token")
    written_df = write_by_node(
        routed_df, "node_name", new_output_folder(spark, "route_by_token")
    )
    return written_df.select(*PARTICLE.key, "token", "ring_token", "node_name")


def route_to_replicas(
    spark: SparkSession, sf_dir: str, replication_factor: int = 3
) -> DataFrame:
    """Return the replica nodes for each particle and the number of rows each replica receives."""
    stored_df = dataset.read_stored_rows(spark, sf_dir)
    ring = dataset.read_current_ring(spark, sf_dir)
    return routing.compute_replica_placement(
        stored_df, PARTICLE.partition_key, ring, replication_factor
    )


def ring_change_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rows that move when nodes join or leave, partitioned by new owner; return counts per node pair."""
    ring_df = dataset.read_table(spark, sf_dir, "token_ring")
    rings = Ring.current(ring_df), Ring.planned(ring_df)
    reassigned_df = routing.find_rows_changing_owner(
        dataset.read_stored_rows(spark, sf_dir), PARTICLE.partition_key, *rings
    )
    written_df = write_by_node(
        reassigned_df, "to_node", new_output_folder(spark, "ring_change_moves")
    )
    agg_exprs = count_distinct("part_id").alias("n_particles"), count("*").alias(
        "n_rows"
    )
    return written_df.groupBy("from_node", "to_node").agg(*agg_exprs)


def node_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how the writes, rows and particles in the dumps would be distributed across nodes."""
    records_df = dataset.read_dump_records(spark, sf_dir, ONLINE_DUMP)
    return _rename_partition_count(
        routing.compute_node_load(
            records_df, PARTICLE, dataset.read_current_ring(spark, sf_dir)
        )
    )


def partition_size_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size of each particle's partition, to identify partitions that are too wide for the store."""
    return compute_partition_stats(dataset.read_stored_rows(spark, sf_dir), PARTICLE)


def balanced_token_splits(
    spark: SparkSession, sf_dir: str, n_splits: int = 16
) -> DataFrame:
    """Compute token ranges with near-equal row counts for parallel writers, without splitting a partition."""
    return _rename_partition_count(
        ranges.compute_balanced_splits(
            dataset.read_stored_rows(spark, sf_dir), PARTICLE.partition_key, n_splits
        )
    )


def split_token_ranges(
    spark: SparkSession, sf_dir: str, n_units: int = 64
) -> DataFrame:
    """Bisect the token space until each range is small enough to import as one unit, or holds a single token."""
    return _rename_partition_count(
        ranges.bisect_token_ranges(
            dataset.read_stored_rows(spark, sf_dir), PARTICLE.partition_key, n_units
        )
    )
