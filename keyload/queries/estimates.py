"""Low-cost estimates for planning a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyload.operators import sketches
from keyload.operators.key_filter import KeyBloomFilter
from keyload.operators.overlap import find_similar_files
from keyload.queries import dataset
from keyload.queries.dataset import BULK_DUMP, ONLINE_DUMP, PARTICLE
from keyload.workspace import new_output_folder

CANDIDATE_KEYS = (
    ["part_id"],
    ["time"],
    ["subdom", "family"],
    ["part_id", "time"],
    ["subdom", "family", "time"],
)
CANDIDATE_PARTITION_COLUMNS = ("part_id", "subdom", "family")


def approx_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality (partition or row count) of each candidate key, to size a table before loading."""
    return sketches.estimate_key_counts(
        dataset.read_dump_records(spark, sf_dir, BULK_DUMP), CANDIDATE_KEYS
    )


def approx_token_splits(
    spark: SparkSession, sf_dir: str, n_splits: int = 16
) -> DataFrame:
    """Estimate token boundaries that split the raw dumps evenly across bulk writers."""
    records = dataset.read_dump_records(spark, sf_dir, BULK_DUMP)
    return sketches.estimate_token_splits(records, PARTICLE.partition_key, n_splits)


def approx_hot_partitions(
    spark: SparkSession, sf_dir: str, min_share: float = 0.01
) -> DataFrame:
    """The values that would become hot partitions under each candidate partition key."""
    records = dataset.read_dump_records(spark, sf_dir, BULK_DUMP)
    return sketches.estimate_heavy_hitters(
        records, CANDIDATE_PARTITION_COLUMNS, min_share, value_type="bigint"
    )


def approx_file_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of dumps with high key overlap, such as reruns and partial resends."""
    return find_similar_files(dataset.dump_lines(spark, sf_dir), BULK_DUMP)


def approx_new_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check dump keys against a saved Bloom filter of stored keys, so definitely new rows can skip the merge."""
    folder = f"{new_output_folder(spark, 'approx_new_keys')}/key_filter"
    bloom_filter = KeyBloomFilter.build(
        dataset.read_stored_rows(spark, sf_dir), PARTICLE.key, folder
    )
    return bloom_filter.screen(dataset.read_dump_records(spark, sf_dir, ONLINE_DUMP))
