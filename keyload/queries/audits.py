"""Data quality audits of the dumps and the stored table, and dry runs that preview a load's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyload.jobs import quality
from keyload.models.plausibility import PlausibilityModel
from keyload.operators import compare, files
from keyload.operators.profile import find_gaps
from keyload.operators.records import read_records, with_line_numbers
from keyload.queries import dataset
from keyload.queries.dataset import BULK_DUMP, DUMP_FIELDS, ONLINE_DUMP, PARTICLE
from keyload.workspace import new_output_folder

SOLVER_STEP = 0.005
MAX_STEP_DISTANCE = 0.0075


def load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the blank, rejected and valid lines, keys and particles in each dump, and log the elapsed time."""
    report = quality.report_files(
        dataset.dump_lines(spark, sf_dir),
        BULK_DUMP,
        new_output_folder(spark, "load_report"),
    )
    return report.rows.withColumnRenamed("n_partitions", "n_particles")


def validate_rows(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Quarantine every invalid dump line, with the rejection reason and the failing column."""
    quarantine_path = f"{new_output_folder(spark, 'validate_rows')}/quarantine"
    return quality.validate(
        spark, dataset.dump_lines(spark, sf_dir), BULK_DUMP, quarantine_path, strict
    )


def repair_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reparse rejected dump lines leniently and flag those that can be reloaded without overwriting newer data."""
    return quality.repair(
        spark,
        dataset.dump_lines(spark, sf_dir),
        BULK_DUMP,
        new_output_folder(spark, "repair_rejects"),
    )


def dedup_last_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the dumps by key (last write wins), with each key's write count and distinct version count."""
    return with_line_numbers(
        compare.count_versions(
            dataset.read_dump_records(spark, sf_dir, BULK_DUMP), PARTICLE
        )
    )


def arrival_order_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys that would end up with stale values if late-arriving files were loaded in arrival order."""
    records_df = read_records(
        dataset.dump_lines(spark, sf_dir), ONLINE_DUMP, "arrived_at"
    )
    return compare.find_stale_arrivals(records_df, PARTICLE, "arrived_at")


def load_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run a load of the dumps, returning the rows it would insert or update and the changed columns."""
    records_df = dataset.read_dump_records(spark, sf_dir, ONLINE_DUMP)
    return compare.build_change_feed(
        dataset.read_stored_rows(spark, sf_dir), records_df, PARTICLE
    )


def reconcile_token_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the stored table with the dumps by token range to find the ranges that need reloading."""
    records_df = dataset.read_dump_records(spark, sf_dir, ONLINE_DUMP)
    ring = dataset.read_current_ring(spark, sf_dir)
    return compare.reconcile_ranges(
        dataset.read_stored_rows(spark, sf_dir), records_df, PARTICLE, ring
    )


def trajectory_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in the stored trajectories, which indicate records lost by earlier loads."""
    return find_gaps(
        dataset.read_stored_rows(spark, sf_dir),
        ["part_id"],
        "time",
        SOLVER_STEP,
        MAX_STEP_DISTANCE,
    )


def flag_implausible_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag valid dump records that are outliers against the stored data, with the suspect columns and likely cause."""
    feature_columns = [name for name in DUMP_FIELDS if name != "part_id"]
    model = PlausibilityModel.learn(
        dataset.read_stored_rows(spark, sf_dir), feature_columns
    )
    model.save(
        spark, f"{new_output_folder(spark, 'flag_implausible_records')}/model.json"
    )
    return with_line_numbers(
        model.flag(dataset.read_dump_records(spark, sf_dir, ONLINE_DUMP))
    )


def duplicate_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dumps that were sent more than once. Loading only the kept copy of each gives the same table."""
    return files.find_duplicate_files(dataset.dump_lines(spark, sf_dir))


def superseded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each dump's keys that later dumps do not overwrite. A fully superseded dump can be archived without loading."""
    return files.count_surviving_keys(dataset.dump_lines(spark, sf_dir), BULK_DUMP)


def overlapping_file_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group dumps into connected components by shared keys. Each group can be loaded or reloaded independently."""
    return files.group_by_shared_keys(dataset.dump_lines(spark, sf_dir), BULK_DUMP)


def file_load_waves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule the dumps into the fewest waves of parallel loads that preserve last-write-wins for every key."""
    return files.schedule_waves(dataset.dump_lines(spark, sf_dir), ONLINE_DUMP)
