"""Queries that process load requests. Each request contains a small file and its parsing options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyload.jobs.dispatch import Dispatcher
from keyload.jobs.requests import merge_requests, run_requests
from keyload.models.columns import ColumnClassifier
from keyload.operators.inference import suggest_formats
from keyload.queries import dataset
from keyload.queries.dataset import PARTICLE
from keyload.sinks.batches import Sender
from keyload.sinks.stores import FolderSink
from keyload.sources import requests
from keyload.workspace import new_output_folder

MIN_LINES_TO_JUDGE = 3


def _read_load_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dataset.read_table(spark, sf_dir, "load_requests")


def check_load_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each request against the catalog before loading, and return ``ok`` or the rejection reason."""
    validated_df = requests.validate_requests(
        _read_load_requests(spark, sf_dir), dataset.catalog(spark, sf_dir)
    )
    return requests.deduplicate_requests(validated_df.select("file_id", "verdict"))


def scan_separator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each request's file into raw fields, handling differing separators and line endings."""
    lines_df = requests.split_request_lines(
        requests.get_readable_requests(_read_load_requests(spark, sf_dir))
    )
    return lines_df.select("file_id", "line_no", "fields")


def suggest_separator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requests that declare the wrong separator or reader, and suggest the one that parses the most lines."""
    return suggest_formats(
        requests.get_runnable_requests(
            _read_load_requests(spark, sf_dir), dataset.catalog(spark, sf_dir)
        )
    )


def bind_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode files with differing column orders into one row per raw field, labelled with its target column."""
    runnable_df = requests.get_runnable_requests(
        _read_load_requests(spark, sf_dir), dataset.catalog(spark, sf_dir)
    )
    return requests.explode_request_cells(runnable_df).drop("field_no")


def run_load_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all requests into new tables, and return control totals for every column written."""
    output_dir = new_output_folder(spark, "run_load_requests")
    results = run_requests(
        _read_load_requests(spark, sf_dir),
        dataset.catalog(spark, sf_dir),
        output_dir,
        f"{output_dir}/report",
    )
    return results.control_totals()


def send_load_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast request rows to their catalog types and send them to their owning nodes; return the received values."""
    output_dir = new_output_folder(spark, "send_load_requests")
    ring = dataset.read_current_ring(spark, sf_dir)
    sink = FolderSink(f"{output_dir}/nodes")
    sender = Sender(
        sink, writers=spark.sparkContext.defaultParallelism, batch_size=1024
    )
    dispatcher = Dispatcher(
        spark, dataset.catalog(spark, sf_dir), ring, sender, f"{output_dir}/log"
    )
    dispatcher.send(_read_load_requests(spark, sf_dir))
    return dispatcher.received_cells(sink)


def upsert_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the requests that target the stored table, resolving conflicts with per-column last-write-wins."""
    table = dataset.copy_stored_table(spark, sf_dir, "upsert_merge")
    return merge_requests(
        _read_load_requests(spark, sf_dir), dataset.catalog(spark, sf_dir), table
    ).read()


def learn_column_binding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each field's column from its values alone.

    A high-confidence prediction that differs from the declared column indicates an incorrect column mapping.
    """
    model_dir = f"{new_output_folder(spark, 'learn_column_binding')}/model"
    model = ColumnClassifier.learn(dataset.read_stored_rows(spark, sf_dir), model_dir)
    particle_requests_df = _read_load_requests(spark, sf_dir).filter(
        col("target_table") == PARTICLE.name
    )
    cells_df = requests.explode_request_cells(
        requests.get_runnable_requests(
            particle_requests_df, dataset.catalog(spark, sf_dir)
        )
    )
    predictions_df = model.predict(
        cells_df, ["file_id", "field_no", "column_name"], "field_text"
    )
    eligible_df = predictions_df.filter(col("n_values") >= MIN_LINES_TO_JUDGE).drop(
        "n_values"
    )
    return eligible_df.withColumnRenamed("column_name", "declared_column")
