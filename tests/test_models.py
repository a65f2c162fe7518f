"""Evaluate the trained models on held-out data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyload.models.columns import ColumnClassifier
from keyload.models.plausibility import PlausibilityModel
from keyload.queries import audits, dataset, requests
from keyload.queries.dataset import MOTION, ONLINE_DUMP, PARTICLE
from keyload.queries.requests_sql import DECLARED_FIELDS
from keyload.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    session_settings,
)

MEASUREMENT_COLUMNS = (*MOTION, "par_type", "subdom", "family")


def test_classifies_every_field_of_files_with_enough_lines(spark, data_dir):
    predictions_df = requests.learn_column_binding(spark, data_dir)
    assert_same_rows(
        predictions_df.select("file_id", "field_no", "declared_column"),
        run_sql(data_dir, DECLARED_FIELDS),
    )
    assert all(
        row.predicted_column in PARTICLE.columns and 0 <= row.confidence <= 1
        for row in predictions_df.collect()
    )


def test_column_predictions_are_accurate_and_deterministic(spark, sample_dir):
    predictions = collect_sorted_rows(requests.learn_column_binding(spark, sample_dir))
    assert sum(
        declared == predicted for _, _, declared, predicted, _ in predictions
    ) > 0.85 * len(predictions)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert (
            collect_sorted_rows(requests.learn_column_binding(spark, sample_dir))
            == predictions
        )


def test_saved_column_classifier_predicts_from_values_only(spark, tmp_path):
    training_df = spark.range(1, 200).selectExpr(
        "id * 1000 AS code", "-id / 997 AS level", "'label' AS name"
    )
    ColumnClassifier.learn(training_df, f"{tmp_path}/model")
    fields = {
        1: ["-0.11133400200601", "-1.1033099297893681e-2", "oops"],
        2: ["", "b", "7"],
        3: ["150000", "+88000"],
    }
    cells_df = create_small_df(
        spark,
        [(field, text) for field in fields for text in fields[field]],
        "field int, text string",
    )
    predictions_df = ColumnClassifier.open(spark, f"{tmp_path}/model").predict(
        cells_df, ["field"], "text"
    )
    assert collect_sorted_rows(predictions_df.select("field", "predicted_column")) == [
        (1, "level"),
        (2, "name"),
        (3, "code"),
    ]


@pytest.fixture(scope="module")
def model_and_held_out(
    spark, sample_dir, tmp_path_factory
) -> tuple[PlausibilityModel, DataFrame]:
    stored_df = dataset.read_stored_rows(spark, sample_dir)
    path = f"{tmp_path_factory.mktemp('model')}/model.json"
    PlausibilityModel.learn(
        stored_df.filter("part_id % 2 = 0"), MEASUREMENT_COLUMNS
    ).save(spark, path)
    is_valid = " AND ".join(f"abs({name}) < 1000" for name in MEASUREMENT_COLUMNS)
    return PlausibilityModel.open(spark, path), stored_df.filter(
        f"part_id % 2 = 1 AND {is_valid}"
    ).select(*MEASUREMENT_COLUMNS)


@pytest.mark.parametrize(
    ("spoiled", "cause"),
    [
        ({name: f"{name} * 1000" for name in MOTION[:3]}, "other_units"),
        (dict(zip(MOTION, MOTION[3:] + MOTION[:3])), "misplaced_fields"),
        (
            dict(zip(MEASUREMENT_COLUMNS[1:], [*MEASUREMENT_COLUMNS[2:], "0"])),
            "misplaced_fields",
        ),
        ({"xvelo": "double('NaN')"}, "not_finite"),
        ({"subdom": "subdom + 50000"}, "out_of_range"),
    ],
)
def test_corrupted_records_are_flagged_with_likely_cause(
    model_and_held_out, spoiled, cause
):
    # The corruption is synthetic, injected for this test.
    model, held_out_df = model_and_held_out
    flagged_df = model.flag(
        held_out_df.withColumns({name: F.expr(expr) for name, expr in spoiled.items()})
    )
    cause_counts = dict(flagged_df.groupBy("likely_cause").count().collect())
    n_records = held_out_df.count()
    assert (
        sum(cause_counts.values()) == n_records
        and cause_counts[cause] > 0.9 * n_records
    )


def test_false_positive_rate_is_low_on_valid_records(model_and_held_out):
    model, held_out_df = model_and_held_out
    assert model.flag(held_out_df).count() < 0.001 * held_out_df.count()


def test_training_handles_constant_and_all_null_columns(spark):
    model = PlausibilityModel.learn(
        create_small_df(spark, [(2.0, None)] * 3, "a double, b double"), ["a", "b"]
    )
    records_df = create_small_df(
        spark, [(3.0, 1e300), (2e3, 0.0), (2.0, -math.inf)], "a double, b double"
    )
    flagged_df = model.flag(records_df).select("suspect_columns", "likely_cause")
    assert collect_sorted_rows(flagged_df) == [
        (["a"], "other_units"),
        (["b"], "not_finite"),
    ]


def test_few_dump_records_are_flagged(spark, sample_dir):
    cause_counts = dict(
        audits.flag_implausible_records(spark, sample_dir)
        .groupBy("likely_cause")
        .count()
        .collect()
    )
    assert {"other_units", "misplaced_fields", "not_finite"} <= set(cause_counts)
    assert (
        sum(cause_counts.values())
        < 0.01 * dataset.read_dump_records(spark, sample_dir, ONLINE_DUMP).count()
    )
