from __future__ import annotations

import zlib

import numpy as np
import pytest

from keyload.llm import queries
from keyload.llm.quality import (
    FtrlOptimizer,
    fit_quality_model,
    filter_by_quality_score,
)
from keyload.llm.training import take_bounded_sample
from keyload.workspace import create_small_df
from tests.llm.texts import (
    LONG_TEXT,
    ODD_TEXTS,
    add_conflicting_columns,
    column,
    preserves_conflicting_columns,
    create_documents_df,
    create_documents_df_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text in upper case with excessive punctuation."""
    return generate_text(seed, 30).upper().replace(" ", "!!! ")


def test_ftrl_without_regularization_matches_adagrad():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0, l2=0)
    rng = np.random.default_rng(10)
    state = np.zeros((2, 3))
    weights = np.zeros(3)
    squared_gradient_sum = np.zeros(3)
    for features, label in zip(rng.normal(size=(20, 3)), rng.integers(2, size=20)):
        optimizer.update(state, np.arange(3), features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_gradient_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    assert (
        optimizer.weights(*state) == pytest.approx(weights)
        and not FtrlOptimizer(l1=100).weights(*state).any()
    )


def test_sharded_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("keyload.llm.quality.SHARD_ROWS", 30)
    docs_df = add_conflicting_columns(
        create_documents_df_from_texts(
            spark,
            [
                *(
                    generate_text(i, 30) if i % 2 else generate_low_quality_text(i)
                    for i in range(80)
                ),
                None,
            ],
        ),
        "quality",
    )
    label_rows = [
        *((i, i % 2) for i in range(81)),
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    labels_df = add_conflicting_columns(
        create_small_df(spark, label_rows, LABELS_SCHEMA), "text"
    )
    model = fit_quality_model(docs_df, labels_df)
    assert np.array_equal(
        model.weights,
        fit_quality_model(docs_df.repartition(5), labels_df.repartition(3)).weights,
    )

    high_quality_rows = [
        (None, generate_text(200, 30)),
        (1, generate_text(201, 30)),
        (1, generate_text(201, 30)),
        (2, LONG_TEXT),
    ]
    filtered_df = filter_by_quality_score(
        add_conflicting_columns(
            create_documents_df(
                spark, [*high_quality_rows, (3, generate_low_quality_text(202))]
            )
        ),
        model,
    )
    assert collect_sorted_rows(
        filtered_df.select("doc_id", "text")
    ) == high_quality_rows and preserves_conflicting_columns(filtered_df)
    scores = column(
        create_documents_df_from_texts(spark, ODD_TEXTS).withColumn(
            "score", model.score()
        ),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert filter_by_quality_score(
        create_documents_df_from_texts(spark, []), model
    ).isEmpty()


def test_model_fitted_without_labels_scores_one_half(spark):
    docs_df = create_documents_df_from_texts(spark, [None, "some text"])
    model = fit_quality_model(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert column(docs_df.withColumn("score", model.score()), "score") == [0.5, 0.5]


def test_duplicate_key_yields_one_training_example(spark):
    labels_df = create_small_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    other_rows = [(2, generate_low_quality_text(0))]
    texts = [generate_text(seed, 30) for seed in range(50)]
    duplicate_key_model = fit_quality_model(
        create_documents_df(
            spark, [*((1, text) for text in texts), (1, None), *other_rows]
        ),
        labels_df,
    )
    assert np.array_equal(
        duplicate_key_model.weights,
        fit_quality_model(
            create_documents_df(spark, [(1, max(texts)), *other_rows]), labels_df
        ).weights,
    )


def test_sample_is_bounded_and_deduplicated(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "if(id % 600 = 1, 'rare', 'usual') AS kind"
    )
    assert len(set(collect_sorted_rows(take_bounded_sample(df, 100)))) == 100
    assert collect_sorted_rows(
        take_bounded_sample(df, 100, per="kind").groupBy("kind").count()
    ) == [("rare", 5), ("usual", 100)]


def test_quality_scores_are_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    scored_rows = queries.quality_scores(spark, str(tmp_path)).collect()
    true_labels = dict(collect_sorted_rows(labels_df["doc_id", "quality"]))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored_rows)
    for label, min_recall in [(0, 0.9), (1, 0.98)]:
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > min_recall
