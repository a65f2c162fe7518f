"""Test every job on tables with nulls in each column, duplicate rows, and conflicting column names."""

from __future__ import annotations

import pytest

from keyload.llm import queries
from keyload.workspace import create_small_df
from tests.llm.texts import add_conflicting_columns, generate_text
from tests.support import collect_sorted_rows

TEXT = generate_text(1, 30)
DOCUMENTS = [
    (1, TEXT, "aa"),
    (2, None, "aa"),
    (3, "", None),
    *[(4, TEXT, "aa")] * 2,
    (None, TEXT, "aa"),
]
TABLES = {
    "documents": (DOCUMENTS, "doc_id bigint, text string, lang string"),
    "labels": (
        [(1, 1), (2, None), (None, 0), (4, 1), (4, 1)],
        "doc_id bigint, quality int",
    ),
    "benchmark": (
        [(7, TEXT), (7, TEXT), (None, TEXT), (8, None)],
        "item_id bigint, text string",
    ),
    "embeddings": (
        [*[(0, [1.0])] * 2, (50, None), (None, [2.0]), (1, [3.0])],
        "vec_id bigint, embedding array<float>",
    ),
}
OUTPUT_NAMES = (
    "cut",
    "decoded",
    "held_out",
    "language",
    "n_tokens",
    "overlap",
    "rank",
    "secrets",
    "token_ids",
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, (rows, schema) in TABLES.items():
        add_conflicting_columns(
            create_small_df(spark, rows, schema), *OUTPUT_NAMES
        ).coalesce(1).write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "name", "expected"),
    [
        (queries.simhash_groups, "component_id", [1, 1, 2, 2, 1, 1]),
        (queries.secret_report, "spans", [""] * 6),
        (
            queries.language_predictions,
            "lang_pred",
            ["aa", "aa", "und", "und", "aa", "aa"],
        ),
        (queries.contamination_report, "n_items", [1, 1, 0, 0, 1, 1]),
        (queries.license_report, "notices", [""] * 6),
        (queries.repeat_removal_report, "n_removed", [0, 0, 0, 0, 30, 30]),
        (queries.piece_round_trip, "round_trip", [True] * 6),
        (queries.quality_scores, "predicted", [1] * 6),
        (
            queries.token_count_report,
            "n_bytes",
            [len(TEXT), len(TEXT), 0, 0, len(TEXT), len(TEXT)],
        ),
    ],
)
def test_returns_one_row_per_document(spark, odd_dir, job, name, expected):
    assert collect_sorted_rows(job(spark, odd_dir)["doc_id", name]) == list(
        zip([None, 1, 2, 3, 4, 4], expected)
    )


def test_searches_only_valid_embeddings(spark, odd_dir):
    assert collect_sorted_rows(queries.similar_embeddings(spark, odd_dir)) == [
        (0, 1, 1, 1.0, 1.0)
    ]
