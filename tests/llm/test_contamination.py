from __future__ import annotations

import random
import re

import pytest

from keyload.llm import queries, queries_sql
from keyload.llm.contamination import drop_contaminated, with_benchmark_overlap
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
from tests.support import assert_same_rows, plan_of, collect_sorted_rows, run_sql

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(
    text: str | None, items: list[tuple], window_size: int
) -> tuple[int, list[int], list[str]]:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in items
        if split_words(item_text)
    ):
        for window in (
            item_words[i : i + window_size]
            for i in range(max(len(item_words) - window_size, 0) + 1)
        ):
            for start in (
                i for i in range(len(words)) if words[i : i + len(window)] == window
            ):
                matched_positions.update(range(start, start + len(window)))
                item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("max_item_bytes", [1 << 20, 150])
def test_single_and_multi_scan_overlap_match_brute_force(spark, max_item_bytes):
    rng = random.Random(5)
    items = [
        (i % 12, generate_text(100 + i, rng.randint(3, 9), vocabulary=5))
        for i in range(15)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (None, "two words"),
        (23, "w1 w1"),
        (23, "w1 w1"),
    ]
    texts = [
        *ODD_TEXTS,
        *(generate_text(seed, rng.randint(0, 250), vocabulary=6) for seed in range(40)),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df_from_texts(spark, texts), "overlap"
    )
    benchmark_df = add_conflicting_columns(create_small_df(spark, items, ITEMS_SCHEMA))
    result_df = with_benchmark_overlap(
        docs_df, benchmark_df, window_words=4, max_item_bytes=max_item_bytes
    )
    assert result_df.columns == docs_df.columns and preserves_conflicting_columns(
        result_df
    )
    for text, overlap in zip(texts, column(result_df, "overlap"), strict=True):
        matched_positions = [
            position
            for span in overlap.spans
            for position in range(span.first_word, span.end_word)
        ]
        assert (
            overlap.n_words,
            matched_positions,
            overlap.item_ids,
        ) == reference_overlap(text, items, 4) and overlap.n_hit == len(
            matched_positions
        )
        for first_word, end_word, start, end in overlap.spans:
            assert (
                split_words(text[start:end]) == split_words(text)[first_word:end_word]
            )


def test_question_and_answer_matches_report_original_offsets(spark):
    benchmark_df = spark.sql(
        "SELECT 'q1' AS id, \"What is the café's name?\" AS question, 'Le Dôme' AS answer"
    )
    text = "😀 … WHAT   is the\ncafé’s; what IS -- the café's NAME? le Dôme!"
    docs_df = create_documents_df_from_texts(spark, [text])
    result_df = with_benchmark_overlap(
        docs_df, benchmark_df, item_key="id", item_texts=["question", "answer"]
    )
    (overlap,) = column(result_df, "overlap")
    assert [text[span.start : span.end] for span in overlap.spans] == [
        "what IS -- the café's NAME? le Dôme"
    ]
    assert overlap.item_ids == ["q1"] and "Exchange" not in plan_of(result_df)


def test_drops_only_contaminated_rows(spark):
    item_text = "alpha beta gamma"
    clean_rows = [
        (None, "alpha beta"),
        (1, "gamma"),
        (1, "gamma"),
        (2, None),
        (3, LONG_TEXT),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, (None, item_text), (4, f"{LONG_TEXT} {item_text}")]
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(
                docs_df, create_small_df(spark, [(1, item_text)], ITEMS_SCHEMA)
            )
        )
        == clean_rows
    )
    assert (
        drop_contaminated(docs_df, create_small_df(spark, [], ITEMS_SCHEMA)).count()
        == 7
    )
    assert drop_contaminated(
        create_documents_df_from_texts(spark, []),
        create_small_df(spark, [(1, item_text)], ITEMS_SCHEMA),
    ).isEmpty()


def test_contamination_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.CONTAMINATION_REPORT)
    assert_same_rows(queries.contamination_report(spark, sample_dir), expected)
