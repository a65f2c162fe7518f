from __future__ import annotations

import random
import re

import pytest

from keyload.llm import queries, queries_sql
from keyload.llm.substrings import find_shared_passages, with_repeats_removed
from tests.llm.texts import (
    LONG_TEXT,
    ODD_TEXTS,
    add_conflicting_columns,
    column,
    create_documents_df,
    create_documents_df_from_texts,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_removal(
    rows: list[tuple], window_words: int
) -> dict[tuple, list[str]]:
    def get_ngrams(text: str | None) -> list[tuple]:
        return list(
            zip(*(split_words(text)[offset:] for offset in range(window_words)))
        )

    retained_words = {}
    for doc_id, text in rows:
        earlier_ngrams = {
            ngram
            for other_id, other_text in rows
            if None not in (doc_id, other_id) and other_id < doc_id
            for ngram in get_ngrams(other_text)
        }
        removed_positions = {
            start + offset
            for start, ngram in enumerate(get_ngrams(text))
            if ngram in earlier_ngrams
            for offset in range(window_words)
        }
        retained_words[doc_id, text] = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
    return retained_words


@pytest.mark.parametrize(
    ("size", "first_words", "broadcast_bytes"),
    [(13, 4, 1 << 20), (5, 1, 0), (1, 4, 1 << 20)],
)
def test_window_doubling_matches_brute_force_removal(
    spark, monkeypatch, size, first_words, broadcast_bytes
):
    monkeypatch.setattr("keyload.operators.skew.MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(6)
    boilerplate = "é\t" + generate_text(7, 20)
    texts = [
        generate_text(seed, rng.randint(0, 120), vocabulary=2)
        + f"\n{boilerplate}" * (seed % 3)
        for seed in range(45)
    ]
    rows = [
        (rng.randint(-20, 20), text)
        for text in [*ODD_TEXTS, *texts, *texts[:5], "x " * 40, "x " * 13, "x " * 12]
    ]
    rows += [rows[20], (None, texts[1]), (2**63 - 1, texts[2])]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "cut")
    expected = reference_substring_removal(rows, size)
    deduplicated_df = with_repeats_removed(
        docs_df,
        window_words=size,
        first_words=first_words,
        max_block_bytes=6000,
        output="cut",
    )
    actual_rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and len(actual_rows) == len(rows)
    for row in actual_rows:
        expected_words = expected[row.doc_id, row.text]
        original_words = split_words(row.text)
        assert split_words(row.cut.text) == expected_words
        assert (row.cut.n_words, row.cut.n_removed) == (
            len(original_words),
            len(original_words) - len(expected_words),
        )
        assert (
            sum(len(split_words(row.text[start:end])) for start, end in row.cut.removed)
            == row.cut.n_removed
        )
        assert row.block == row.variant == "mine"


def test_removes_repeats_of_long_text_and_preserves_formatting(spark):
    suffix = " ".join(LONG_TEXT.split()[-13:])
    texts = [LONG_TEXT, f"Keep\tthis:\n{suffix}\nand  this. ", LONG_TEXT]
    deduplicated_texts = column(
        with_repeats_removed(create_documents_df_from_texts(spark, texts)),
        "deduplicated.text",
    )
    assert deduplicated_texts == [LONG_TEXT, "Keep\tthis:\nand  this. ", ""]


def test_heavily_duplicated_row_is_searched_once(spark):
    first = generate_text(1, 9)
    second = generate_text(2, 9)
    docs_df = create_documents_df(
        spark, [(1, first), *[(2, first)] * 100, (2, second), (3, second)]
    )
    deduplicated_df = with_repeats_removed(docs_df, window_words=4, output="cut")
    assert collect_sorted_rows(deduplicated_df["doc_id", "cut.n_removed"]) == [
        (1, 0),
        (2, 0),
        *[(2, 9)] * 100,
        (3, 9),
    ]
    assert collect_sorted_rows(find_shared_passages(docs_df)) == [
        (doc_id, 8, 0, 9) for doc_id in (1, 2, 3)
    ]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_removes_nothing_from_empty_or_short_input(spark, texts):
    assert column(
        with_repeats_removed(create_documents_df_from_texts(spark, texts)),
        "deduplicated.n_removed",
    ) == [0] * len(texts)


def test_window_length_doubles_until_no_candidates_remain(spark):
    long_passage = generate_text(1, 40)
    short_passage = generate_text(2, 9)
    docs_df = create_documents_df_from_texts(
        spark,
        [
            f"{long_passage} a {short_passage}",
            f"b c {long_passage}",
            f"{short_passage} d",
            generate_text(3, 60),
        ],
    )
    expected = [
        (doc_id, length, start, start + 40)
        for doc_id, start in [(0, 0), (1, 2)]
        for length in (8, 16, 32)
    ]
    assert collect_sorted_rows(find_shared_passages(docs_df)) == sorted(
        [*expected, (0, 8, 41, 50), (2, 8, 0, 9)]
    )
    assert find_shared_passages(create_documents_df_from_texts(spark, [])).isEmpty()


def test_repeat_removal_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.REPEAT_REMOVAL_REPORT)
    assert_same_rows(queries.repeat_removal_report(spark, sample_dir), expected)
