from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import DataFrame

from keyload.llm import queries
from keyload.llm.crf import CrfPosterior
from keyload.llm.language import LanguageModel, fit_language_model, with_language
from keyload.workspace import create_small_df
from tests.llm.texts import (
    LONG_TEXT,
    ODD_TEXTS,
    add_conflicting_columns,
    column,
    preserves_conflicting_columns,
    create_documents_df_from_texts,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def documents(spark, sample_dir) -> DataFrame:
    return queries.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(documents) -> LanguageModel:
    return fit_language_model(
        add_conflicting_columns(documents.filter("doc_id % 2 = 0")),
        docs_per_language=40,
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(4)
    scores = rng.normal(size=(3, 8))
    transitions = rng.normal(size=(3, 3))
    labels = rng.integers(3, size=8)
    marginals = np.zeros((3, 8))
    gradient = np.zeros((3, 3))
    for word_indices in (np.arange(5), np.arange(5, 6), np.arange(6, 8)):
        paths = list(product(range(3), repeat=len(word_indices)))
        weights = np.exp(
            [
                scores[path, word_indices].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, word_indices] += probability
            for transition in pairwise(path):
                gradient[transition] += probability
        for transition in pairwise(labels[word_indices]):
            gradient[transition] -= 1
    posterior = CrfPosterior(scores, transitions, np.array([5, 0, 1, 2]))
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.transition_gradient(labels) == pytest.approx(gradient)


def test_detects_language_switches_within_text(spark, documents, model):
    held_out_df = documents.filter("doc_id % 2 = 1 AND n_chars > 2000")
    passages = {
        lang: " ".join(text.split()[100:130])
        for lang, text in collect_sorted_rows(held_out_df.select("lang", "text"))
    }
    mixed_text = "😀 " + " ".join(passages.values())
    (spans,) = column(
        with_language(create_documents_df_from_texts(spark, [mixed_text]), model),
        "language.spans",
    )
    assert [span.lang for span in spans] == list(passages)
    assert (
        all(
            abs(span.start - mixed_text.index(passages[span.lang])) < 25
            for span in spans
        )
        and spans[0].start == 2
    )
    transitions = model.weights[:, -len(passages) :]
    assert (transitions.argmax(axis=1) == np.arange(len(passages))).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*ODD_TEXTS, "😀 €", "x" * 200_000, LONG_TEXT]
    tagged_df = with_language(
        add_conflicting_columns(
            create_documents_df_from_texts(spark, texts), "language"
        ),
        model,
    )
    for text, prediction in zip(texts, column(tagged_df, "language"), strict=True):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang in model.languages.to_pylist()
                and 0.25 <= prediction.score <= 1
                and prediction.spans
            )
        else:
            assert tuple(prediction) == ("und", 0, [])
    assert (
        preserves_conflicting_columns(tagged_df)
        and with_language(create_documents_df_from_texts(spark, []), model).isEmpty()
    )
    assert column(
        with_language(create_documents_df_from_texts(spark, [None]), model),
        "language.lang",
    ) == ["und"]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([("word", None), (None, "aa"), ("42", "aa")], "und"),
        ([("word", "aa")] * 3, "aa"),
    ],
)
def test_fit_handles_empty_or_minimal_training_data(spark, rows, expected):
    model = fit_language_model(create_small_df(spark, rows, "text string, lang string"))
    assert column(
        with_language(create_documents_df_from_texts(spark, ["any text"]), model),
        "language.lang",
    ) == [expected]


def test_language_predictions_are_accurate_without_label_leakage(
    spark, documents, tmp_path
):
    masked_df = documents.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang) AS lang"
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.language_predictions(spark, str(tmp_path)).collect()
    labels = dict(collect_sorted_rows(documents["doc_id", "lang"]))
    assert len(predictions) == len(labels) and {
        row.lang_pred for row in predictions
    } <= {*labels.values(), "und"}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
