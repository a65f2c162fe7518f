from __future__ import annotations

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from keyload.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from keyload.workspace import materialize, create_small_df
from tests.llm.texts import (
    LONG_TEXT,
    ODD_TEXTS,
    add_conflicting_columns,
    preserves_conflicting_columns,
)


def test_pipeline_filters_or_redacts_injected_documents_and_keeps_most_others(
    spark, sample_dir, tmp_path
):
    table_names = "documents", "labels", "benchmark"
    docs_df, labels_df, benchmark_df = (
        read_table(spark, sample_dir, name) for name in table_names
    )
    high_quality_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND n_chars > 1500 AND NOT text RLIKE '[0-9=]'"
    )
    first, second, third, fourth = (
        " ".join(row.text.split(" ")[::-1])
        for row in high_quality_df.orderBy("doc_id").take(4)
    )
    # The low-quality text and the password are synthetic test data.
    injected_texts = {
        -1: first.upper().replace(" ", "!! "),
        -3: second,
        -2: second.replace(" ", "  "),
        -4: f"{third} {benchmark_df.first().text}",
        -5: f'{fourth} db_pwd = "t0p!S3cr3t#9"',
    }
    injected_df = create_small_df(
        spark,
        [
            (doc_id, text, "en", None, len(text))
            for doc_id, text in injected_texts.items()
        ],
        docs_df.schema,
    )
    for name, df in {
        "documents": docs_df.union(injected_df),
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    token_ids_by_doc = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    processor = SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL)))
    retained_texts = {
        doc_id: processor.decode(token_ids_by_doc[doc_id])
        for doc_id in injected_texts
        if doc_id in token_ids_by_doc
    }
    assert retained_texts == {-3: second, -5: f'{fourth} db_pwd = "[REDACTED]"'}
    assert 0.7 < len(token_ids_by_doc) / docs_df.count() < 0.85


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir):
    schema = read_table(spark, sample_dir, "documents").schema
    rows = [
        (i % 7 or None, text, None, None, None)
        for i, text in enumerate([*ODD_TEXTS, LONG_TEXT])
    ]
    docs_df = add_conflicting_columns(
        create_small_df(spark, rows + rows[:4], schema), "token_ids", "n_tokens"
    ).coalesce(2)
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, sample_dir))
        if name == "sentencepiece":
            assert result_df.count() == docs_df.count()
        else:
            assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
                result_df
            )
        assert stage(spark, docs_df.limit(0), sample_dir).isEmpty()
