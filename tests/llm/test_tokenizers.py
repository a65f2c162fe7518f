"""Test both tokenizers against their reference implementations, ``sentencepiece`` and ``tokenizers``."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from keyload.llm import queries, token_counts
from keyload.llm.pieces import PieceModel, decode_pieces, encode_pieces
from keyload.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, get_tokenizer_path
from keyload.llm.transducer import WordBpe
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

TEXT_FRAGMENTS = [
    *"abeinrstvlmdS''  \n\t.,!1²é́\u0085\x1cİΣßж中😀▁<|>",
    "<|endoftext|>",
    "<s>",
    "</w>",
    "'re",
    "    ",
    "tion",
]
EDGE_CASE_TEXTS = [
    *(
        prefix + fragment * 700
        for prefix in ("", "b")
        for fragment in ("a", " ", "ha", "=", "'", "'l", "😀")
    ),
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 70))
        for seed in range(3000)
    ),
]


@pytest.fixture(scope="module")
def pieces() -> PieceModel:
    return PieceModel(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def bpe() -> WordBpe:
    return WordBpe.load(get_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def sample_texts(sample_dir) -> list[str]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def reference_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(COUNTING_TOKENIZER)))
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def write_modified_model(output_dir: Path, **trainer_settings: object) -> Path:
    model = ModelProto.FromString(get_tokenizer_path(PIECE_MODEL).read_bytes())
    model.trainer_spec.MergeFrom(TrainerSpec(**trainer_settings))
    for piece_id, piece in enumerate(model.pieces):
        # Use synthetic scores whose sums are exact in float32.
        piece.score = -1 - piece_id % 1021 / 64
    (output_dir / "altered.model").write_bytes(model.SerializeToString())
    return output_dir / "altered.model"


def test_viterbi_matches_sentencepiece_for_bpe_model(pieces, processor):
    assert pieces.encoder(pa.array(EDGE_CASE_TEXTS)).to_pylist() == processor.encode(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_viterbi_matches_sentencepiece_with_custom_scores_and_ties(
    tmp_path, sample_texts, model_type
):
    path = write_modified_model(tmp_path, model_type=model_type)
    texts = EDGE_CASE_TEXTS + sample_texts[:50]
    assert PieceModel(path).encoder(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(str(path)).encode(texts)


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(write_modified_model(tmp_path, byte_fallback=False))
    with pytest.raises(ValueError, match="word-end"):
        WordBpe.load(get_tokenizer_path("byte_bpe_50k.json"))


def test_edge_case_texts_round_trip(spark, pieces):
    texts = [*ODD_TEXTS, "  leading", LONG_TEXT]
    round_trip_df = decode_pieces(
        encode_pieces(
            add_conflicting_columns(
                create_documents_df_from_texts(spark, texts), "token_ids", "decoded"
            ),
            pieces,
        ),
        pieces,
    )
    assert column(round_trip_df, "decoded") == [
        text or "" for text in texts
    ] and preserves_conflicting_columns(round_trip_df)
    assert column(
        decode_pieces(
            encode_pieces(create_documents_df_from_texts(spark, [None]), pieces), pieces
        ),
        "decoded",
    ) == [""]
    assert decode_pieces(
        encode_pieces(create_documents_df_from_texts(spark, []), pieces), pieces
    ).isEmpty()


def test_decodes_special_null_and_out_of_range_ids(spark, pieces, processor):
    word_ids = processor.encode("word")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    valid_sequences = [
        [],
        [1, *word_ids, 2],
        [0, *word_ids],
        [lead_byte_id, *word_ids],
        [processor.piece_to_id("<0x20>"), *word_ids],
    ]
    token_ids_df = create_small_df(
        spark,
        enumerate([*valid_sequences, None, [None, -1, 10**6]]),
        "doc_id int, token_ids array<int>",
    )
    expected = [
        processor.decode(ids) or "" for ids in [*valid_sequences, [], [0, 0, 0]]
    ]
    assert column(decode_pieces(token_ids_df, pieces), "decoded") == expected


def test_piece_round_trip_matches_sentencepiece(
    spark, sample_dir, sample_texts, processor
):
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, ids in enumerate(processor.encode(sample_texts))
    ]
    assert collect_sorted_rows(queries.piece_round_trip(spark, sample_dir)) == expected


def test_transducer_counts_match_reference_tokenizer(bpe):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    unicode_texts = ["a".join(characters[start::97]) for start in range(9)]
    texts = [*EDGE_CASE_TEXTS, *unicode_texts, "<|ENDOFTEXT|>", "<|endoftext|≯"]
    assert token_counts.TokenCounter(bpe)(
        pa.array(texts)
    ).to_pylist() == reference_token_counts(texts)


def test_counts_are_independent_of_chunking_and_transition_table_size(bpe, monkeypatch):
    for name, value in {
        "CHUNK_CHARS": 8,
        "LOOKBACK_CHARS": 1,
        "CHUNKS_AT_ONCE": 100,
    }.items():
        monkeypatch.setattr(token_counts, name, value)
    monkeypatch.setattr("keyload.llm.transducer.TABLE_BITS", 8)
    assert token_counts.TokenCounter(bpe)(
        pa.array(EDGE_CASE_TEXTS[:300])
    ).to_pylist() == reference_token_counts(EDGE_CASE_TEXTS[:300])


def test_prefix_scan_matches_sequential_transitions():
    rng = np.random.default_rng(9)
    entry_states = rng.permuted(np.tile(np.arange(4), (37, 1)), axis=1)
    exit_states, emitted_counts = rng.integers(4, size=(2, 37, 4))
    state, expected_totals = entry_states[0, 0], [0]
    for chunk in range(37):
        entry_index = entry_states[chunk].tolist().index(state)
        state = exit_states[chunk, entry_index]
        expected_totals = [
            *expected_totals,
            expected_totals[-1] + emitted_counts[chunk, entry_index],
        ]
    actual_totals, final_state = token_counts.prefix_scan(
        entry_states, exit_states, emitted_counts
    )
    assert (actual_totals.tolist(), final_state) == (expected_totals[1:], state)


def test_counts_edge_case_texts_without_truncation(spark, bpe):
    texts = [*ODD_TEXTS, LONG_TEXT * 2]
    counts_df = token_counts.with_token_counts(
        add_conflicting_columns(
            create_documents_df_from_texts(spark, texts), "n_tokens"
        ),
        bpe,
    )
    assert column(counts_df, "n_tokens") == reference_token_counts(
        texts
    ) and preserves_conflicting_columns(counts_df)
    assert token_counts.with_token_counts(
        create_documents_df_from_texts(spark, []), bpe
    ).isEmpty()


def test_token_count_report_matches_reference_tokenizer(
    spark, sample_dir, sample_texts
):
    texts_with_counts = enumerate(
        zip(sample_texts, reference_token_counts(sample_texts))
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, (text, n_tokens) in texts_with_counts
    ]
    assert (
        collect_sorted_rows(queries.token_count_report(spark, sample_dir)) == expected
    )
