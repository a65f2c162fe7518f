"""Turn raw documents into token ids for training: filter by quality, deduplicate, decontaminate, redact, tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
preserve the input schema, so null values and extra columns of any name pass through unchanged.
Texts are never truncated, and null text is treated as empty. Duplicate rows are processed identically, except
that deduplication keeps only one of them. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from keyload.llm.contamination import drop_contaminated
from keyload.llm.pieces import PieceModel, encode_pieces
from keyload.llm.quality import fit_quality_model, filter_by_quality_score
from keyload.llm.queries import (
    BENCHMARK_WINDOW_WORDS,
    MAX_BIT_DISTANCE,
    PIECE_MODEL,
    SHINGLE_WORDS,
    read_table,
    get_tokenizer_path,
)
from keyload.llm.secret_scan import redact_secrets
from keyload.llm.simhash import drop_near_duplicates
from keyload.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop documents scoring below 0.5. Null text counts as empty."""
    return filter_by_quality_score(
        docs,
        fit_quality_model(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        window_words=BENCHMARK_WINDOW_WORDS,
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, keeping every document. Null text stays null."""
    return redact_secrets(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and token count. Null or empty text produces no tokens."""
    encoded_df = encode_pieces(docs, PieceModel(get_tokenizer_path(PIECE_MODEL)))
    return encoded_df.select(
        "doc_id", size("token_ids").cast("bigint").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
