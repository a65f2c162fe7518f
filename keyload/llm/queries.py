"""Predefined corpus jobs. Each takes a Spark session and the table directory, and reads its input tables in full.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Where an operator returns text or long arrays, the job reports
counts and SHA-256 digests instead, so that runs can be compared.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from keyload.llm.contamination import with_benchmark_overlap
from keyload.llm.frames import text_of
from keyload.llm.graph_search import find_neighbours_with_recall
from keyload.llm.language import fit_language_model, with_language
from keyload.llm.licenses import scan_licenses
from keyload.llm.neighbour_graph import build_graph
from keyload.llm.pieces import PieceModel, decode_pieces, encode_pieces
from keyload.llm.quality import fit_quality_model
from keyload.llm.secret_scan import BASE_PATTERNS, with_secrets
from keyload.llm.simhash import group_near_duplicates
from keyload.llm.substrings import with_repeats_removed
from keyload.llm.token_counts import with_token_counts
from keyload.llm.transducer import WordBpe

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
BENCHMARK_WINDOW_WORDS = 10
REPEAT_WINDOW_WORDS = 13
QUERY_EVERY, N_NEIGHBOURS = 50, 5
CONTEXT_TOKENS = 2048
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = group_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base pattern matches.

    A second digest covers the same matches, excluding the variable name at the start of each ``assign`` match.
    """
    findings = col("secrets.findings")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))

    def format_spans(matches: Column, start_field: str = "start") -> Column:
        spans = transform(
            matches,
            lambda finding: concat_ws(
                ":", finding["kind"], finding[start_field], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return with_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS), "secret_start"), 256).alias(
            "base_values_sha256"
        ),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's main language and count language switches, holding out a quarter from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    return with_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "greatest(size(language.spans) - 1, 0) AS n_switches",
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and how many benchmark items they match."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_overlap(
        docs, benchmark, window_words=BENCHMARK_WINDOW_WORDS
    ).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.item_ids)) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "overlap.n_hit > 0 AS contaminated",
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's canonical digest, its full-text licence match, and the licences named in its notices."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).withColumn(
        "notices", array_join("notices", ",")
    )


def repeat_removal_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words per document are removed as duplicates of earlier documents, and a digest of the rest."""
    deduplicated = with_repeats_removed(
        read_table(spark, sf_dir, "documents"),
        window_words=REPEAT_WINDOW_WORDS,
        output="cut",
    )
    remaining_words = trim(regexp_replace("cut.text", r"[\x09-\x0D]\s*| \s+", " "))
    return deduplicated.select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five cosine neighbours of every 50th embedding, excluding itself, with the measured recall."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return find_neighbours_with_recall(build_graph(embeddings), queries, k=N_NEIGHBOURS)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel(get_tokenizer_path(PIECE_MODEL))
    decoded = decode_pieces(
        encode_pieces(read_table(spark, sf_dir, "documents"), model), model
    )
    matches_original = col("decoded") == text_of("text")
    return decoded.select(
        "doc_id",
        expr("bigint(size(token_ids)) n_tokens"),
        "token_ids",
        matches_original.alias("round_trip"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out a third of the labels from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    bpe = WordBpe.load(get_tokenizer_path(COUNTING_TOKENIZER))
    counted = with_token_counts(read_table(spark, sf_dir, "documents"), bpe)
    n_bytes = octet_length(text_of("text")).cast("bigint")
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counted.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )
