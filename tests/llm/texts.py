"""Small synthetic corpora and DataFrame helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyload.workspace import create_small_df

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É é ß İ 中文 😀",
    "nul\x00byte here",
    "12 34 ...",
    "one",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "digest",
    "fingerprint",
    "found",
    "id",
    "key",
    "label",
    "lines",
    "node",
    "order",
    "score",
    "size",
    "variant",
    "vector",
    "_salt",
    "with.dot",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


LONG_TEXT = generate_text(0, 250_000)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def create_documents_df_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Return ``df`` with extra columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_names)}
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {
        row[name] for row in df.drop("text").collect() for name in CONFLICTING_COLUMNS
    } == {"mine"}


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", name).collect(), key=lambda row: row[0]
        )
    ]
