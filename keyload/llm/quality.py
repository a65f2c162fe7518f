"""A quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Runs of punctuation and of line breaks are treated as words. In addition to word n-grams, the features include n-grams
of word *shapes* (case, length, and whether the word repeats one of the last two), which generalise to unseen words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from keyload.llm.arrays import mix64, find_run_offsets, hash_windows, find_window_starts
from keyload.llm.frames import sliced_udf, iter_slices, text_of
from keyload.llm.training import take_bounded_sample, train_in_shards
from keyload.llm.words import (
    TokenizedTexts,
    build_byte_class_table,
    distinct,
    hash_strings,
)
from keyload.workspace import materialize

WORD_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"[\n\r]", rb"\S")
CASE_PREDICATES = (
    "utf8_is_lower",
    "utf8_is_upper",
    "utf8_is_title",
    "utf8_is_digit",
    "utf8_is_alnum",
)
SHARD_ROWS = 2_000
PASSES_PER_EPOCH = 3


@dataclass(frozen=True)
class HashedNgrams:
    """Vectorise texts as sparse unit vectors over ``2 ** bits`` features. Feature 0 is the intercept, always 1."""

    longest: int = 2
    bits: int = 18

    def vectors(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, feature index and value of each non-zero entry (COO format), sorted by row."""
        words = TokenizedTexts(texts, WORD_CLASSES)
        packed_keys = [np.arange(len(texts)) << self.bits]
        for token_hashes in _hash_words_and_shapes(words):
            for length in range(1, self.longest + 1):
                starts = find_window_starts(words.owners, length)
                buckets = (
                    hash_windows(token_hashes, length)[starts] >> (64 - self.bits)
                ).view(np.int64)
                packed_keys.append(
                    words.owners[starts] << self.bits | np.maximum(buckets, 1)
                )
        packed_keys = np.sort(np.concatenate(packed_keys))
        run_offsets = find_run_offsets(packed_keys)
        packed_keys = packed_keys[run_offsets[:-1]]
        counts = np.diff(run_offsets)
        rows = packed_keys >> self.bits
        features = packed_keys & ((1 << self.bits) - 1)
        return (
            rows,
            features,
            np.where(
                features == 0, 1.0, np.sqrt(counts / np.bincount(rows, counts)[rows])
            ),
        )


def _hash_words_and_shapes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, codes = distinct(words.strings())
    shapes = np.minimum(pc.utf8_length(vocabulary).to_numpy(), 4).astype(np.uint64)
    for predicate in CASE_PREDICATES:
        shapes = shapes << 1 | pc.call_function(predicate, [vocabulary]).to_numpy(
            zero_copy_only=False
        )
    shapes = shapes[codes]
    for lag in (1, 2):
        shapes <<= 1
        shapes[lag:] |= (codes[lag:] == codes[:-lag]) & (
            words.owners[lag:] == words.owners[:-lag]
        )
    return hash_strings(vocabulary)[codes], mix64(shapes)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with per-feature learning rates (McMahan et al., "Ad Click Prediction", 2013).

    The state holds two accumulators per feature: the adjusted gradient sum and the sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(grad_sums) * np.maximum(
            np.abs(grad_sums) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        grad_sums, grad_sq_sums = state[:, features]
        weights = self.weights(grad_sums, grad_sq_sums)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_sums = grad_sq_sums + gradient**2
        state[:, features] = (
            grad_sums
            + gradient
            - weights * (np.sqrt(new_sq_sums) - np.sqrt(grad_sq_sums)) / self.alpha,
            new_sq_sums,
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model with one weight per hashed feature, so its size is independent of the corpus."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null and empty texts get the intercept's score."""
        return sliced_udf(self._dot_products, "double")(text_of(text))

    def _dot_products(self, texts: pa.Array) -> pa.Array:
        rows, features, values = self.ngrams.vectors(texts)
        return pa.array(_sigmoid(np.bincount(rows, self.weights[features] * values)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 16_000,
    epochs: int = 2,
    ngrams: HashedNgrams = HashedNgrams(),
    rule: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train on the full texts of at most ``max_examples`` rows of ``labels``, where 1 is high quality and 0 is low.

    Rows with a null key, any other label or no matching document are ignored, and duplicates count once. If several
    documents share a key, the label applies to the text that sorts last. With no training examples, the model scores
    every text 0.5. Only the sampled labels are broadcast; ``docs`` is scanned once and not shuffled.
    """
    valid_labels = labels.filter(col(key).isNotNull() & col(label).isin(0, 1))
    keyed_labels = valid_labels.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    )
    sampled_labels = broadcast(take_bounded_sample(keyed_labels, max_examples))
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    examples = (
        texts.join(sampled_labels, "key")
        .groupBy("key", "label")
        .agg(F.max(text_of("text")).alias("text"))
    )
    train_df = materialize(examples.select("text", "label").distinct())
    initial_state = np.zeros((2, 1 << ngrams.bits), np.float32)
    state = train_in_shards(
        train_df, initial_state, partial(_train_shard, ngrams, rule), epochs, SHARD_ROWS
    )
    return QualityModel(ngrams, rule.weights(*state))


def _train_shard(
    ngrams: HashedNgrams,
    rule: FtrlOptimizer,
    shard: pa.Table,
    state: np.ndarray,
    random: np.random.Generator,
) -> None:
    vectors, labels = [], shard["label"].to_pylist()
    for row_slice in iter_slices(shard["text"]):
        rows, features, values = ngrams.vectors(shard["text"][row_slice])
        vectors += [
            (features[start:end], values[start:end])
            for start, end in pairwise(find_run_offsets(rows))
        ]
    for _ in range(PASSES_PER_EPOCH):
        for row in random.permutation(len(labels)):
            rule.update(state, *vectors[row], labels[row])


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose quality score is greater than or equal to ``threshold``.

    Texts are never truncated, and null text is scored as an empty string. Duplicate rows get the same score, all
    columns are preserved regardless of name, and empty input produces empty output.
    """
    return docs.filter(model.score(text) >= threshold)
