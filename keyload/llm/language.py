"""Word-level language identification for code-switched text, using a conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon membership. Each training document has
a single language label, so training sequences are built by concatenating runs of words in random order. This creates
the language switches that the CRF needs to learn its transition weights.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from keyload.llm.arrays import (
    make_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
    make_struct_array,
    hash_windows,
    find_window_starts,
)
from keyload.llm.crf import CrfPosterior
from keyload.llm.frames import sliced_udf, iter_slices, text_of
from keyload.llm.training import take_bounded_sample, train_in_shards
from keyload.llm.words import (
    TokenizedTexts,
    build_byte_class_table,
    distinct,
    texts_to_buffers,
)
from keyload.workspace import materialize

UNDETERMINED = "und"
WORD_CLASSES = build_byte_class_table(rb"[A-Za-z\x80-\xff]")
WORD_PATTERN = r"[A-Za-z\P{ASCII}]+"
FEATURE_BITS = 16
LONGEST_NGRAM, LONGEST_AFFIX = 3, 4
SHARD_ROWS = 500
MEAN_RUN_WORDS = 24
BATCH_WORDS = 4096
LEARNING_RATE = 0.2
LANGUAGE_SCHEMA = "lang string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A CRF language identification model.

    ``weights`` has one row per language: a weight per hashed feature, then a transition weight per next language.
    ``lexicon`` maps each frequent ``word`` to ``listed_in``, a hash of the languages in which it is frequent.
    """

    languages: pa.Array
    lexicon: pa.Table
    weights: np.ndarray

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and hashed feature ids for a lower-case ``vocabulary``."""
        utf32 = texts_to_buffers(vocabulary)[0].tobytes().decode().encode("utf-32-le")
        char_hashes = mix64(np.frombuffer(utf32, "<u4").astype(np.uint64))
        word_lengths = pc.utf8_length(vocabulary).to_numpy()
        offsets = lengths_to_offsets(word_lengths)
        char_to_word = offsets_to_parent_indices(offsets)
        lexicon_hashes = (
            self.lexicon["listed_in"]
            .take(pc.index_in(vocabulary, self.lexicon["word"]))
            .fill_null(0)
        )
        feature_groups = [
            (np.arange(len(word_lengths)), lexicon_hashes.to_numpy().view(np.uint64))
        ]
        for length in range(1, LONGEST_AFFIX + 1):
            ngram_hashes = hash_windows(char_hashes, length)
            eligible_words = np.flatnonzero(word_lengths >= length)
            prefixes = ngram_hashes[offsets[eligible_words]]
            suffixes = ngram_hashes[offsets[eligible_words + 1] - length]
            feature_groups += [
                (eligible_words, mix64(prefixes + 1)),
                (eligible_words, mix64(suffixes + 2)),
            ]
            if length <= LONGEST_NGRAM:
                starts = find_window_starts(char_to_word, length)
                feature_groups.append((char_to_word[starts], ngram_hashes[starts]))
        word_indices, hashes = map(np.concatenate, zip(*feature_groups))
        return word_indices, (hashes >> (64 - FEATURE_BITS)).view(np.int64)

    def posterior(
        self,
        features: tuple[np.ndarray, np.ndarray],
        codes: np.ndarray,
        lengths: np.ndarray,
    ) -> CrfPosterior:
        """Return the CRF posterior for sequences of the given ``lengths``; ``codes`` are word indices as in ``features``."""
        word_indices, feature_ids = features
        scores = np.stack(
            [
                np.bincount(word_indices, weights[feature_ids])[codes]
                for weights in self.weights
            ]
        )
        return CrfPosterior(scores, self.weights[:, 1 << FEATURE_BITS :], lengths)


def _encode_alphabetic_words(
    words: TokenizedTexts,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the positions of words containing a letter, a lower-case vocabulary, and those words' indices into it."""
    cased_vocabulary, codes = distinct(words.strings())
    positions = np.flatnonzero(
        pc.match_substring_regex(cased_vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )[codes]
    )
    vocabulary, lowercase_codes = distinct(pc.utf8_lower(cased_vocabulary))
    return positions, vocabulary, lowercase_codes[codes[positions]]


def fit_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    docs_per_language: int = 1_000,
    lexicon_words: int = 2_000,
    epochs: int = 2,
) -> LanguageModel:
    """Train a model on the full text of up to ``docs_per_language`` distinct documents per language.

    Rows with a null label or no letters are ignored. Each language's lexicon holds its ``lexicon_words`` most
    frequent words in the sampled documents. Model size depends only on the number of languages.
    """
    labelled_df = docs.select(
        text_of(text).alias("text"), col(label).cast("string").alias("lang")
    )
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample_df = materialize(
        take_bounded_sample(valid_df, docs_per_language, per="lang")
    )
    languages = pa.array(
        sorted(lang for (lang,) in sample_df.select("lang").distinct().collect()),
        pa.string(),
    )
    weights = np.zeros(
        (len(languages), (1 << FEATURE_BITS) + len(languages)), np.float32
    )
    untrained = LanguageModel(
        languages, _build_lexicon(sample_df, lexicon_words), weights
    )
    return replace(
        untrained,
        weights=train_in_shards(
            sample_df, weights, partial(_train_shard, untrained), epochs, SHARD_ROWS
        ),
    )


def _build_lexicon(sample_df: DataFrame, n_words: int) -> pa.Table:
    words_df = sample_df.select(
        "lang", explode(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("word")
    )
    counts_df = (
        words_df.groupBy("lang", lower("word").alias("word"))
        .count()
        .filter("count > 1")
    )
    ranked_df = counts_df.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word")),
    )
    languages_hash = xxhash64(sort_array(collect_list("lang")))
    return (
        ranked_df.filter(col("rank") <= n_words)
        .groupBy("word")
        .agg(languages_hash.alias("listed_in"))
        .toArrow()
    )


def _train_shard(
    untrained: LanguageModel,
    shard: pa.Table,
    weights: np.ndarray,
    random: np.random.Generator,
) -> None:
    """Update ``weights`` in place with one AdaGrad pass on the conditional likelihood of shuffled word runs."""
    model = replace(untrained, weights=weights)
    squared_gradient_sum = np.ones_like(weights)
    for row_slice in iter_slices(shard["text"]):
        words = TokenizedTexts(shard["text"][row_slice], WORD_CLASSES)
        positions, vocabulary, codes = _encode_alphabetic_words(words)
        labels = pc.index_in(shard["lang"][row_slice], model.languages).to_numpy()[
            words.owners[positions]
        ]
        run_offsets = find_run_offsets(
            words.owners[positions],
            np.cumsum(random.random(len(positions)) < 1 / MEAN_RUN_WORDS),
        )
        run_order = random.permutation(len(run_offsets) - 1)
        word_order = ranges(run_offsets[run_order], np.diff(run_offsets)[run_order])
        for start in range(0, len(word_order), BATCH_WORDS):
            batch = word_order[start : start + BATCH_WORDS]
            gradient = compute_nll_gradient(
                model, vocabulary.take(codes[batch]), labels[batch]
            )
            squared_gradient_sum += gradient**2
            weights -= LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)


def compute_nll_gradient(
    model: LanguageModel, sequence: pa.Array, labels: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient for one labelled word sequence, in the shape of the weights."""
    vocabulary, codes = distinct(sequence)
    word_indices, feature_ids = features = model.features(vocabulary)
    posterior = model.posterior(features, codes, np.array([len(codes)]))
    residuals = posterior.marginals()
    residuals[labels, np.arange(len(labels))] -= 1
    feature_gradient = [
        np.bincount(
            feature_ids, np.bincount(codes, row)[word_indices], 1 << FEATURE_BITS
        )
        for row in residuals
    ]
    return np.hstack([feature_gradient, posterior.transition_gradient(labels)])


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct column with each text's dominant ``lang``, its expected fraction of words (``score``) and ``spans``.

    Every word is labelled, and a span is a run of consecutive words with the same most probable language. Ties are
    broken by the language that sorts first.

    Texts are never truncated. Null texts and texts with no letters get ``und`` with score 0 and no spans, as do all
    texts if the model had no training data. All rows are preserved, including duplicates, and so are all columns
    except an existing ``output`` column, which is replaced. Empty input produces empty output.
    """
    if not len(model.languages):
        return docs.withColumn(
            output,
            struct(lit(UNDETERMINED), lit(0), array()).cast(
                f"struct<{LANGUAGE_SCHEMA}>"
            ),
        )
    return docs.withColumn(
        output,
        sliced_udf(partial(_tag_languages, model), LANGUAGE_SCHEMA)(text_of(text)),
    )


def _tag_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, WORD_CLASSES)
    positions, vocabulary, codes = _encode_alphabetic_words(words)
    text_indices = words.owners[positions]
    lengths = np.bincount(text_indices, minlength=len(texts))
    marginals = model.posterior(model.features(vocabulary), codes, lengths).marginals()
    lang_fractions = np.stack(
        [np.bincount(text_indices, row, len(texts)) for row in marginals]
    ) / np.maximum(lengths, 1)
    labels = marginals.argmax(axis=0)
    run_offsets = find_run_offsets(text_indices, labels)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    spans = make_struct_array(
        lang=model.languages.take(labels[first]),
        **words.spans(positions[first], positions[last] + 1),
    )
    return make_struct_array(
        lang=pc.if_else(
            lengths > 0,
            model.languages.take(lang_fractions.argmax(axis=0)),
            UNDETERMINED,
        ),
        score=np.minimum(lang_fractions.max(axis=0), 1),
        spans=make_list_array(text_indices[first], len(texts), spans),
    )
