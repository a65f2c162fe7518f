"""Detect benchmark contamination by scanning documents for question and answer passages with Aho-Corasick.

Documents and benchmark items are normalised the same way: A-Z are lowercased, and words are split on non-alphanumeric
ASCII characters. The patterns are the word n-grams of each item; an item shorter than n words is a single pattern.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from keyload.llm.arrays import (
    ABSENT,
    ranges_to_mask,
    make_list_array,
    find_marked_runs,
    ranges,
    make_struct_array,
    find_window_starts,
)
from keyload.llm.automaton import AhoCorasickAutomaton
from keyload.llm.frames import make_temp_column_name, sliced_udf, text_of
from keyload.llm.words import TokenizedTexts, build_byte_class_table, distinct
from keyload.operators.skew import lookup_join, with_prefix_sum
from keyload.workspace import materialize

WORD_CLASSES = build_byte_class_table(rb"[0-9a-z\x80-\xff]")
MAX_ITEM_BYTES = 4 << 20
OVERLAP_SCHEMA = """
    n_words bigint, n_hit bigint, item_ids array<string>,
    spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>
"""


class _BenchmarkMatcher:
    """Matches texts against the n-grams of benchmark items, and maps each accepting state back to its item IDs."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(pc.ascii_lower(items["text"]), WORD_CLASSES)
        self._vocabulary, symbols = distinct(words.strings())
        word_counts = np.diff(words.offsets)
        short_item_starts = words.offsets[:-1][
            (0 < word_counts) & (word_counts < window_words)
        ]
        starts = np.concatenate(
            [find_window_starts(words.owners, window_words), short_item_starts]
        )
        self._automaton = AhoCorasickAutomaton(
            symbols, starts, np.minimum(word_counts[words.owners[starts]], window_words)
        )
        self._ids = items["item_id"].drop_null().unique().sort()
        ranks = (
            pc.index_in(items["item_id"], self._ids)
            .fill_null(ABSENT)
            .to_numpy()[words.owners[starts]]
        )
        self._finals, self._ranks = _deduplicate_pairs(
            self._automaton.finals[ranks != ABSENT], ranks[ranks != ABSENT]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(texts), WORD_CLASSES)
        # Leave an ABSENT separator after each text so that matches cannot cross text boundaries.
        positions = np.arange(len(words)) + words.owners
        symbols = np.full(len(words) + len(texts), ABSENT)
        symbols[positions] = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(ABSENT).to_numpy()
        )
        match_ends, final_states = self._automaton.scan(symbols)
        last_words = np.searchsorted(positions, match_ends)
        is_matched = ranges_to_mask(
            last_words + 1 - self._automaton.depths[final_states],
            last_words + 1,
            len(words),
        )
        run_starts, run_ends = find_marked_runs(is_matched, words.owners)
        text_offsets = words.offsets[words.owners[run_starts]]
        spans = make_struct_array(
            first_word=run_starts - text_offsets,
            end_word=run_ends - text_offsets,
            **words.spans(run_starts, run_ends),
        )
        return make_struct_array(
            n_words=np.diff(words.offsets),
            n_hit=np.bincount(words.owners[is_matched], minlength=len(texts)),
            item_ids=self._items(words.owners[last_words], final_states, len(texts)),
            spans=make_list_array(words.owners[run_starts], len(texts), spans),
        )

    def _items(
        self, rows: np.ndarray, final_states: np.ndarray, n_rows: int
    ) -> pa.Array:
        rows, final_states = _deduplicate_pairs(rows, final_states)
        low, high = (
            np.searchsorted(self._finals, final_states, side)
            for side in ("left", "right")
        )
        rows, ranks = _deduplicate_pairs(
            np.repeat(rows, high - low), self._ranks[ranges(low, high - low)]
        )
        return make_list_array(rows, n_rows, self._ids.take(ranks))


def _deduplicate_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(major << 32 | minor), 1 << 32)


def with_benchmark_overlap(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = 10,
    max_item_bytes: int = MAX_ITEM_BYTES,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column describing each text's n-gram overlap with the ``item_texts`` columns of the benchmark.

    The struct contains ``n_words``, ``n_hit``, the distinct ``item_ids`` as sorted strings, and the ``spans`` of
    matched words, both as word indices and as offsets into the original text. Benchmark rows with the same key count
    as one item. Items with a null key produce matches but are omitted from ``item_ids``.

    Texts and items are never truncated, and null or empty values have no words. All rows are preserved, including
    duplicates, as are all columns except an existing ``output`` column, which is replaced. Either input may be empty.

    The benchmark size is computed eagerly. Up to ``max_item_bytes``, it is compiled into a single automaton about 35
    times that size, and ``docs_df`` is read once with no shuffle. Each additional shard costs one more scan, from
    which only the matches are retained.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    item_text = explode(array(*map(text_of, item_texts)))
    items_df = benchmark.select(
        col(item_key).cast("string").alias("item_id"), item_text.alias("text")
    ).distinct()
    first_shard, *extra_shards = _shard_items(
        items_df.withColumn("n_bytes", octet_length("text") + 1), max_item_bytes
    )

    def match_shard(shard: DataFrame) -> Column:
        return sliced_udf(
            _BenchmarkMatcher(shard.toArrow(), window_words), OVERLAP_SCHEMA
        )(text_of(text))

    if not extra_shards:
        return docs_df.withColumn(output, match_shard(first_shard))

    hash_col, first_overlap_col, extra_overlaps_col, salt_col = (
        make_temp_column_name() for _ in range(4)
    )
    keyed_df = docs_df.withColumns(
        {hash_col: sha2(text_of(text), 256), salt_col: spark_partition_id()}
    )
    scan_dfs = (
        keyed_df.select(hash_col, explode(array(match_shard(shard))).alias("found"))
        for shard in extra_shards
    )
    matches_df = reduce(
        DataFrame.union,
        (
            materialize(scan_df.filter("found.n_hit > 0").distinct())
            for scan_df in scan_dfs
        ),
    )
    overlaps_df = materialize(
        matches_df.groupBy(hash_col).agg(
            collect_list("found").alias(extra_overlaps_col)
        )
    )
    joined_df = lookup_join(
        keyed_df, overlaps_df, [hash_col], [salt_col], "left"
    ).withColumn(first_overlap_col, match_shard(first_shard))
    merged_overlap = when(isnull(extra_overlaps_col), col(first_overlap_col)).otherwise(
        _merge_overlaps(array_append(extra_overlaps_col, col(first_overlap_col)))
    )
    return joined_df.withColumn(output, merged_overlap).drop(
        hash_col, first_overlap_col, extra_overlaps_col, salt_col
    )


def _shard_items(items_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into shards of about ``max_bytes``. A shard may exceed the limit by less than one item."""
    if (items_df.agg(F.sum("n_bytes")).first()[0] or 0) <= max_bytes:
        return [items_df]
    sharded_df, total_bytes = with_prefix_sum(
        items_df, ["text", "item_id"], "n_bytes", "before"
    )
    sharded_df = materialize(
        sharded_df.withColumn("share", expr(f"before DIV {max_bytes}"))
    )
    return [
        sharded_df.filter(col("share") == shard_id)
        for shard_id in range(math.ceil(total_bytes / max_bytes))
    ]


def _merge_overlaps(overlaps: Column) -> Column:
    """Merge an array of per-shard overlaps for the same text into a single overlap struct."""

    def merge_span(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        extended = reduce(
            lambda acc, field: acc.withField(field, greatest(last[field], span[field])),
            ("end_word", "end"),
            last,
        )
        coalesced = array_append(F.slice(merged, 1, size(merged) - 1), extended)
        return when(span["first_word"] <= last["end_word"], coalesced).otherwise(
            array_append(merged, span)
        )

    sorted_spans = array_sort(flatten(overlaps["spans"]))
    spans = aggregate(sorted_spans, F.slice(sorted_spans, 1, 0), merge_span)
    n_hit = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    item_ids = array_sort(array_distinct(flatten(overlaps["item_ids"])))
    fields = {
        "n_words": overlaps[0]["n_words"],
        "n_hit": n_hit,
        "item_ids": item_ids,
        "spans": spans,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that overlap the benchmark, keeping all columns. ``options`` go to :func:`with_benchmark_overlap`."""
    overlap_col = make_temp_column_name()
    scanned_df = with_benchmark_overlap(
        docs_df, benchmark, output=overlap_col, **options
    )
    return scanned_df.filter(col(overlap_col)["n_hit"] == 0).drop(overlap_col)
