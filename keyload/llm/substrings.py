"""Find and remove passages shared between documents by repeatedly doubling the window length.

A window of words can occur in two documents only if all of its sub-windows do. Each pass therefore checks windows of
one length and keeps only the *passages* covered by repeated windows, which the next pass checks at twice the length.
The first pass scans the whole corpus; later passes scan little more than the duplicated text.

A pass has three steps: each *block* of passages sends its distinct window hashes to the *buckets* that own them,
each bucket responds with one bit per hash, and each block filters its passages using the responses. Windows are
deduplicated within a block, so boilerplate and duplicate documents do not create hot keys. Hashes are shuffled as
packed arrays without positions, at four bytes per window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from keyload.llm.arrays import (
    ranges_to_mask,
    flat,
    make_list_array,
    find_marked_runs,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_offsets,
    make_struct_array,
    hash_windows,
    find_window_starts,
)
from keyload.llm.frames import (
    ROW_OVERHEAD_BYTES,
    checkpoint_iteration,
    make_temp_column_name,
    sliced_udf,
    text_of,
)
from keyload.llm.words import (
    TokenizedTexts,
    build_byte_class_table,
    buffers_to_binary_array,
    texts_to_buffers,
)
from keyload.operators.skew import SkewedGroups, lookup_join

WORD_CLASSES = build_byte_class_table(rb"[^\x20\x09-\x0D]")
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20
# Target bytes of text per bucket in each block, so that a packed array holds about twenty windows.
BYTES_PER_CANDIDATE = 128
HOT_KEY_ROWS = 16
# The variant column is a hash of the document text, used to distinguish rows with the same key.
PASSAGE_SCHEMA = (
    "doc_id bigint, variant bigint, first_word bigint, end_word bigint, text binary"
)
CANDIDATE_SCHEMA = "sender bigint, bucket bigint, entries binary"
RESPONSE_SCHEMA = "sender bigint, bucket bigint, n bigint, bits binary"
REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


class _WindowIndex:
    """A block's windows, sorted by hash. ``groups`` holds the offsets of each run of equal hashes."""

    def __init__(self, block: pa.Table, length: int):
        self.words = TokenizedTexts(block["text"], WORD_CLASSES)
        self.word_hashes = self.words.hashes()
        starts = find_window_starts(self.words.owners, length)
        hashes = hash_windows(self.word_hashes, length)[starts]
        order = np.argsort(hashes)
        self.starts = starts[order]
        self.hashes = hashes[order]
        self.groups = find_run_offsets(self.hashes)
        self.doc_ids = block["doc_id"].to_numpy()[self.words.owners[self.starts]]
        self.earliest = np.minimum.reduceat(self.doc_ids, self.groups[:-1])


@dataclass(frozen=True)
class _PassageFilter:
    """Keeps passages of at least ``min_words`` words whose windows of ``length`` all occur in another document.

    In the final (``deciding``) pass, the other document must have a smaller key. Hash collisions only matter in that
    pass, so it alone sends a second, independent 64-bit hash instead of 32 bits of the first.
    """

    length: int
    min_words: int
    n_blocks: int
    deciding: bool = False

    @property
    def _entry(self) -> np.dtype:
        return np.dtype(
            [("hash", "<u8"), ("doc_id", "<i8")] if self.deciding else [("hash", "<u4")]
        )

    def run(self, passages_df: DataFrame) -> DataFrame:
        block_id = pmod(xxhash64("doc_id", "variant"), lit(self.n_blocks))
        blocks = passages_df.withColumn("block", block_id).groupBy("block")
        candidates_df = blocks.applyInArrow(
            lambda block: self._offer(block), CANDIDATE_SCHEMA
        )
        responses_df = candidates_df.groupBy("bucket").applyInArrow(
            lambda bucket: self._answer(bucket), RESPONSE_SCHEMA
        )
        cogrouped = blocks.cogroup(responses_df.groupBy("sender"))
        return checkpoint_iteration(
            cogrouped.applyInArrow(
                lambda block, responses: self._narrow(block, responses), PASSAGE_SCHEMA
            )
        )

    def _offer(self, block: pa.Table) -> pa.Table:
        windows = _WindowIndex(block, self.length)
        group_starts = windows.groups[:-1]
        entries = np.empty(len(group_starts), self._entry)
        if self.deciding:
            entries["hash"] = hash_windows(mix64(windows.word_hashes), self.length)[
                windows.starts[group_starts]
            ]
            entries["doc_id"] = windows.earliest
        else:
            entries["hash"] = windows.hashes[group_starts] & 0xFFFFFFFF
        buckets = ((windows.hashes[group_starts] >> 32) * self.n_blocks >> 32).view(
            np.int64
        )
        bucket_offsets = find_run_offsets(buckets)
        packed = buffers_to_binary_array(
            entries.view(np.uint8), bucket_offsets * self._entry.itemsize
        )
        sender = pa.repeat(block["block"][0], len(packed))
        return pa.table(
            {
                "sender": sender,
                "bucket": buckets[bucket_offsets[:-1]],
                "entries": packed,
            }
        )

    def _answer(self, candidates: pa.Table) -> pa.Table:
        data, offsets = texts_to_buffers(candidates["entries"])
        entries = data.view(self._entry)
        counts = np.diff(offsets) // self._entry.itemsize
        order = np.argsort(entries["hash"])
        group_offsets = find_run_offsets(entries["hash"][order])
        group_sizes = np.diff(group_offsets)
        is_duplicate = np.empty(len(entries), bool)
        if self.deciding:
            doc_ids = entries["doc_id"][order]
            is_duplicate[order] = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, group_offsets[:-1]), group_sizes
            )
        else:
            is_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)
        byte_offsets = lengths_to_offsets((counts + 7) // 8)
        padded = np.zeros(8 * byte_offsets[-1], bool)
        padded[ranges(8 * byte_offsets[:-1], counts)] = is_duplicate
        bits = buffers_to_binary_array(np.packbits(padded), byte_offsets)
        return pa.table(
            {
                "sender": candidates["sender"],
                "bucket": candidates["bucket"],
                "n": counts,
                "bits": bits,
            }
        )

    def _narrow(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _WindowIndex(block, self.length)
        responses = responses.sort_by("bucket")
        words = windows.words
        group_sizes = np.diff(windows.groups)
        bits, byte_offsets = texts_to_buffers(responses["bits"])
        in_other_doc = np.unpackbits(bits).view(bool)[
            ranges(8 * byte_offsets[:-1], responses["n"].to_numpy())
        ]
        in_earlier_doc = windows.doc_ids > np.repeat(windows.earliest, group_sizes)
        if not self.deciding:
            in_other_doc |= np.logical_or.reduceat(in_earlier_doc, windows.groups[:-1])
        is_repeated = np.zeros(len(words), bool)
        is_repeated[windows.starts] = in_earlier_doc | np.repeat(
            in_other_doc, group_sizes
        )

        run_starts, run_ends = find_marked_runs(is_repeated, words.owners)
        run_ends = run_ends + self.length - 1
        run_starts, run_ends = (
            bound[run_ends - run_starts >= self.min_words]
            for bound in (run_starts, run_ends)
        )
        source_rows = block.drop_columns("text").take(words.owners[run_starts])
        word_shift = (
            source_rows["first_word"].to_numpy()
            - words.offsets[words.owners[run_starts]]
        )
        n_bytes = words.ends[run_ends - 1] - words.starts[run_starts]
        text = buffers_to_binary_array(
            words.data[ranges(words.starts[run_starts], n_bytes)],
            lengths_to_offsets(n_bytes),
        )
        span_columns = {
            "first_word": run_starts + word_shift,
            "end_word": run_ends + word_shift,
        }
        return pa.table(
            {
                "doc_id": source_rows["doc_id"],
                "variant": source_rows["variant"],
                **span_columns,
                "text": text,
            }
        )


def _docs_to_passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Convert each text to one passage. Rows with hot keys are deduplicated, as identical rows hash to one block."""
    passages_df = docs.filter(col(key).isNotNull()).select(
        col(key).cast("bigint").alias("doc_id"),
        xxhash64(text).alias("variant"),
        lit(0).cast("bigint").alias("first_word"),
        text_of(text).cast("binary").alias("text"),
    )
    if not (hot_keys := SkewedGroups(passages_df, ["doc_id"], HOT_KEY_ROWS)):
        return passages_df
    hot_df, cold_df = hot_keys.split(passages_df)
    return cold_df.union(hot_df.distinct())


def _estimate_num_blocks(passages_df: DataFrame, max_block_bytes: int) -> int:
    """Estimate the number of blocks, which is also the number of buckets.

    Block size grows with the square root of the corpus size so that packed arrays stay large enough to be efficient.
    """
    n_bytes = (
        passages_df.agg(
            F.sum(octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return math.ceil(
        n_bytes
        / min(
            max(math.sqrt(n_bytes * BYTES_PER_CANDIDATE), MIN_BLOCK_BYTES),
            max_block_bytes,
        )
    )


def _iter_doubling_passes(
    passages_df: DataFrame,
    length: int,
    max_block_bytes: int,
    target_length: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length and its remaining passages, until none remain or the next length reaches ``target_length``."""
    while length < (target_length or math.inf) and (
        n_blocks := _estimate_num_blocks(passages_df, max_block_bytes)
    ):
        passages_df = _PassageFilter(length, target_length or length, n_blocks).run(
            passages_df
        )
        yield length, passages_df
        length *= 2


def find_shared_passages(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    first_words: int = 8,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return passages shared between documents as ``doc_id``, ``length``, ``first_word`` and ``end_word``.

    The window length starts at ``first_words`` and doubles until no candidates remain. Each row is a maximal run of
    words in which every window of that length also occurs in another document. Matching uses short hashes, so a few
    in every ten thousand unique windows are false positives. Rows with a null key or text are ignored, and the
    result has no duplicate rows.
    """
    if first_words < 1:
        raise ValueError("a window has at least one word")
    passages_df = _docs_to_passages(docs, key, text)
    empty_df = passages_df.withColumn("end_word", col("first_word")).limit(0)
    passes = [
        (0, empty_df),
        *_iter_doubling_passes(passages_df, first_words, max_block_bytes),
    ]
    result_dfs = (
        shared_df.select(
            "doc_id", lit(length).alias("length"), "first_word", "end_word"
        )
        for length, shared_df in passes
    )
    return reduce(DataFrame.union, result_dfs).distinct()


def with_repeats_removed(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    window_words: int = 13,
    first_words: int = 4,
    max_block_bytes: int = MAX_BLOCK_BYTES,
    output: str = "deduplicated",
) -> DataFrame:
    """Add a struct column holding ``text`` without the word windows that also occur in a document with a smaller key.

    The struct also contains ``n_words``, ``n_removed`` and the ``removed`` spans of the original text. Words are split
    on ASCII whitespace and compared without normalization; each is removed along with its trailing whitespace.
    Windows are matched against the original input, and repeats within a document are kept. Rows with the same integer
    key are not deduplicated against each other, and rows with a null key are excluded from matching.

    Texts are never truncated, and a null text becomes an empty string. All rows (including duplicates) and columns
    are preserved, except that an existing ``output`` column is replaced. Empty input produces empty output.

    The window length doubles from ``first_words`` while candidates remain. The final pass uses ``window_words``, since
    longer repeats cover no additional words. A task needs about 25 times a block's text size in memory. Blocks are
    4 MB for corpora of up to 130 GB, and then grow to at most ``max_block_bytes``.
    """
    if min(first_words, window_words) < 1:
        raise ValueError("a window has at least one word")
    passages_df = _docs_to_passages(docs, key, text)
    *_, (_, candidates_df) = (0, passages_df), *_iter_doubling_passes(
        passages_df, first_words, max_block_bytes, window_words
    )
    n_blocks = max(1, _estimate_num_blocks(candidates_df, max_block_bytes))
    repeats_df = _PassageFilter(
        window_words, window_words, n_blocks, deciding=True
    ).run(candidates_df)

    doc_id_col, variant_col, bounds_col = (make_temp_column_name() for _ in range(3))
    repeats_by_doc = repeats_df.groupBy(
        col("doc_id").alias(doc_id_col), col("variant").alias(variant_col)
    )
    spans_df = checkpoint_iteration(
        repeats_by_doc.agg(
            flatten(collect_set(array("first_word", "end_word"))).alias(bounds_col)
        )
    )
    keyed_df = docs.withColumns(
        {doc_id_col: col(key).cast("bigint"), variant_col: xxhash64(text)}
    )
    joined_df = lookup_join(keyed_df, spans_df, [doc_id_col, variant_col], [], "left")
    return joined_df.withColumn(
        output, sliced_udf(_remove_spans, REMOVAL_SCHEMA)(text_of(text), bounds_col)
    ).drop(doc_id_col, variant_col, bounds_col)


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, WORD_CLASSES)
    word_bounds, offsets = flat(bounds)
    word_bounds = word_bounds + words.offsets[offsets_to_parent_indices(offsets)]
    is_removed = ranges_to_mask(word_bounds[::2], word_bounds[1::2], len(words))
    run_starts, run_ends = find_marked_runs(is_removed, words.owners)
    text_indices = words.owners[run_starts]
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends],
        words.text_offsets[text_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed_bytes = np.bincount(
        text_indices, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    return make_struct_array(
        text=buffers_to_binary_array(
            words.data[keep_mask],
            words.text_offsets - lengths_to_offsets(n_removed_bytes),
        ).view(pa.string()),
        n_words=np.diff(words.offsets),
        n_removed=np.bincount(words.owners[is_removed], minlength=len(texts)),
        removed=make_list_array(
            text_indices,
            len(texts),
            make_struct_array(**words.spans(run_starts, run_ends)),
        ),
    )
