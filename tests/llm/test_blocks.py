from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq

from keyload.llm.blocks import (
    BLOCK_BYTES,
    PackedBlocks,
    cogroup_to_blocks,
    pack_blocks,
    make_records,
    sort_within_blocks,
    stored,
)
from keyload.llm.vectors import ENTRY_DTYPE, update_neighbour_lists, prune_candidates

COUNTS_DTYPE = np.dtype(
    [("node", "i8"), ("held", "i8"), ("streamed", "i8"), ("largest", "i8")]
)


def entries(spark, n: int, node_expr: str, score_expr: str = "0D") -> PackedBlocks:
    df = spark.range(n).selectExpr(
        f"bigint({node_expr}) AS node", "id", f"{score_expr} AS score"
    )
    return pack_blocks(
        df,
        lambda batch: make_records(
            ENTRY_DTYPE, *(column.to_numpy() for column in batch.columns), True
        ),
        ENTRY_DTYPE,
        3,
    )


def collect_records(blocks: PackedBlocks) -> list[tuple]:
    return sorted(
        record
        for row in blocks.parcels.collect()
        for record in np.frombuffer(row.records, blocks.dtype).tolist()
    )


def test_cogroup_streams_skewed_block_in_bounded_chunks(spark):
    def count_records(buffered, streamed):
        sizes = [len(chunk) for chunk in streamed]
        yield make_records(
            COUNTS_DTYPE,
            buffered["node"][:1],
            len(buffered),
            sum(sizes),
            max(sizes, default=0),
        )

    with stored(
        cogroup_to_blocks(
            [entries(spark, 6, "id % 2"), entries(spark, 1_000_000, "1")],
            count_records,
            COUNTS_DTYPE,
            3,
        )
    ) as counts:
        small_block, skewed_block = collect_records(counts)
    assert small_block == (0, 3, 0, 0) and skewed_block[:3] == (1, 3, 1_000_000)
    assert skewed_block[3] * ENTRY_DTYPE.itemsize <= 2 * BLOCK_BYTES


def test_large_packed_rows_are_stored_in_bounded_row_groups(spark):
    large_dtype = np.dtype([("node", "i8"), ("noise", "f8", (BLOCK_BYTES // 16,))])

    def make_random_records(batch):
        return make_records(
            large_dtype,
            batch["id"].to_numpy(),
            np.random.default_rng(1).random(large_dtype["noise"].shape),
        )

    with stored(
        pack_blocks(
            spark.range(12, numPartitions=1), make_random_records, large_dtype, 12
        )
    ) as stored_blocks:
        (metadata,) = (
            pq.read_metadata(urlparse(uri).path)
            for uri in stored_blocks.parcels.inputFiles()
        )
    sizes = [
        metadata.row_group(group).total_byte_size
        for group in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 12 and max(sizes) <= 2 * BLOCK_BYTES


def test_entries_stay_new_until_explored_and_previous_lists_are_deleted(spark):
    candidates = entries(spark, 100, "0", "id / 100")
    empty = entries(spark, 0, "0")
    with ExitStack() as stack:
        first, n_first = update_neighbour_lists(
            sort_within_blocks(empty), candidates, 3, 2, stack
        )
        files = [Path(urlparse(uri).path) for uri in first.parcels.inputFiles()]
        second, n_second = update_neighbour_lists(first, candidates, 3, 2, stack)
        assert collect_records(second) == [
            (0, 97, 0.97, True),
            (0, 98, 0.98, False),
            (0, 99, 0.99, False),
        ]
        assert (
            (n_first, n_second) == (3, 1)
            and files
            and not any(file.exists() for file in files)
        )


def test_prune_candidates_keeps_top_k_per_node():
    candidates = make_records(
        ENTRY_DTYPE, [7, 7, 7, 7, 8], [1, 2, 2, 3, 1], [0.1, 0.3, 0.3, 0.2, 0.0], True
    )
    assert prune_candidates(candidates, 2)[["node", "id"]].tolist() == [
        (7, 2),
        (7, 3),
        (8, 1),
    ]
