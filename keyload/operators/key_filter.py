"""A distributed Bloom filter over a table's keys, stored as a table so it need not fit on a single machine."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, col, expr, least, lit

from keyload.filesystem import FileSystem

WORD_COLUMNS = tuple(f"_bits{i}" for i in range(8))
BLOCK_BITS = 64 * len(WORD_COLUMNS)
BLOCK_SCHEMA = ", ".join(f"{name} bigint" for name in ("_block", *WORD_COLUMNS))


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter with one row per 512-bit block.

    Each key hashes to a block and sets one bit in each of its eight words, so building is an aggregation and
    probing is a join (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
    Twelve bits per key give a false positive rate of about 1 in 200.
    """

    blocks: DataFrame
    key_types: Mapping[str, str]
    n_blocks: int

    @classmethod
    def build(
        cls,
        stored_df: DataFrame,
        key_cols: Sequence[str],
        path: str,
        bits_per_key: float = 12,
    ) -> KeyBloomFilter:
        """Build a filter over the keys of ``stored_df`` and write it to the new directory ``path``."""
        spark = stored_df.sparkSession
        keys_df = stored_df.select(*key_cols)
        n_blocks = max(1, math.ceil(keys_df.count() * bits_per_key / BLOCK_BITS))
        metadata = {"key_types": dict(keys_df.dtypes), "n_blocks": n_blocks}
        block_id, masks = _get_block_and_bit_masks(**metadata)
        blocks_df = keys_df.groupBy(block_id.alias("_block")).agg(
            *(bit_or(mask).alias(word) for word, mask in zip(WORD_COLUMNS, masks))
        )
        blocks_df.write.parquet(path)
        FileSystem(spark, path).write_text(f"{path}/_shape.json", json.dumps(metadata))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyBloomFilter:
        metadata = json.loads(FileSystem(spark, path).read_text(f"{path}/_shape.json"))
        return cls(spark.read.schema(BLOCK_SCHEMA).parquet(path), **metadata)

    def screen(self, records_df: DataFrame) -> DataFrame:
        """Return the distinct keys of ``records_df`` with a ``maybe_stored`` flag. False guarantees the key is new."""
        block_id, masks = _get_block_and_bit_masks(self.key_types, self.n_blocks)
        keys_df = (
            records_df.select(*self.key_types).distinct().withColumn("_block", block_id)
        )
        is_set = [
            coalesce(col(word).bitwiseAND(mask), lit(0)) != 0
            for word, mask in zip(WORD_COLUMNS, masks)
        ]
        return keys_df.join(self.blocks, "_block", "left").select(
            *self.key_types, least(*is_set).alias("maybe_stored")
        )


def _get_block_and_bit_masks(
    key_types: Mapping[str, str], n_blocks: int
) -> tuple[Column, list[Column]]:
    key_sql = ", ".join(
        f"CAST(`{name}` AS {dtype})" for name, dtype in key_types.items()
    )
    masks = [
        expr(f"shiftleft(1L, int(shiftright(xxhash64(1, {key_sql}), {6 * i}) & 63))")
        for i in range(len(WORD_COLUMNS))
    ]
    return expr(f"pmod(xxhash64({key_sql}), {n_blocks})"), masks
