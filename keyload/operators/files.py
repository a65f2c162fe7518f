"""Cross-file analysis: duplicate detection, key overlap and load ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from keyload.operators.graphs import connected_components, longest_path_lengths
from keyload.operators.records import IS_VALID, POSITION, validate_lines, read_records
from keyload.operators.skew import (
    lookup_join,
    with_row_number,
    salted_join,
    with_lag,
    with_prefix_sum,
)
from keyload.plans.binding import Binding
from keyload.workspace import cached, materialize

# A key is common if its file bitmap has more than this many non-zero 64-bit words.
COMMON_KEY_WORDS = 16
EARLIER_BITS = "if(word < own_word, bits, bits & ~shiftleft(-1L, own_bit))"


def _set_digest(*columns: str) -> Column:
    """Return an aggregate that computes an order-independent 128-bit digest of a set of distinct rows."""
    return struct(
        *(
            bit_xor(xxhash64(lit(lane), *columns)).alias(f"lane{lane}")
            for lane in (1, 2)
        )
    )


def extract_file_keys(lines: DataFrame, binding: Binding) -> DataFrame:
    """Return the ``file_id`` and ``key`` of every record."""
    records_df = read_records(lines, binding)
    return records_df.select(
        col(f"{POSITION}.file_id"), struct(*binding.table.key).alias("key")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """For each file, return the number of files with the same lines in the same order, and the last such file.

    Only hashes are shuffled. Each line hash is combined with its row number within the file, so the digest is
    order-sensitive without any task having to process a whole file.
    """
    hashed_df = lines.selectExpr(
        "file_id", "line_no", "xxhash64(1, line) AS hash1", "xxhash64(2, line) AS hash2"
    )
    numbered_df = with_row_number(hashed_df, ["file_id"], ["line_no"], "place")
    aggregations = count("*").alias("n_lines"), _set_digest(
        "place", "hash1", "hash2"
    ).alias("content")
    digests_df = materialize(numbered_df.groupBy("file_id").agg(*aggregations))
    duplicate_groups_df = digests_df.groupBy("n_lines", "content").agg(
        count("*").alias("n_copies"), F.max("file_id").alias("keep_file_id")
    )
    joined_df = salted_join(
        digests_df, duplicate_groups_df, ["n_lines", "content"], ["file_id"]
    )
    return joined_df.select("file_id", "n_lines", "n_copies", "keep_file_id")


def count_surviving_keys(lines: DataFrame, binding: Binding) -> DataFrame:
    """For each file, count its records (``n_records``) and the keys that no later file overwrites (``n_rows``).

    Files with no surviving keys, including files with no records, are marked ``is_superseded``. Skipping them
    during a load produces the same table.
    """
    key = when(
        expr(IS_VALID), struct(*(f"record.{name}" for name in binding.table.key))
    )
    with cached(
        validate_lines(lines, binding).select("file_id", key.alias("key"))
    ) as keys_df:
        record_counts_df = keys_df.selectExpr(
            "file_id", "int(key IS NOT NULL) AS n_records", "0 AS n_rows"
        )
        last_writers_df = (
            keys_df.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(F.max("file_id").alias("file_id"))
        )
        combined_df = record_counts_df.unionByName(
            last_writers_df.selectExpr("file_id", "0 AS n_records", "1 AS n_rows")
        )
        totals_df = materialize(
            combined_df.groupBy("file_id").agg(
                *(F.sum(name).alias(name) for name in combined_df.columns[1:])
            )
        )
    return totals_df.withColumn("is_superseded", col("n_rows") == 0)


def _build_file_dependency_edges(writers: DataFrame) -> DataFrame:
    """Link each file to the previous file with the same key, preserving all dependencies without listing all pairs."""
    lagged_df = with_lag(writers, ["key"], "file_id", "before").filter(
        "before IS NOT NULL"
    )
    return lagged_df.selectExpr("before", "file_id AS after").distinct()


def _find_shared_keys(lines: DataFrame, binding: Binding) -> DataFrame:
    """Return (``key``, ``file_id``) rows for keys that occur in multiple files.

    Keys with the same set of files imply the same dependencies, so only one representative is kept.
    """
    file_keys_df = materialize(extract_file_keys(lines, binding).distinct())
    key_stats_df = file_keys_df.groupBy("key").agg(
        count("*").alias("n_files"), _set_digest("file_id").alias("files")
    )
    representatives_df = (
        key_stats_df.filter("n_files > 1")
        .groupBy("n_files", "files")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    return materialize(
        lookup_join(
            file_keys_df,
            materialize(representatives_df),
            ["key"],
            ["file_id"],
            "left_semi",
        )
    )


def group_by_shared_keys(lines: DataFrame, binding: Binding) -> DataFrame:
    """Group files so that no key occurs in two groups. Each ``group_id`` is the group's smallest ``file_id``."""
    components_df = connected_components(
        _build_file_dependency_edges(_find_shared_keys(lines, binding))
    ).withColumnRenamed("node", "file_id")
    files_df = lines.select("file_id").distinct().join(components_df, "file_id", "left")
    files_df = materialize(
        files_df.selectExpr("file_id", "coalesce(component, file_id) AS component")
    )
    groups_df = files_df.groupBy("component").agg(
        F.min("file_id").alias("group_id"), count("*").alias("n_files")
    )
    return salted_join(files_df, groups_df, ["component"], ["file_id"]).select(
        "file_id", "group_id", "n_files"
    )


def schedule_waves(lines: DataFrame, binding: Binding) -> DataFrame:
    """Assign each file to the earliest load wave after the ``n_before`` earlier files that share a key with it."""
    shared_keys_df = _find_shared_keys(lines, binding)
    waves_df = longest_path_lengths(
        _build_file_dependency_edges(shared_keys_df)
    ).selectExpr("node AS file_id", "length AS wave_no")
    files_df = lines.select("file_id").distinct()
    joined_df = files_df.join(waves_df, "file_id", "left").join(
        count_earlier_files(shared_keys_df), "file_id", "left"
    )
    return joined_df.fillna({"wave_no": 1, "n_before": 0})


def count_earlier_files(shared_keys_df: DataFrame) -> DataFrame:
    """Given (``key``, ``file_id``) rows, count for each file the distinct earlier files that share a key with it.

    To avoid enumerating file pairs, each key's files are stored as a bitmap of 64-bit words. Files with the same
    set of *common* keys share one union of those bitmaps and look up their own position in it, so keys present in
    most files cost one row per file. Each rare key has only a few words, which contribute any bits missing from
    that union.
    """
    files_df = shared_keys_df.select("file_id").distinct().withColumn("one", lit(1))
    ranks_df = with_prefix_sum(files_df, ["file_id"], "one", "rank")[0]
    bit_positions_df = materialize(
        ranks_df.selectExpr(
            "file_id", "rank div 64 AS own_word", "int(rank % 64) AS own_bit"
        )
    )
    members_df = lookup_join(shared_keys_df, bit_positions_df, ["file_id"], ["key"])
    bits = expr("bit_or(shiftleft(1L, own_bit)) AS bits")
    bitmaps_df = materialize(
        members_df.groupBy("key", col("own_word").alias("word")).agg(bits)
    )
    common_keys_df = materialize(
        bitmaps_df.groupBy("key")
        .count()
        .filter(col("count") > COMMON_KEY_WORDS)
        .select("key")
    )

    rare_bitmaps_df = lookup_join(
        members_df, common_keys_df, ["key"], ["file_id"], "left_anti"
    ).join(bitmaps_df, "key")
    earlier_bits_df = (
        rare_bitmaps_df.filter("word <= own_word")
        .groupBy("file_id", "word")
        .agg(expr(f"bit_or({EARLIER_BITS}) AS added"))
    )
    if common_keys_df.isEmpty():
        counts_df = earlier_bits_df.selectExpr(
            "file_id", "bit_count(added) AS n_before"
        )
    else:
        profiles_df, unions_df = _build_union_bitmaps(
            lookup_join(members_df, common_keys_df, ["key"], ["file_id"], "left_semi"),
            bitmaps_df,
        )
        own_word_df = lookup_join(
            profiles_df.withColumn("word", col("own_word")),
            unions_df,
            ["profile", "word"],
            ["file_id"],
        )
        earlier_bits_df = earlier_bits_df.join(profiles_df, "file_id", "left")
        earlier_bits_df = lookup_join(
            earlier_bits_df, unions_df, ["profile", "word"], ["file_id"], "left"
        )
        counts_df = own_word_df.selectExpr(
            "file_id", f"n_earlier + bit_count({EARLIER_BITS}) AS n_before"
        ).union(
            earlier_bits_df.selectExpr(
                "file_id", "bit_count(added & ~coalesce(bits, 0))"
            )
        )
    return counts_df.groupBy("file_id").agg(F.sum("n_before").alias("n_before"))


def _build_union_bitmaps(
    members: DataFrame, bitmaps_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``profile`` (a digest of its key set) and each profile's union bitmap.

    Each bitmap word includes ``n_earlier``, the number of bits set in the preceding words.
    """
    profiles_df = materialize(
        members.groupBy("file_id", "own_word", "own_bit").agg(
            _set_digest("key").alias("profile")
        )
    )
    representatives_df = profiles_df.groupBy("profile").agg(
        F.min("file_id").alias("file_id")
    )
    profile_keys_df = members.join(representatives_df, "file_id").select(
        "profile", "key"
    )
    unions_df = (
        salted_join(bitmaps_df, profile_keys_df, ["key"], ["word"])
        .groupBy("profile", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    running_bit_count = F.sum(bit_count("bits")).over(
        Window.partitionBy("profile").orderBy("word")
    )
    return profiles_df, materialize(
        unions_df.withColumn("n_earlier", running_bit_count - bit_count("bits"))
    )
