from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from keyload.llm import golay, queries, simhash
from keyload.workspace import create_small_df
from tests.llm.texts import (
    LONG_TEXT,
    ODD_TEXTS,
    add_conflicting_columns,
    column,
    preserves_conflicting_columns,
    create_documents_df,
    create_documents_df_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + size] for i in range(max(len(words) - size, 0) + 1)]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference_on_full_text(spark, size):
    texts = [*ODD_TEXTS, "a b c d", "a a a a b", LONG_TEXT]
    fingerprints = column(
        create_documents_df_from_texts(spark, texts).withColumn(
            "print", simhash.fingerprint(shingle_words=size)
        ),
        "print",
    )
    assert [fingerprint % 2**64 for fingerprint in fingerprints] == [
        plain_fingerprint(text, size) for text in texts
    ]


def test_golay_code_corrects_three_bit_errors():
    codeword = golay.GENERATOR_POLYNOMIAL ^ golay.GENERATOR_POLYNOMIAL << 7
    assert set(
        golay.find_nearby_codeword_indices(
            codeword ^ golay.enumerate_bit_patterns(23, 3)
        )[:, 0]
    ) == {codeword >> 11}
    assert {
        len(set(row))
        for row in golay.find_nearby_codeword_indices(
            golay.enumerate_bit_patterns(23, 3)
        ).tolist()
    } == {1, 6}


@pytest.mark.parametrize("max_distance", [2, 3, 4])
def test_fingerprints_within_max_distance_share_a_fuzzy_key(max_distance):
    rng = np.random.default_rng(1)
    flip_masks = np.resize(
        rng.permutation(golay.enumerate_bit_patterns(64, max_distance)), 45_000
    )
    fingerprints = rng.integers(-(2**63), 2**63, len(flip_masks))
    keys, near_keys = (
        golay.compute_fuzzy_keys(values, max_distance)
        for values in (fingerprints, fingerprints ^ flip_masks)
    )
    assert (keys[:, :, None] == near_keys[:, None, :]).any(axis=(1, 2)).all()
    assert (keys[1:, :, None] == keys[:-1, None, :]).any(axis=(1, 2)).mean() < 0.001


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(2, 1000), (2, 4), (3, 4)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, max_distance, crowded_bucket
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(360)
    ]
    unsigned_fingerprints = {
        centre ^ mask for centre, mask in zip(centres * 120, flip_masks)
    }
    fingerprints = sorted(fingerprint - 2**63 for fingerprint in unsigned_fingerprints)
    fingerprints_df = create_small_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(fingerprints_df, max_distance, crowded_bucket)
    )
    near_pairs = find_near_pairs(fingerprints, max_distance)
    assert set(edges) <= set(near_pairs) and connected_components(
        fingerprints, edges
    ) == connected_components(fingerprints, near_pairs)
    assert (edges == near_pairs) == (crowded_bucket == 1000)


def test_keeps_one_row_per_group_with_null_and_duplicate_keys(spark):
    first, second, third, fourth = (generate_text(seed, 50) for seed in range(1, 5))
    rows = [
        (5, first),
        (None, first),
        (3, second),
        *[(3, first.upper()), (None, third)] * 2,
    ]
    rows += [
        (9, None),
        (8, " "),
        (7, fourth),
        (11, LONG_TEXT),
        (10, f"{LONG_TEXT} and more"),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df).cache()
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated_df
    )
    expected = {
        (None, third),
        (3, first.upper()),
        (3, second),
        (7, fourth),
        (8, " "),
        rows[-1],
    }
    assert set(
        collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
    ) == expected and deduplicated_df.count() == len(expected)
    deduplicated_df.unpersist()


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash.drop_near_duplicates(
        create_documents_df_from_texts(spark, [])
    ).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 5)


def test_simhash_groups_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    fingerprint_by_doc = dict(zip(docs["doc_id"], map(plain_fingerprint, docs["text"])))
    fingerprints = sorted(set(fingerprint_by_doc.values()))
    components = connected_components(fingerprints, find_near_pairs(fingerprints, 2))
    component_ids = {
        fingerprint: min(
            doc_id
            for doc_id in fingerprint_by_doc
            if fingerprint_by_doc[doc_id] in components[fingerprint]
        )
        for fingerprint in fingerprints
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[fingerprint])
        for doc_id, fingerprint in sorted(fingerprint_by_doc.items())
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected
