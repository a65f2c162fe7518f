"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, its *nearest* codeword. Its
*nearby* codewords are the one or six within distance 4: those that it or any word one bit away decodes to. If two words
differ in one bit, each word's nearest codeword is nearby to the other word. If they differ in two bits, they share a
nearby codeword.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

# The generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
MAX_NEARBY_CODEWORDS = 6
# The bit offset and width of each fingerprint segment. Segments are zero-padded to a 23-bit word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4


def enumerate_bit_patterns(width: int, max_bits: int) -> np.ndarray:
    """Return all ``width``-bit values with at most ``max_bits`` bits set, in order of increasing Hamming weight."""
    bit_combinations = (
        bits
        for n_bits in range(max_bits + 1)
        for bits in combinations(range(width), n_bits)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    errors = enumerate_bit_patterns(WORD_BITS, 4)
    syndromes = _compute_syndromes(errors)
    return np.array(
        [
            np.resize(errors[syndromes == syndrome], MAX_NEARBY_CODEWORDS)
            for syndrome in range(1 << CHECK_BITS)
        ]
    )


SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of six nearby codewords per word, nearest first. If there is only one, it is repeated."""
    return (words[:, None] ^ SYNDROME_TABLE[_compute_syndromes(words)]) >> CHECK_BITS


def compute_fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return 33 keys per fingerprint, such that any two fingerprints within ``max_distance`` bits share a key.

    Each pair of segments yields 11 keys, combining the nearest codeword index of one with a nearby index of the other,
    which tolerates any two bit errors in the pair. With at most two errors in total, one of the three segments is
    error-free and is included verbatim, giving 45-bit keys. With three or four, the segment with the most errors is
    omitted instead, giving only 24-bit keys.
    """
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    nearby_indices = [find_nearby_codeword_indices(segment) for segment in segments]
    key_tables = []
    for segment_index, segment in enumerate(segments):
        high = nearby_indices[segment_index - 1] << INDEX_BITS
        low = nearby_indices[segment_index - 2]
        decoded = np.hstack([high[:, :1] | low, high[:, 1:] | low[:, :1]])
        exact_bits = segment[:, None] if max_distance < len(SEGMENTS) else 0
        key_tables.append(
            (segment_index << WORD_BITS | exact_bits) << 2 * INDEX_BITS | decoded
        )
    return np.hstack(key_tables)
