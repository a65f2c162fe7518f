"""Segments batches of words into vocabulary pieces with a NumPy-vectorized Viterbi algorithm."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from keyload.llm.arrays import (
    ABSENT,
    MIX_MULTIPLIERS,
    MemoizedFunction,
    SortedKeyIndex,
    find_run_offsets,
)

HASH_BASE = MIX_MULTIPLIERS[0]


class ViterbiSegmenter:
    """Finds the highest-scoring path through each word's lattice of pieces.

    ``piece_to_id`` maps byte strings to piece ids, and each edge is scored as ``scores[id]``. If
    ``transition_filter`` is given, an edge is valid only if the filter accepts ``previous << 32 | id``, where
    ``previous`` is the last piece on the best path to the edge's source. Positions where no piece ends fall back
    to the single byte's entry in ``byte_fallback_ids``. Ties are broken in favour of the longest final piece.
    """

    def __init__(
        self,
        piece_to_id: Mapping[bytes, int],
        scores: np.ndarray,
        byte_fallback_ids: np.ndarray,
        transition_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ):
        self._scores = scores
        self._byte_ids = byte_fallback_ids
        self._may_follow = transition_filter
        # Also index piece suffixes, under a sentinel id, so a substring is extended only while it can still match a piece.
        self._incomplete = len(scores)
        hash_to_id, self._spanned = {}, np.zeros((256, 256), bool)
        for piece, piece_id in sorted(
            piece_to_id.items(), key=lambda item: len(item[0])
        ):
            *suffix_hashes, piece_hash = accumulate(
                piece[::-1],
                lambda acc, byte: (acc + byte + 1) * int(HASH_BASE) % 2**64,
                initial=0,
            )
            hash_to_id |= {
                key: hash_to_id.get(key, self._incomplete) for key in suffix_hashes[1:]
            } | {piece_hash: piece_id}
        for left_byte, right_byte in {
            pair for piece in piece_to_id for pair in pairwise(piece)
        }:
            self._spanned[left_byte, right_byte] = True
        self._keys = SortedKeyIndex(
            np.fromiter(hash_to_id, np.uint64),
            np.fromiter(hash_to_id.values(), np.int64),
        )

    @cached_property
    def _allowed(self) -> MemoizedFunction:
        return MemoizedFunction(self._may_follow, bits=20)

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word offsets, splitting texts between any two bytes that are never adjacent within a piece.

        Every lattice path passes through these boundaries.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of all words in ``data`` and each word's offset into those ids."""
        lengths = np.diff(offsets)
        piece_ids_by_end = np.full(len(data), ABSENT, np.int32)
        length_order = np.argsort(lengths, kind="stable")
        for start, stop in pairwise(find_run_offsets(lengths[length_order])):
            byte_indices = (
                offsets[length_order[start:stop]]
                + np.arange(lengths[length_order[start]])[:, None]
            )
            piece_ids_by_end[byte_indices] = self._best_paths(data[byte_indices])
        end_indices = np.flatnonzero(piece_ids_by_end != ABSENT)
        return piece_ids_by_end[end_indices], np.searchsorted(end_indices, offsets)

    def _lattice(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source, target and piece id of each lattice edge, sorted by target.

        In a batch of n words, node ``n * i + w`` represents byte offset i in word w.
        """
        data, n_words = words.ravel(), words.shape[1]
        sources = np.arange(len(data))
        hashes = np.uint64(0)
        edges = []
        while len(sources):
            hashes = (hashes + data[sources] + np.uint64(1)) * HASH_BASE
            ids = self._keys.find(hashes)
            matches = np.flatnonzero((ids != ABSENT) & (ids != self._incomplete))
            edges.append(
                np.array(
                    [
                        sources[matches],
                        sources[matches] + (len(edges) + 1) * n_words,
                        ids[matches],
                    ],
                    np.int32,
                )
            )
            extendable = np.flatnonzero((ids != ABSENT) & (sources >= n_words))
            sources = sources[extendable] - n_words
            hashes = hashes[extendable]
        edges = np.hstack(edges)
        unmatched = np.flatnonzero(
            np.bincount(edges[1] - n_words, minlength=len(data)) == 0
        )
        edges = np.hstack(
            [
                edges,
                np.array(
                    [unmatched, unmatched + n_words, self._byte_ids[data[unmatched]]],
                    np.int32,
                ),
            ]
        )
        return tuple(edges.take(np.argsort(edges[1], kind="stable"), axis=1))

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece ending at each byte, or ``ABSENT`` if none ends there.

        ``words`` holds words of equal length, one per column.
        """
        n_words = words.shape[1]
        n_nodes = words.size + words.shape[1]
        sources, targets, ids = self._lattice(words)
        best_scores = np.full(n_nodes, -np.inf)
        last_id = np.full(n_nodes, self._byte_ids[0])
        best_scores[:n_words], backpointers = 0, np.zeros(n_nodes, np.int32)
        for start, stop in pairwise(
            np.searchsorted(targets, np.arange(n_words, n_nodes + 1, n_words)).tolist()
        ):
            source = sources[start:stop]
            target = targets[start:stop]
            piece = ids[start:stop]
            path_scores = best_scores[source] + self._scores[piece]
            if self._may_follow:
                path_scores[self._allowed(last_id[source] << 32 | piece) == 0] = -np.inf
            np.maximum.at(best_scores, target, path_scores)
            best_edges = np.flatnonzero(path_scores == best_scores[target])
            backpointers[target[best_edges]], last_id[target[best_edges]] = (
                source[best_edges],
                piece[best_edges],
            )

        path = np.full(n_nodes, ABSENT)
        nodes = np.arange(words.size, n_nodes)
        while len(nodes):
            path[nodes], nodes = last_id[nodes], backpointers[nodes]
            nodes = nodes[nodes >= n_words]
        return path[n_words:].reshape(words.shape)
