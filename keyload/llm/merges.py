"""Byte-pair encoding (BPE) merge rules, in the representations used to compile this package's tokenizers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, repeat

import numpy as np

from keyload.llm.arrays import ABSENT, SortedKeyIndex, lengths_to_offsets

# Maps a pair of adjacent tokens to (merge rank, merged token).
Merges = Mapping[tuple[int, int], tuple[int, int]]

NO_MERGE_RANK = 1 << 30
_NO_RULE = (NO_MERGE_RANK, ABSENT)


def iter_merge_steps(tokens: list[int], merges: Merges) -> Iterator[int]:
    """Merge ``tokens`` in place, lowest rank first and leftmost on ties, yielding the rank before each merge."""
    ranks = [rank for rank, _ in map(merges.get, pairwise(tokens), repeat(_NO_RULE))]
    while (rank := min(ranks, default=NO_MERGE_RANK)) < NO_MERGE_RANK:
        yield rank
        pos = ranks.index(rank)
        tokens[pos : pos + 2] = [merges[tokens[pos], tokens[pos + 1]][1]]
        del ranks[pos]
        if pos:
            ranks[pos - 1] = merges.get((tokens[pos - 1], tokens[pos]), _NO_RULE)[0]
        if pos < len(ranks):
            ranks[pos] = merges.get((tokens[pos], tokens[pos + 1]), _NO_RULE)[0]


class TokenAdjacency:
    """Checks which tokens can be adjacent in a valid BPE encoding.

    A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of that pair's text
    (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). ``decompositions`` lists the base tokens that
    make up each token, and ``reachable`` records whether applying the merges to them actually produces that token.
    """

    def __init__(self, decompositions: Sequence[list[int]], merges: Merges):
        histories = []
        self.reachable = np.zeros(len(decompositions), bool)
        for token, base_tokens in enumerate(decompositions):
            parts = list(base_tokens)
            history = [
                (rank, parts[0], parts[-1]) for rank in iter_merge_steps(parts, merges)
            ]
            histories.append([*history, (NO_MERGE_RANK, token, token)])
            self.reachable[token] = parts == [token]
        self._starts = lengths_to_offsets([len(history) for history in histories])
        self._next_rank, self._first, self._last = np.array(
            [step for steps in histories for step in steps], np.int32
        ).T
        pairs = np.array([left << 32 | right for left, right in merges], np.int64)
        self._ranks = SortedKeyIndex(
            pairs, np.array([rank for rank, _ in merges.values()], np.int64)
        )

    def allows(self, pairs: np.ndarray) -> np.ndarray:
        """For each ``left << 32 | right`` pair, replay both tokens' merges and check that none applies across the boundary."""
        allowed = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left = self._starts[pairs >> 32]
        right = self._starts[pairs & 0xFFFFFFFF]
        while len(pending):
            boundary_rank = self._ranks.find(
                self._last[left].astype(np.int64) << 32 | self._first[right]
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            crosses_boundary = (
                (boundary_rank != ABSENT)
                & (boundary_rank < left_rank)
                & (boundary_rank <= right_rank)
            )
            allowed[pending[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
        return allowed
