"""Forward-backward for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

import numpy as np

from keyload.llm.arrays import lengths_to_offsets, ranges

MAX_CHAIN_WORDS = 128


class CrfPosterior:
    """The posterior over labels for a batch of sequences, given emission and transition scores.

    Each sequence is split into independent chains of up to ``MAX_CHAIN_WORDS`` words, much as a tagger processes text
    by paragraph, and all chains advance in lockstep. Messages are normalised at every step to prevent underflow.
    """

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ):
        chain_offsets = lengths_to_offsets(-(-lengths // MAX_CHAIN_WORDS))
        chains, steps = np.divmod(
            ranges(chain_offsets[:-1] * MAX_CHAIN_WORDS, lengths), MAX_CHAIN_WORDS
        )
        shape = (len(scores), MAX_CHAIN_WORDS, chain_offsets[-1])
        self._cells = steps * shape[2] + chains
        self._filled = np.zeros(shape[1:], bool)
        self._filled[steps, chains] = True
        self._moves = np.exp(transitions - transitions.max(), dtype=np.float64)
        self._evidence = np.ones(shape)
        for evidence, likelihood in zip(
            self._evidence, np.exp(scores - scores.max(axis=0))
        ):
            evidence.put(self._cells, likelihood)

        self._forward = self._evidence.copy()
        self._backward = np.ones(shape)
        for step in range(1, MAX_CHAIN_WORDS):
            self._forward[:, step] *= _normalise(
                self._moves.T @ self._forward[:, step - 1]
            )
        for step in range(MAX_CHAIN_WORDS - 1, 0, -1):
            message = _normalise(
                self._moves @ (self._evidence[:, step] * self._backward[:, step])
            )
            self._backward[:, step - 1] = np.where(self._filled[step], message, 1)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each word."""
        return _normalise(
            np.stack(
                [belief.take(self._cells) for belief in self._forward * self._backward]
            )
        )

    def transition_gradient(self, labels: np.ndarray) -> np.ndarray:
        """Return the expected label transition counts minus the counts observed in the true ``labels``."""
        transition_mask = self._filled[1:]
        alpha = self._forward[:, :-1][:, transition_mask]
        weighted_beta = (self._evidence * self._backward)[:, 1:][:, transition_mask]
        gradient = self._moves * (
            alpha
            / (alpha * (self._moves @ weighted_beta)).sum(axis=0)
            @ weighted_beta.T
        )
        successors = np.flatnonzero(self._cells >= transition_mask.shape[1])
        np.subtract.at(gradient, (labels[successors - 1], labels[successors]), 1)
        return gradient


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
