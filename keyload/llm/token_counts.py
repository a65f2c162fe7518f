"""Count tokens without materializing them by running a compiled transducer over chunks of text.

Texts are split into fixed-length chunks that are processed in lockstep. Each chunk produces a map from its possible
entry states to an exit state and a token count. A parallel prefix scan composes these maps to give the exact
cumulative count at every chunk, even when a word spans many chunks.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import normalizers

from keyload.llm.arrays import ABSENT, lengths_to_offsets
from keyload.llm.frames import sliced_udf, text_of
from keyload.llm.transducer import (
    ADDED_TOKEN_SENTINEL,
    START_STATE,
    CountingTransducer,
    WordBpe,
)

# Prime, so that chunk boundaries hit every phase of a periodic word and all entry states are found in few passes.
CHUNK_CHARS = 251
LOOKBACK_CHARS = 32
CHUNKS_AT_ONCE = 1 << 13
COUNTING_SLICE_BYTES = 2 << 20


def _run(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.zeros(len(chunks), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, token_counts = transducer.step(states, symbols)
        totals += token_counts
    return states, totals


def compute_chunk_transitions(
    transducer: CountingTransducer, state: int, chunks: np.ndarray
) -> np.ndarray:
    """Return the entry state, exit state and token count of each chunk, for every candidate entry state.

    Each chunk is first run speculatively from the state implied by the preceding word. It is then rerun from each
    exit state of the previous chunk until no new states appear. The first chunk starts in ``state``.
    """
    lookback = chunks[:-1, -LOOKBACK_CHARS:]
    in_last_word = np.cumsum(lookback[:, ::-1] == ord(" "), axis=1)[:, ::-1] == 0
    predicted_states, _ = _run(
        transducer,
        np.full(len(lookback), START_STATE),
        np.where(in_last_word, lookback, ord(" ")),
    )
    indices = np.arange(len(chunks))
    entries = np.append(state, predicted_states)
    transitions = np.empty((3, len(chunks), 0), np.int64)
    n_tried = np.zeros(len(chunks), np.int64)
    while len(indices):
        if n_tried[indices].max() == transitions.shape[2]:
            transitions = np.pad(
                transitions, ((0, 0), (0, 0), (0, 1)), constant_values=ABSENT
            )
        exits, token_counts = _run(transducer, entries, chunks[indices])
        transitions[:, indices, n_tried[indices]] = entries, exits, token_counts
        n_tried[indices] += 1
        indices, entries = (
            indices[indices + 1 < len(chunks)] + 1,
            exits[indices + 1 < len(chunks)],
        )
        is_new_state = (transitions[0, indices] != entries[:, None]).all(axis=1)
        indices = indices[is_new_state]
        entries = entries[is_new_state]
    return transitions


def prefix_scan(
    entries: np.ndarray, exits: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return cumulative token counts per chunk and the final state, using a Hillis-Steele scan (log2(chunks) steps)."""
    totals = token_counts.copy()
    next_slots = np.empty_like(exits)
    next_entries = np.vstack([entries[1:], exits[-1:]])
    for slot in range(exits.shape[1]):
        next_slots[:, slot] = (next_entries == exits[:, slot, None]).argmax(axis=1)
    stride = 1
    while stride < len(totals):
        prefix_slots = next_slots[:-stride]
        totals[stride:] = totals[:-stride] + np.take_along_axis(
            totals[stride:], prefix_slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(
            next_slots[stride:], prefix_slots, axis=1
        )
        stride *= 2
    return totals[:, 0], int(exits[-1, next_slots[-1, 0]])


class TokenCounter:
    """Counts tokens in arrays of texts. The transducer is compiled lazily and cached for the lifetime of a task."""

    def __init__(self, bpe: WordBpe):
        self._bpe = bpe
        self._added = re.compile(
            "|".join(map(re.escape, sorted(bpe.added_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    @cached_property
    def _machine(self) -> CountingTransducer:
        return CountingTransducer(self._bpe)

    def _padded(self, text: str) -> str:
        """Normalize the text for the transducer and pad it with at least one space to a multiple of the chunk size."""
        parts = self._added.split(text)
        normalize_nfc = normalizers.NFC().normalize_str
        parts = (
            part if unicodedata.is_normalized("NFC", part) else normalize_nfc(part)
            for part in parts
        )
        text = ADDED_TOKEN_SENTINEL.join(parts)
        return text + " " * (CHUNK_CHARS - len(text) % CHUNK_CHARS)

    def __call__(self, texts: pa.Array) -> pa.Array:
        padded = [self._padded(text) for text in texts.to_pylist()]
        chunks = np.frombuffer(
            "".join(padded).encode("utf-32-le", "surrogatepass"), "<u4"
        ).reshape(-1, CHUNK_CHARS)
        running_totals = [np.zeros(1, np.int64)]
        state = START_STATE
        for start in range(0, len(chunks), CHUNKS_AT_ONCE):
            state = self._machine.forget(state) if self._machine.is_full else state
            totals, state = prefix_scan(
                *compute_chunk_transitions(
                    self._machine, state, chunks[start : start + CHUNKS_AT_ONCE]
                )
            )
            running_totals.append(running_totals[-1][-1] + totals)
        return pa.array(
            np.diff(
                np.concatenate(running_totals)[
                    lengths_to_offsets([len(text) for text in padded]) // CHUNK_CHARS
                ]
            )
        )


def with_token_counts(
    docs: DataFrame, bpe: WordBpe, *, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each text, excluding BOS and EOS tokens.

    Each occurrence of an added token counts as one token. No shuffle is required.

    Texts are never truncated. Null, empty and blank texts have a count of 0. All rows (including duplicates) and
    columns are preserved, except that an existing ``output`` column is replaced. Empty input produces empty output.
    """
    return docs.withColumn(
        output,
        sliced_udf(TokenCounter(bpe), "bigint", COUNTING_SLICE_BYTES)(text_of(text)),
    )
