"""Compile a word-level BPE tokenizer into a deterministic transducer whose transitions emit token counts.

The transducer composes two state machines. The *splitter* reads characters and detects word boundaries. The *merger*
reads a word's bytes, buffers only those whose tokens could still change, and counts each token once it is final. The
product automaton has too many states to enumerate, so, as in a regex engine's lazy DFA, each transition is compiled
on first use and cached in a lookup table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, count
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from keyload.llm.arrays import MemoizedFunction
from keyload.llm.merges import iter_merge_steps

# The word pattern and preceding normalization steps that the splitter supports.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
NORMALIZERS = [{"type": "NFC"}, COLLAPSE_WHITESPACE, {"type": "Lowercase"}]
WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Splitter modes: between words, in a run of letters or symbols, or partway through a contraction.
GAP = r"\s"
LETTER = r"\p{L}"
DIGIT = r"\p{N}"
SIGN = r"[^\s\p{L}\p{N}]"
CONTRACTION_PREFIXES = {
    contraction[:size]
    for contraction in CONTRACTIONS
    for size in range(1, len(contraction))
}
# A lone surrogate never occurs in valid text, so it is a safe placeholder for added tokens such as end-of-text.
ADDED_TOKEN_SENTINEL = "\ud800"
WORD_END = b""
START_STATE = 0
SYMBOL_BITS = 21
TABLE_BITS = 21


@dataclass(frozen=True, eq=False)
class WordBpe:
    """A ``tokenizer.json`` model that lowercases, splits into words and runs byte-level BPE with an end-of-word suffix.

    ``rules`` has one (left, right, merged) row of token IDs per merge, ordered by rank. ``byte_tokens`` holds each
    byte's token ID within a word and at the end of a word.
    """

    spellings: list[bytes]
    rules: np.ndarray
    byte_tokens: tuple[list[int], list[int]]
    added_tokens: list[str]

    @classmethod
    def load(cls, path: str | Path) -> WordBpe:
        spec = json.loads(Path(path).read_bytes())
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word-end marks"
            )
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        unused_code_points = count(256)
        alphabet = [
            chr(
                byte
                if chr(byte).isprintable() and byte != 0x20
                else next(unused_code_points)
            )
            for byte in range(256)
        ]
        byte_decoder = str.maketrans(dict(zip(alphabet, range(256))))
        spellings = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            spellings[token_id] = (
                token.removesuffix(suffix).translate(byte_decoder).encode("latin-1")
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        rules = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        byte_tokens = (
            [vocab[char] for char in alphabet],
            [vocab[char + suffix] for char in alphabet],
        )
        return cls(
            spellings,
            rules,
            byte_tokens,
            [added["content"] for added in spec["added_tokens"]],
        )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        model.get("type") == "BPE"
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (spec["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0] == WORD_PRETOKENIZER
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            added[option]
            for added in spec["added_tokens"]
            for option in ("normalized", "single_word")
        )
    )


class CountingTransducer:
    """The composed splitter and merger. State IDs follow discovery order, and whitespace resets to ``START_STATE``."""

    def __init__(self, bpe: WordBpe):
        self._inner, self._final = bpe.byte_tokens
        self._sizes = [len(token_bytes) for token_bytes in bpe.spellings]
        self._merges = {
            (left, right): (rank, token)
            for rank, (left, right, token) in enumerate(bpe.rules.tolist())
        }
        self._openings = {
            token_bytes[:size]
            for token_bytes in bpe.spellings
            for size in range(1, len(token_bytes) + 1)
        }
        self._kinds = {
            char_class: pre_tokenizers.Split(Regex(char_class), "removed")
            for char_class in (GAP, LETTER, DIGIT, SIGN)
        }
        self._states = [(GAP, b"")]
        self.forget(START_STATE)

    def forget(self, state: int) -> int:
        """Clear the compiled states and transitions to bound memory use, and return the new ID of ``state``."""
        self._states = list(
            dict.fromkeys([self._states[START_STATE], self._states[state]])
        )
        self._numbers = {value: state_id for state_id, value in enumerate(self._states)}
        self._table = MemoizedFunction(self._compile, TABLE_BITS)
        self._token_ends, self._lowered = cache(self._find_token_ends), cache(
            self._find_lowered
        )
        return len(self._states) - 1

    @property
    def is_full(self) -> bool:
        return self._table.is_full

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point and return the next states and emitted token counts."""
        transitions = self._table(states << SYMBOL_BITS | symbols)
        return transitions >> 32, transitions & 0xFFFFFFFF

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        return np.array(
            [self._transition(*divmod(key, 1 << SYMBOL_BITS)) for key in keys.tolist()],
            np.int64,
        )

    def _transition(self, state: int, symbol: int) -> int:
        (mode, pending), is_added_token = (
            self._states[state],
            chr(symbol) == ADDED_TOKEN_SENTINEL,
        )
        n_emitted = int(is_added_token)
        for char, char_class in self._lowered(" " if is_added_token else chr(symbol)):
            *outputs, mode = _step_splitter(mode, char, char_class)
            for output in outputs:
                n_tokens, pending = (
                    self._merge(pending + output)
                    if output
                    else (self._finish(pending), b"")
                )
                n_emitted += n_tokens
        next_state = self._numbers.setdefault((mode, pending), len(self._states))
        if next_state == len(self._states):
            self._states.append((mode, pending))
        return next_state << 32 | n_emitted

    def _find_lowered(self, char: str) -> list[tuple[str, str]]:
        """Lowercase and classify a character using the tokenizer's Unicode tables, which differ from Python's."""
        lowered = normalizers.Lowercase().normalize_str(char)
        matchers = self._kinds.items()
        return [
            (
                c,
                next(
                    char_class
                    for char_class, matcher in matchers
                    if not matcher.pre_tokenize_str(c)
                ),
            )
            for c in lowered
        ]

    def _find_token_ends(self, data: bytes, ends_word: bool = False) -> int:
        """Return a bitmask of the byte offsets at which tokens end when ``data`` is encoded."""
        tokens = [self._inner[byte] for byte in data]
        if ends_word:
            tokens[-1] = self._final[data[-1]]
        for _ in iter_merge_steps(tokens, self._merges):
            pass
        return sum(1 << end for end in accumulate(map(self._sizes.__getitem__, tokens)))

    def _merge(self, pending: bytes) -> tuple[int, bytes]:
        """Return the number of tokens in ``pending`` that further input cannot change, and the remaining bytes.

        The token containing the last byte can start at any offset where the remainder is a prefix of some token. The
        bytes before that offset are encoded as if the input stopped there, so the token boundaries common to all
        such offsets are final.
        """
        stable_ends = -1
        for start in range(len(pending)):
            if pending[start:] in self._openings:
                stable_ends &= self._token_ends(pending[:start])
        return stable_ends.bit_count(), pending[max(stable_ends.bit_length() - 1, 0) :]

    def _finish(self, pending: bytes) -> int:
        return (
            self._find_token_ends(pending, ends_word=True).bit_count() if pending else 0
        )


def _step_splitter(mode: str, char: str, char_class: str) -> Iterator[bytes | str]:
    """Advance the splitter by one character. Yield bytes and word-end markers for the merger, then the next mode."""
    prefix = mode + char if mode in CONTRACTION_PREFIXES else None
    if prefix in CONTRACTIONS:
        yield from (
            (char.encode(), WORD_END, GAP)
            if mode == "'"
            else (prefix[1:].encode(), WORD_END, GAP)
        )
    elif prefix in CONTRACTION_PREFIXES:
        yield prefix
    else:
        if mode in CONTRACTION_PREFIXES and mode != "'":
            yield from (WORD_END, mode[1:].encode())
        mode = (
            mode
            if mode not in CONTRACTION_PREFIXES
            else SIGN if mode == "'" else LETTER
        )
        if char_class != mode:
            yield WORD_END
        if char_class != GAP:
            yield char.encode()
        if char_class == DIGIT:
            yield WORD_END
        yield (
            "'"
            if char == "'" and mode != SIGN
            else GAP if char_class == DIGIT else char_class
        )
