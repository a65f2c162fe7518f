"""NumPy helpers for the work inside a task: ragged arrays, hashing and batched lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
ABSENT = -1


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive ``hashes``, made by joining windows of up to half the length."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        covered = covered + step
    return hashes


def find_window_starts(owners: np.ndarray, length: int) -> np.ndarray:
    """The places from which ``length`` consecutive elements have the same owner. Owners must be sorted."""
    last = owners[length - 1 :]
    return np.flatnonzero(owners[: len(last)] == last)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive lists starts, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of the ``columns`` changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def find_marked_runs(
    marked: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of marked elements with one owner."""
    offsets = find_run_offsets(marked, owners)
    kept = marked[offsets[:-1]]
    return offsets[:-1][kept], offsets[1:][kept]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_list_array(
    owners: np.ndarray, n_owners: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """One list for each owner, empty for those without values. The values must be sorted by owner."""
    return lists(lengths_to_offsets(np.bincount(owners, minlength=n_owners)), values)


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, and the offsets of the lists. A null list is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


class SortedKeyIndex:
    """A fixed map from 64-bit keys to integers that answers a whole array of probes at once.

    The scrambled keys lie in sorted order. A directory of their leading bits takes the place of a binary search.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        scrambled = keys.astype(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(scrambled)
        bits = len(keys).bit_length() + 2
        self._keys = np.append(scrambled[order], ~np.uint64(0))
        self._values = np.append(values[order], ABSENT).astype(np.int64)
        self._shift = 64 - bits
        self._directory = np.searchsorted(
            self._keys, np.arange(1 << bits, dtype=np.uint64) << self._shift
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``ABSENT``."""
        wanted = keys.ravel().view(np.uint64) * GOLDEN_RATIO_64
        slots = self._directory[(wanted >> self._shift).view(np.int64)]
        behind = np.flatnonzero(self._keys[slots] < wanted)
        while len(behind):
            slots[behind] += 1
            behind = behind[self._keys[slots[behind]] < wanted[behind]]
        return np.where(
            self._keys[slots] == wanted, self._values[slots], ABSENT
        ).reshape(keys.shape)


class MemoizedFunction:
    """Remembers what a costly ``function`` of non-negative integers returned, in a hash table of fixed size.

    Both take arrays. Once the table is half full, further results are computed but no longer kept.
    """

    def __init__(self, function: Callable[[np.ndarray], np.ndarray], bits: int):
        self._function = function
        self._shift = 64 - bits
        self._room = 1 << (bits - 1)
        self._keys = np.full(1 << bits, ABSENT)
        self._values = np.zeros(1 << bits, np.int64)

    @property
    def is_full(self) -> bool:
        return self._room < 0

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)
        moving = elsewhere = np.flatnonzero(self._keys[slots] != keys)
        while len(moving):
            held = self._keys[slots[moving]]
            moving = moving[(held != keys[moving]) & (held != ABSENT)]
            slots[moving] = (slots[moving] + 1) % len(self._keys)
        values = self._values[slots]
        missed = elsewhere[self._keys[slots[elsewhere]] == ABSENT]
        if len(missed):
            new, inverse = np.unique(keys[missed], return_inverse=True)
            values[missed] = self._function(new)[inverse]
            self._room -= len(new)
            if not self.is_full:
                free, first = np.unique(slots[missed], return_index=True)
                self._keys[free], self._values[free] = (
                    keys[missed[first]],
                    values[missed[first]],
                )
        return values
