"""Small numpy helpers for ragged arrays and 64-bit hashes."""

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the `window_size` values starting at each position. Windows are truncated at the end of the array."""
    combined = hashes.copy()
    for step in range(1, min(window_size, len(hashes))):
        combined[:-step] *= GOLDEN_GAMMA
        combined[:-step] += hashes[step:]
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


class HashIndex:
    """A static index for vectorized lookups of distinct, uniformly distributed hashes."""

    def __init__(self, hashes: np.ndarray):
        bits = max(12, len(hashes).bit_length() + 1)
        self._order = np.argsort(hashes).astype(np.int32)
        self._sorted = hashes[self._order]
        self._shift = 64 - bits
        slot_sizes = np.bincount(
            (self._sorted >> self._shift).astype(np.int64), minlength=1 << bits
        )
        self._slots = sizes_to_offsets(slot_sizes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the original array, or -1 if it is not found."""
        slots = (hashes >> self._shift).view(np.int64)
        cursors = self._slots[slots]
        ends = self._slots[slots + 1]
        positions = np.full(len(hashes), -1)
        pending = np.flatnonzero(cursors < ends)
        while len(pending):
            probes = cursors[pending]
            hit = self._sorted[probes] == hashes[pending]
            positions[pending[hit]] = self._order[probes[hit]]
            cursors[pending] = probes + 1
            pending = pending[~hit & (probes + 1 < ends[pending])]
        return positions
