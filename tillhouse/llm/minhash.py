"""Shingle sets, b-bit MinHash signatures, and join keys for a multi-index Hamming join on those signatures."""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_starts,
)
from tillhouse.llm.words import lower_words


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes per text. The set for text t is `hashes[offsets[t]:offsets[t + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def split(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.offsets[1:-1])


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and signature layout for near-duplicate detection.

    A signature has `chunks` chunks of `chunk_size` symbols, each holding `bits` (at most 16) bits of one MinHash
    value. Two signatures within Hamming distance `max_distance` have at least one chunk that differs in at most
    `chunk_errors` symbols. With the defaults, the chance of exceeding that distance is 1 in 8,000 for a pair at
    exactly 80% similarity, and 1 in 30 million at 85%. A lower `min_percent` needs more and shorter chunks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bits: int = 12
    chunks: int = 24
    chunk_size: int = 6
    chunk_errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Build each text's shingle set. A text shorter than a shingle yields one, or none if it has no words."""
        words = lower_words(texts)
        word_hashes = words.hashes()
        shingles = rolling_hashes(word_hashes, self.shingle_words)
        for length in set(words.counts.tolist()) & set(range(1, self.shingle_words)):
            text_starts = words.offsets[:-1][words.counts == length]
            shingles[text_starts] = rolling_hashes(word_hashes, length)[text_starts]
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        hashes = shingles[concat_ranges(words.offsets[:-1], sizes)]
        offsets = sizes_to_offsets(sizes)
        for text_shingles in np.split(hashes, offsets[1:-1]):
            text_shingles.sort()
        distinct_indices = run_starts(hashes, np.repeat(np.arange(len(sizes)), sizes))
        return ShingleSets(
            hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute one signature row per shingle set. Empty sets get all zeros."""
        non_empty = np.flatnonzero(np.diff(sets.offsets))
        values = sets.hashes.astype(np.uint32)
        starts = sets.offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.symbols, len(non_empty)), np.uint32)
        for multiplier, min_hash_row in zip(
            _generate_seeds(self.symbols).astype(np.uint32) | 1, min_hashes
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=min_hash_row
            )
        signatures = np.zeros((len(sets.offsets) - 1, self.symbols), np.uint16)
        signatures[non_empty] = (min_hashes.T * GOLDEN_GAMMA) >> (64 - self.bits)
        return signatures

    def join_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute a join key for each chunk and each way of omitting `chunk_errors` symbols from it.

        This guarantees that signatures within `max_distance` share at least one key.
        """
        subsets = list(
            combinations(range(self.chunk_size), self.chunk_size - self.chunk_errors)
        )
        positions = np.concatenate(
            [
                np.array(subsets) + chunk * self.chunk_size
                for chunk in range(self.chunks)
            ]
        )
        keys = np.tile(_generate_seeds(len(positions)), (len(signatures), 1))
        for column in positions.T:
            keys = (keys + signatures[:, column]) * GOLDEN_GAMMA
        return mix64(keys)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets is at least `min_percent`."""
        n_shared = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)


def _generate_seeds(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)
