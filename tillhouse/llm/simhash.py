"""SimHash fingerprints of word windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges

# The weights in a window must sum to less than 2**16.
MAX_WINDOW_WORDS = 512
WORD_BATCH_SIZE = 4096

BLOCKS, BLOCK_BITS = 4, 16
PAIR_BATCH_SIZE = 1 << 20


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts_by_width: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute the weighted 64-bit SimHash of each word window, keyed by width. Window starts must be ascending.

    All widths share one prefix sum of the per-bit votes, so the cost per window is independent of its width.
    """
    fingerprints = {
        width: np.empty(len(starts), np.uint64)
        for width, starts in starts_by_width.items()
    }
    cum_weights = sizes_to_offsets(weights)
    for offset in range(0, len(hashes), WORD_BATCH_SIZE):
        batch = slice(
            offset, offset + WORD_BATCH_SIZE + max(starts_by_width, default=0)
        )
        # Pack four 16-bit counters into each uint64. Carries between them cancel when prefix sums are subtracted.
        votes = (
            np.unpackbits(hashes[batch].view(np.uint8))
            .astype(np.uint16)
            .view(np.uint64)
            .reshape(-1, 16)
        )
        votes *= weights[batch, None].astype(np.uint64)
        cum_votes = np.zeros((len(votes) + 1, 16), np.uint64)
        np.cumsum(votes, axis=0, out=cum_votes[1:])
        for width, starts in starts_by_width.items():
            in_batch = slice(
                *np.searchsorted(starts, [offset, offset + WORD_BATCH_SIZE])
            )
            pos = starts[in_batch]
            sums = (
                cum_votes.take(pos - offset + width, axis=0)
                - cum_votes.take(pos - offset, axis=0)
            ).view(np.uint16)
            threshold = ((cum_weights[pos + width] - cum_weights[pos]) // 2).astype(
                np.uint16
            )
            fingerprints[width][in_batch] = np.packbits(sums > threshold[:, None]).view(
                np.uint64
            )
    return fingerprints


class HammingIndex:
    """Hamming radius search using multi-index hashing.

    Fingerprints within the radius differ by at most radius // 4 bits in at least one of their four blocks. A search
    probes every such variant of each block, so there are no false negatives and the index doesn't grow with the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        values = np.arange(1 << BLOCK_BITS).astype(np.uint16)
        self._flips = values[np.bitwise_count(values) <= radius // BLOCKS]
        self._tables = []
        for keys in _split_into_blocks(fingerprints):
            sizes = np.bincount(keys, minlength=len(values)).astype(np.int32)
            postings = np.argsort(keys, kind="stable").astype(np.int32)
            self._tables.append(
                (sizes, sizes_to_offsets(sizes).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) for pairs within the radius. Pairs may repeat."""
        batch_size = max(1, PAIR_BATCH_SIZE // max(len(self._flips), len(self._prints)))
        for keys, (sizes, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            for start in range(0, len(keys), batch_size):
                variants = (
                    keys[start : start + batch_size, None] ^ self._flips
                ).ravel()
                hits = np.flatnonzero(sizes.take(variants))
                hit_queries = start + hits // len(self._flips)
                slots = variants[hits].astype(np.int64)
                query_idx = np.repeat(hit_queries, sizes[slots])
                entry_idx = postings[concat_ranges(offsets[slots], sizes[slots])]
                within_radius = (
                    np.bitwise_count(queries[query_idx] ^ self._prints.take(entry_idx))
                    <= self._radius
                )
                yield query_idx[within_radius], entry_idx[within_radius]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
