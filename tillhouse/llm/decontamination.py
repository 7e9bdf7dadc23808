"""Benchmark decontamination: find documents that quote an item from a test set.

Each document is scanned with sliding windows of roughly the items' lengths. Windows whose SimHash is within a
Hamming radius of an item's become candidates, which are verified by exact weighted Jaccard similarity over shingles.
Case and punctuation are ignored. Words are weighted by length, since short words carry little information, and a
shingle's weight is the sum of its word weights.

Items of similar length share one window width. An item is indexed by all of its windows of that width, and
document windows advance one word at a time.

The shingles that a window shares with an item give an upper bound on their similarity. Spans whose bound is too low
are pruned before fingerprinting. Edits can move a fingerprint outside any practical radius, so windows whose bound
exceeds the best candidate's similarity are also verified. The result is equivalent to comparing every window with
every item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_starts,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    with_document_key,
    whole_text,
)
from tillhouse.llm.simhash import MAX_WINDOW_WORDS, HammingIndex, window_fingerprints
from tillhouse.llm.tasks import map_batches, slice_batches
from tillhouse.llm.words import Words, plain_words
from tillhouse.storage.scratch import materialize

MAX_WORD_WEIGHT = 12


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document window to a benchmark item.

    Item lines with at least `min_line_words` words are also matched individually, because reformatting and line
    deduplication can split up a quotation. An item's first and last lines are also matched as one passage if they
    fill a shingle: they share lines with the surrounding text, so they survive line deduplication when a quotation
    is repeated.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_line_words: int = 13

    @property
    def radius(self) -> int:
        """Expected Hamming distance between the 64-bit fingerprints of two texts at `min_similarity`."""
        cosine = 2 * self.min_similarity / (1 + self.min_similarity)
        return math.ceil(64 * math.acos(cosine) / math.pi)


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Add a `contaminated` flag and a `quoted` array of (item_id, similarity), replacing columns with those names.

    `quoted` holds the best similarity for each matched item, sorted by item_id. Null and empty documents are never
    flagged, and duplicate rows get identical results.

    The benchmark has the columns item_id and text. It is broadcast in shards of at most `shard_bytes` (excluding
    each shard's largest item), and the documents are scanned once per shard. Items without words never match, an
    item shorter than a shingle is treated as a single shingle, and items that share an id are reported as one.
    """
    shards = _iter_shards(_extract_passages(benchmark, config), shard_bytes)
    shard_matches = [
        _search_shard(with_document_key(docs), shard, config) for shard in shards
    ]
    quoted_df = (
        reduce(DataFrame.union, shard_matches)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(F.max("similarity").alias("similarity"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "similarity"))).alias(
                "quoted"
            )
        )
    )
    joined_df, result_col = join_document_results(docs, quoted_df)
    output_columns = {
        "contaminated": F.isnotnull(result_col),
        "quoted": F.coalesce(F.col(result_col)["quoted"], F.array()),
    }
    return joined_df.withColumns(output_columns).drop(result_col)


class BenchmarkIndex:
    """Search index over one benchmark shard, with a Hamming index for each window width."""

    def __init__(self, items: pa.Array, config: MatchConfig):
        self._matching = config
        self._words = words = plain_words(items)
        self._hashes = words.hashes()
        self._weights = _weights(words)
        widths = np.array([window_width(count) for count in words.counts], int)
        self._starts = {}
        for width in np.unique(widths[words.counts > 0]).tolist():
            starts = words.window_starts(width)
            self._starts[width] = starts[widths[words.owners[starts]] == width]
        fingerprints_by_width = window_fingerprints(
            self._hashes, self._weights, self._starts
        )
        self._indexes = {
            width: HammingIndex(fingerprints, config.radius)
            for width, fingerprints in fingerprints_by_width.items()
        }
        self._shingle_widths = np.minimum(words.counts, config.shingle_words)
        self._rare = [
            RareShingleIndex(
                words, self._shingle_widths == width, width, config.min_similarity
            )
            for width in np.unique(self._shingle_widths[words.counts > 0]).tolist()
        ]

    def quotations(self, texts: pa.Array) -> dict[tuple[int, int], float]:
        """Return the best similarity for each (text index, item index) pair that meets `min_similarity`."""
        words = plain_words(texts)
        hashes, weights = words.hashes(), _weights(words)
        feasible_windows = {}
        search_mask = np.zeros(len(words), bool)
        for text_idx, item_idx in (
            pair
            for rare_index in self._rare
            for pair in rare_index.pairs(words, hashes)
        ):
            text_start, text_end = words.offsets[text_idx : text_idx + 2]
            starts, bounds = self._possible_begins(
                item_idx, hashes[text_start:text_end], weights[text_start:text_end]
            )
            if len(starts):
                feasible_windows[text_idx, item_idx] = text_start + starts, bounds
            for start in (text_start + starts).tolist():
                search_mask[
                    max(start, text_start) : min(
                        start + self._words.counts[item_idx], text_end
                    )
                ] = True

        matches = {}
        candidates = self._candidates(
            words, hashes, weights, np.flatnonzero(search_mask)
        )
        for (text_idx, item_idx), (starts, bounds) in feasible_windows.items():
            text_start, text_end = words.offsets[text_idx : text_idx + 2]
            item_shingles = self._item_shingles(item_idx)
            similarity = 0.0
            search_order = np.lexsort(
                (-bounds, ~np.isin(starts, list(candidates[text_idx, item_idx])))
            )
            for start, bound in zip(
                starts[search_order].tolist(), bounds[search_order].tolist()
            ):
                if bound > similarity:
                    window = slice(
                        max(start, text_start),
                        min(start + self._words.counts[item_idx], text_end),
                    )
                    window_shingles = _shingles(
                        hashes[window], weights[window], self._shingle_widths[item_idx]
                    )
                    similarity = max(
                        similarity, _weighted_jaccard(item_shingles, window_shingles)
                    )
            if similarity >= self._matching.min_similarity:
                matches[text_idx, item_idx] = similarity
        return matches

    def _item_shingles(self, item_idx: int) -> dict[int, int]:
        item_slice = slice(*self._words.offsets[item_idx : item_idx + 2])
        return _shingles(
            self._hashes[item_slice],
            self._weights[item_slice],
            self._shingle_widths[item_idx],
        )

    def _possible_begins(
        self, item_idx: int, hashes: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets in one text where a match could start, and a similarity upper bound for each.

        A match may be truncated at either end of the text, so offsets can be negative.
        """
        item_shingles = self._item_shingles(item_idx)
        width = self._shingle_widths[item_idx]
        shingle_weights = _shingle_weights(weights, width)
        is_shared = np.isin(
            rolling_hashes(hashes, width)[: len(shingle_weights)],
            np.fromiter(item_shingles, np.uint64),
        )
        prefix_sums = sizes_to_offsets(shingle_weights * is_shared)
        num_shingles = self._words.counts[item_idx] - width + 1
        starts = np.arange(1 - num_shingles, len(is_shared))
        shared_weights = prefix_sums.take(
            starts + num_shingles, mode="clip"
        ) - prefix_sums.take(starts, mode="clip")
        bounds = np.minimum(shared_weights / sum(item_shingles.values()), 1)
        meets_threshold = bounds >= self._matching.min_similarity
        return starts[meets_threshold], bounds[meets_threshold]

    def _candidates(
        self,
        words: Words,
        hashes: np.ndarray,
        weights: np.ndarray,
        positions: np.ndarray,
    ) -> dict[tuple[int, int], set[int]]:
        """Return the start offsets implied by SimHash matches for each (text index, item index) pair.

        Every window fully contained in the given word positions is looked up.
        """
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        run_offsets = np.append(
            run_starts(text_indices, positions - np.arange(len(positions))),
            len(positions),
        )
        remaining_words = np.repeat(run_offsets[1:], np.diff(run_offsets)) - np.arange(
            len(positions)
        )
        starts = {
            width: np.flatnonzero(remaining_words >= width) for width in self._indexes
        }
        candidates = defaultdict(set)
        for width, fingerprints in window_fingerprints(
            hashes[positions], weights[positions], starts
        ).items():
            for windows, entries in self._indexes[width].search(fingerprints):
                query_starts = starts[width][windows]
                entry_starts = self._starts[width][entries]
                item_indices = self._words.owners[entry_starts]
                match_starts = positions[query_starts] - (
                    entry_starts - self._words.offsets[item_indices]
                )
                for text_idx, item_idx, start in zip(
                    text_indices[query_starts].tolist(),
                    item_indices.tolist(),
                    match_starts.tolist(),
                ):
                    candidates[text_idx, item_idx].add(start)
        return candidates


class RareShingleIndex:
    """Inverted index of each selected item's rarest shingles, used for prefix filtering.

    Enough shingles are indexed per item that any matching text must contain at least one of them.
    """

    def __init__(
        self, items: Words, item_mask: np.ndarray, width: int, min_similarity: float
    ):
        shingles = rolling_hashes(items.hashes(), width)
        positions = items.window_starts(width)
        positions = positions[item_mask[items.owners[positions]]]
        positions = positions[np.argsort(shingles[positions], kind="stable")]
        positions = positions[run_starts(shingles[positions], items.owners[positions])]
        _, frequencies = np.unique(shingles[positions], return_counts=True)
        positions = positions[
            np.lexsort((np.repeat(frequencies, frequencies), items.owners[positions]))
        ]
        item_indices = items.owners[positions]
        weights = _shingle_weights(_weights(items), width)[positions]
        totals = np.bincount(item_indices, weights)
        suffix_weights = (
            np.cumsum(totals)[item_indices] - sizes_to_offsets(weights)[:-1]
        )
        positions = positions[suffix_weights / totals[item_indices] >= min_similarity]
        unique_shingles, self._sizes = np.unique(
            shingles[positions], return_counts=True
        )
        self._width, self._index, self._offsets = (
            width,
            HashIndex(unique_shingles),
            sizes_to_offsets(self._sizes),
        )
        self._items = items.owners[positions[np.argsort(shingles[positions])]]

    def pairs(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each (text index, item index) pair that shares an indexed shingle."""
        entries = self._index.find(rolling_hashes(hashes, self._width))
        positions = np.flatnonzero(entries >= 0)
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        within_text = positions + self._width <= words.offsets[text_indices + 1]
        text_indices, group_starts = np.unique(
            text_indices[within_text], return_index=True
        )
        for text_idx, text_entries in zip(
            text_indices.tolist(),
            map(np.unique, np.split(entries[positions[within_text]], group_starts[1:])),
        ):
            for item_idx in np.unique(
                self._items[
                    concat_ranges(
                        self._offsets[text_entries], self._sizes[text_entries]
                    )
                ]
            ).tolist():
                yield text_idx, item_idx


def window_width(item_words: int) -> int:
    """Return the largest width in a geometric series that fits in the item with a fifth of the width to spare."""
    width = 1
    while (
        next_width := width + max(1, width // 4)
    ) + next_width // 5 <= item_words and next_width <= MAX_WINDOW_WORDS:
        width = next_width
    return width


def _weights(words: Words) -> np.ndarray:
    return np.minimum(words.lengths, MAX_WORD_WEIGHT)


def _shingles(hashes: np.ndarray, weights: np.ndarray, width: int) -> dict[int, int]:
    """Map each distinct shingle hash to its weight."""
    if len(hashes) < width:
        return {}
    return dict(
        zip(
            rolling_hashes(hashes, width).tolist(),
            _shingle_weights(weights, width).tolist(),
        )
    )


def _shingle_weights(weights: np.ndarray, width: int) -> np.ndarray:
    return np.convolve(weights, np.ones(width, int), "valid")


def _weighted_jaccard(left: dict[int, int], right: dict[int, int]) -> float:
    return sum(left[shingle] for shingle in left.keys() & right.keys()) / sum(
        (left | right).values()
    )


def _extract_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each item into distinct passages: its full text, its long lines, and its first and last lines joined."""

    def filter_by_word_count(texts: Column, min_words: int) -> Column:
        return F.filter(
            texts, lambda text: F.regexp_count(text, F.lit(r"\S+")) >= min_words
        )

    lines = filter_by_word_count(F.split(whole_text(), "\n"), 1)
    boundary_lines = F.when(
        F.size(lines) > 2,
        F.concat_ws("\n", F.get(lines, 0), F.get(lines, F.size(lines) - 1)),
    )
    excerpts = F.concat(
        filter_by_word_count(lines, config.min_line_words),
        filter_by_word_count(F.array(boundary_lines), config.shingle_words),
    )
    texts = F.explode(F.array_append(excerpts, whole_text()))
    return benchmark.select(
        F.col("item_id").cast("long"), texts.alias("text")
    ).distinct()


def _iter_shards(items: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items into Arrow tables, doubling the shard count until each fits in `shard_bytes`.

    A shard's largest item does not count toward the limit, because a single item cannot be split.
    """
    item_bytes, num_shards = F.octet_length("text") + 8, 1
    while True:
        shard_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        sizes_df = items.groupBy(shard_expr).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        if not sizes_df.filter(F.col("bytes") > shard_bytes).count():
            return (
                items.filter(shard_expr == shard_id).toArrow()
                for shard_id in range(num_shards)
            )
        num_shards *= 2


def _search_shard(docs: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        index = BenchmarkIndex(broadcast_items.value["text"].combine_chunks(), config)
        for batch in slice_batches(batches):
            if matches := index.quotations(batch["text"]):
                row_indices, item_indices = np.array(list(matches)).T
                keys = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
                yield keys | {
                    "item_id": broadcast_items.value["item_id"].take(item_indices),
                    "similarity": list(matches.values()),
                }

    matches_df = materialize(
        map_batches(
            docs,
            search_partition,
            "rank long, text_hash long, item_id long, similarity double",
        )
    )
    broadcast_items.destroy()
    return matches_df
