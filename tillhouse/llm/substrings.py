"""Substring deduplication: remove word sequences that also occur earlier in the corpus.

Texts are streamed through suffix automata of reference shards, and the maximal spans whose matching statistics
reach the window length are removed. Matching every text against every shard would be quadratic, so each
window is routed to the one shard that can resolve it:

- A window's anchor is the minimum hash of its word n-grams (its minimizer), so equal windows have equal anchors.
- An anchor is owned by the earliest document block that contains it. That block's passages with shared anchors
  form a reference shard, and all later passages with those anchors are streamed through its automaton.
- A window with no match in the shard can still duplicate another unmatched window. These are routed again with
  the whole window as their anchor, which resolves all of them unless hashes collide.

Hashes are only used for routing; duplicates are identified by comparing the words themselves. The automata of the
shards with the highest load relative to their size are broadcast, up to a size limit. The other shards are
co-partitioned with their passages in a shuffle, and skewed shards are salted across multiple tasks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    mix64,
    concat_ranges,
    rolling_hashes,
    run_starts,
    segment_sums,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    with_document_key,
    whole_text,
    expand_struct,
)
from tillhouse.llm.steps import ShuffleCleanupSteps
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.llm.tasks import make_arrow_udf, map_batches, slice_batches
from tillhouse.llm.words import split_words

# A passage is a contiguous section of a document's text that begins at word index `start`.
PASSAGE_KEY = [*DOCUMENT_KEY, "start"]
# Rows with null text are spans to remove; rows with text are unresolved passages.
SPANS_SCHEMA = "rank long, text_hash long, start int, stop int, text string"
RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>, kept_text string"

MAX_BROADCAST_SHARDS = 256


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning the work, measured in words. None of them affects the result."""

    anchor_words: int = 8
    block_words: int = 1 << 15
    broadcast_words: int = 50_000
    lane_words: int = 50_000


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Adds n_words, n_removed, removed_spans (zero-based word indices, stop exclusive) and kept_text, replacing any
    input columns with these names. In kept_text, each remaining word retains the whitespace that followed it.

    Windows are matched against the original input. "Earlier" means in a document that `with_document_key` orders
    first, or at a lower position in the same document. Duplicate rows are treated as one document and get the same
    result. Null and empty texts have no words.
    """
    passages = with_document_key(docs).withColumn("start", F.lit(0))
    removed = []
    for attempt in count():
        with ShuffleCleanupSteps(docs.sparkSession) as steps:
            anchor_words = window if attempt else min(sharding.anchor_words, window)
            routes = steps.write(
                _assign_shards(
                    _find_anchors(passages, window, anchor_words, attempt, sharding),
                    sharding,
                    steps,
                )
            )
            routed = steps.write(
                _split_passages_by_shard(passages, routes, window, sharding)
            )
            matches = _match_passages(routed, window, sharding, steps)
            spans, n_unresolved = ShuffleCleanupSteps(
                docs.sparkSession
            ).write_and_count(matches, F.isnotnull("text"))
        removed.append(spans.filter(F.isnull("text")))
        passages = spans.filter(F.isnotnull("text")).drop("stop")
        if not n_unresolved:
            break
    by_document = reduce(DataFrame.union, removed).groupBy(*DOCUMENT_KEY)
    joined, result_col = join_document_results(
        docs, by_document.agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    return expand_struct(
        joined,
        make_arrow_udf(_remove_spans, RESULT_SCHEMA)(
            whole_text(), F.col(result_col)["spans"]
        ),
    ).drop(result_col)


def _find_anchors(
    passages: DataFrame,
    window: int,
    anchor_words: int,
    seed: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return one row per run of windows sharing an anchor: its first window, window count and anchor occurrences."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            ngram_hashes = rolling_hashes(
                mix64(words.hashes() + np.uint64(seed)), anchor_words
            )
            min_hashes = ngram_hashes.copy()
            for shift in range(1, window - anchor_words + 1):
                np.minimum(
                    min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
                )
            window_starts = words.window_starts(window)
            anchors, rows = min_hashes[window_starts], words.owners[window_starts]
            doc_positions = (
                window_starts - (words.offsets[:-1] - batch["start"].to_numpy())[rows]
            )
            run_offsets = run_starts(
                anchors, rows, doc_positions // sharding.block_words
            )
            bounds = np.append(run_offsets, len(window_starts))
            # If a window starts with its anchor and the run continues, the anchor must occur again.
            anchor_repeats = ngram_hashes[window_starts] == anchors
            anchor_repeats[bounds[1:] - 1] = False
            yield {
                name: batch[name].take(rows[run_offsets]) for name in PASSAGE_KEY
            } | {
                "anchor": anchors[run_offsets].view(np.int64),
                "first": doc_positions[run_offsets],
                "windows": np.diff(bounds),
                "occurrences": 1 + segment_sums(anchor_repeats, bounds),
            }

    schema = "rank long, text_hash long, start int, anchor long, first int, windows int, occurrences int"
    return map_batches(passages, compute_anchors, schema)


def _block_key(position_col: str, sharding: ShardingConfig) -> Column:
    return F.struct(*DOCUMENT_KEY, F.floor(F.col(position_col) / sharding.block_words))


def _assign_shards(
    anchors: DataFrame, sharding: ShardingConfig, steps: ShuffleCleanupSteps
) -> DataFrame:
    """Assign a shard to each run of windows whose anchor occurs more than once, and group the runs by passage."""
    # Materializing the owners gives them a separate shuffle, which lets Spark split the join on a skewed anchor.
    owners = steps.write(
        anchors.groupBy("anchor")
        .agg(
            F.min(_block_key("first", sharding)).alias("owner"),
            F.sum("occurrences").alias("occurrences"),
        )
        .filter(F.col("occurrences") > 1)
        .select("anchor", F.xxhash64("owner").alias("shard"))
    )
    runs = F.sort_array(F.collect_set(F.struct("first", "windows", "shard")))
    return (
        anchors.join(owners.hint("shuffle_hash"), "anchor")
        .groupBy(*PASSAGE_KEY)
        .agg(runs.alias("runs"))
    )


def _split_passages_by_shard(
    passages: DataFrame, routes: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Split passages into runs of consecutive windows routed to the same shard, and add an `is_reference` flag."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches):
            words, rows = (
                split_words(batch["text"]),
                batch["runs"].value_parent_indices().to_numpy(),
            )
            first_window, n_windows, shards = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            skipped = first_window - (np.cumsum(n_windows) - n_windows)
            run_offsets = run_starts(
                rows, shards, skipped, first_window // sharding.block_words
            )
            rows, starts = rows[run_offsets], first_window[run_offsets]
            stops = starts + np.add.reduceat(n_windows, run_offsets) + window - 1
            doc_offsets = (words.offsets[:-1] - batch["start"].to_numpy())[rows]
            texts = list(map(words.passage, doc_offsets + starts, doc_offsets + stops))
            keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            yield keys | {
                "start": starts,
                "stop": stops,
                "text": texts,
                "shard": shards[run_offsets],
            }

    routed = map_batches(
        passages.join(routes.hint("shuffle_hash"), PASSAGE_KEY),
        split_passages,
        f"{SPANS_SCHEMA}, shard long",
    )
    return routed.withColumn(
        "is_reference", F.xxhash64(_block_key("start", sharding)) == F.col("shard")
    )


def _match_passages(
    routed: DataFrame, window: int, sharding: ShardingConfig, steps: ShuffleCleanupSteps
) -> DataFrame:
    """Match each passage against its shard's automaton, returning rows with `SPANS_SCHEMA`."""
    references = routed.filter("is_reference").distinct()
    candidates = routed.filter(~F.col("is_reference"))
    length = F.col("stop") - F.col("start")
    is_reference = F.col("is_reference").cast("int")
    shard_stats = steps.write(
        routed.groupBy("shard")
        .agg(
            F.sum(length * is_reference).alias("size"),
            F.sum(length * (1 - is_reference)).alias("load"),
        )
        .filter(F.col("load") > 0)
    )
    top_shards = shard_stats.orderBy(F.col("size") / F.col("load"), "shard").take(
        MAX_BROADCAST_SHARDS
    )
    cum_sizes = accumulate(shard["size"] for shard in top_shards)
    is_broadcast = F.col("shard").isin(
        [
            row.shard
            for row, cum_size in zip(top_shards, cum_sizes)
            if cum_size <= sharding.broadcast_words
        ]
    )

    broadcast_spans = _match_broadcast(
        references.filter(is_broadcast), candidates.filter(is_broadcast), window
    )
    skewed_shards = shard_stats.filter(
        ~is_broadcast & (F.col("load") > sharding.lane_words)
    )
    salt_counts = skewed_shards.select(
        "shard", F.ceil(F.col("load") / sharding.lane_words).alias("lanes")
    )
    return broadcast_spans.union(
        _match_shuffled(
            references.union(candidates.filter(~is_broadcast)), salt_counts, window
        )
    )


def _match_broadcast(
    references: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    automata = defaultdict(SuffixAutomaton)
    for passage in references.collect():
        automata[passage.shard].add(passage.text.encode().split())
    automata_bc = candidates.sparkSession.sparkContext.broadcast(dict(automata))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for passage, words in _iter_passages(batches):
            yield from _iter_spans(
                passage,
                words,
                automata_bc.value[passage["shard"]].matching_statistics(words),
                window,
            )

    return map_batches(
        candidates, lambda batches: _batch_spans(match_batches(batches)), SPANS_SCHEMA
    )


def _match_shuffled(
    passages: DataFrame, salt_counts: DataFrame, window: int
) -> DataFrame:
    """Match passages after repartitioning by shard and salt (the `lane` column).

    Reference passages are replicated to every salt of their shard; each other passage is hashed to a single salt.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, salt), group in groupby(
            _iter_passages(batches), lambda pair: (pair[0]["shard"], pair[0]["lane"])
        ):
            automaton = SuffixAutomaton()
            for passage, words in group:
                match_lengths = (
                    automaton.add(words)
                    if passage["is_reference"]
                    else automaton.matching_statistics(words)
                )
                if salt == 0 or not passage["is_reference"]:
                    yield from _iter_spans(passage, words, match_lengths, window)

    n_salts = F.coalesce("lanes", F.lit(1))
    all_salts = F.sequence(F.lit(0), n_salts - 1)
    hashed_salt = F.array(F.pmod(F.xxhash64(*PASSAGE_KEY), n_salts))
    salted = (
        passages.join(salt_counts, "shard", "left")
        .withColumn(
            "lane",
            F.explode(F.when(F.col("is_reference"), all_salts).otherwise(hashed_salt)),
        )
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", F.desc("is_reference"), *PASSAGE_KEY)
    )
    return map_batches(
        salted, lambda batches: _batch_spans(match_batches(batches)), SPANS_SCHEMA
    )


def _iter_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[bytes]]]:
    return (
        (row, row["text"].encode().split())
        for batch in slice_batches(batches)
        for row in batch.to_pylist()
    )


def _iter_spans(
    passage: dict, words: list[bytes], match_lengths: list[int], window: int
) -> Iterator[tuple]:
    """Yield the maximal spans of matched windows, plus unmatched spans with their text for non-reference passages."""
    start, offset = 0, passage["start"]
    for is_duplicate, run in groupby(match_lengths[window - 1 :], window.__le__):
        n_windows = len(list(run))
        stop = start + n_windows + window - 1
        if is_duplicate or not passage["is_reference"]:
            text = None if is_duplicate else b" ".join(words[start:stop])
            yield passage["rank"], passage[
                "text_hash"
            ], offset + start, offset + stop, text
        start += n_windows


def _batch_spans(spans: Iterable[tuple], batch_size: int = 2048) -> Iterator[dict]:
    while batch := list(islice(spans, batch_size)):
        yield dict(zip([*PASSAGE_KEY, "stop", "text"], zip(*batch)))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = split_words(texts)
    doc_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    is_removed = np.zeros(len(words), bool)
    is_removed[concat_ranges(doc_offsets + starts, stops - starts)] = True

    removed_spans = [[] for _ in range(len(texts))]
    kept_parts = [[] for _ in range(len(texts))]
    run_offsets = run_starts(words.owners, is_removed).tolist()
    for start, stop in zip(run_offsets, [*run_offsets[1:], len(words)]):
        row = words.owners[start]
        if is_removed[start]:
            removed_spans[row].append(
                (start - words.offsets[row], stop - words.offsets[row])
            )
        elif stop < words.offsets[row + 1]:
            kept_parts[row].append(words.data[words.starts[start] : words.starts[stop]])
        else:
            kept_parts[row].append(words.passage(start, stop))
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.offsets),
        "removed_spans": removed_spans,
        "kept_text": [b"".join(parts) for parts in kept_parts],
    }
