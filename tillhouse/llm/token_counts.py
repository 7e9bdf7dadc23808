"""Exact token counts for texts of any length, using overlap resynchronization.

A long text is split into overlapping chunks that are encoded by separate tasks. Adjacent chunks are spliced at a
pre-token boundary they share, far enough from both chunk edges to be unaffected by the split. No merge crosses such
a boundary and the pre-tokenizer pattern restarts there, so the left chunk's tokens are correct before it and the
right chunk's after it. Tasks only emit the boundaries inside the overlaps. If adjacent chunks share no boundary,
the text is retried with a larger overlap.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.long_texts import (
    TEXT_KEY,
    distribute_chunks,
    restore_duplicates,
    split_by_length,
)
from tillhouse.llm.tasks import make_arrow_udf, map_batches, slice_batches
from tillhouse.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    Encoder,
    encoder_for,
    broadcast_vocabulary,
    find_word_ends,
)
from tillhouse.storage.scratch import materialize_and_count

# Chunking only affects boundaries this close to an edge: the length of a special token plus an adjacent contraction.
EDGE_MARGIN_CHARS = 32
OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 1 << 14, overlap: int = 128
) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens, matching the tokenizers library's count without added special tokens.

    Texts that fit in one chunk are not shuffled. Null and empty texts have a count of 0. Each input row produces
    one output row, even if its id is null or duplicated. Other columns are dropped.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    count_udf = make_arrow_udf(
        lambda texts: pc.list_value_length(encoder_for(vocabulary.value).encode(texts)),
        "long",
        ENCODE_BATCH_BYTES,
    )
    short_docs, long_docs = split_by_length(docs, chunk_chars + overlap)
    results = [short_docs.withColumn("n_tokens", count_udf("text"))]
    pending = long_docs
    while True:
        counts = _count_in_chunks(
            pending, vocabulary, max(chunk_chars, overlap), overlap
        )
        counts, n_failed = materialize_and_count(counts, ~F.col("aligned"))
        results.append(restore_duplicates(counts.filter("aligned")))
        if not n_failed:
            return reduce(
                DataFrame.union,
                (df.select("doc_id", "n_bytes", "n_tokens") for df in results),
            )
        failed = counts.filter(~F.col("aligned"))
        pending = long_docs.join(
            failed,
            [long_docs[key].eqNullSafe(failed[key]) for key in ("doc_id", "text_hash")],
            "semi",
        )
        overlap *= OVERLAP_GROWTH_FACTOR


def _count_in_chunks(
    texts: DataFrame, vocabulary: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return each text's n_tokens and whether all adjacent chunks `aligned`. The count is only valid if they did."""

    def get_chunk_ranges(length: int) -> list[tuple[int, int]]:
        return [
            (start, min(start + stride + overlap, length))
            for start in range(0, max(length - overlap, 1), stride)
        ]

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = encoder_for(vocabulary.value)
        for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
            totals = pc.list_value_length(encoder.encode(batch["text"])).to_pylist()
            chunks = batch.to_pylist()
            yield {name: batch[name] for name in [*TEXT_KEY, "piece"]} | {
                "head": [_head_boundaries(encoder, chunk, overlap) for chunk in chunks],
                "tail": [
                    _tail_boundaries(encoder, chunk, overlap, total)
                    for chunk, total in zip(chunks, totals)
                ],
                "final": [
                    total if chunk["is_last"] else None
                    for chunk, total in zip(chunks, totals)
                ],
            }

    chunks = distribute_chunks(texts, get_chunk_ranges)
    key_schema = chunks.select(*TEXT_KEY, "piece").schema.toDDL()
    encoded = map_batches(
        chunks,
        encode_chunks,
        f"{key_schema}, head map<int, int>, tail map<int, int>, final int",
    )
    is_tail = F.col("seam") > F.col("piece")
    chunk_pairs = (
        encoded.withColumn("seam", F.explode(F.array("piece", F.col("piece") + 1)))
        .filter(F.col("seam") > 0)
        .groupBy(*TEXT_KEY, "seam")
        .agg(
            F.first(F.when(is_tail, F.col("tail")), ignorenulls=True).alias("left"),
            F.first(F.when(~is_tail, F.col("head")), ignorenulls=True).alias("right"),
            F.max(F.when(is_tail, F.col("final"))).alias("final"),
        )
    )
    # Add the left chunk's tokens before the splice point, and subtract the right chunk's to avoid double counting.
    splice_pos = F.array_min(F.array_intersect(F.map_keys("left"), F.map_keys("right")))
    delta = F.coalesce("final", F.col("left")[splice_pos] - F.col("right")[splice_pos])
    return chunk_pairs.groupBy(*TEXT_KEY).agg(
        F.sum(delta).alias("n_tokens"), F.every(F.isnotnull(delta)).alias("aligned")
    )


def _head_boundaries(
    encoder: Encoder, chunk: dict, overlap: int
) -> list[tuple[int, int]]:
    """Return (offset in overlap, preceding token count) for each stable boundary in the chunk's leading overlap."""
    boundaries, _ = encoder.boundaries(
        chunk["text"][:overlap] if chunk["piece"] else ""
    )
    return [
        (pos, n_before)
        for pos, n_before in boundaries.items()
        if _is_stable_boundary(pos, overlap)
    ]


def _tail_boundaries(
    encoder: Encoder, chunk: dict, overlap: int, total_tokens: int
) -> list[tuple[int, int]]:
    """Return (offset in overlap, preceding token count) for each stable boundary in the chunk's trailing overlap.

    Token offsets are only needed from the last word end before the overlap, so only that suffix is re-encoded.
    """
    if chunk["is_last"]:
        return []
    body = chunk["text"][:-overlap].encode()
    prefix = body[
        find_word_ends(np.frombuffer(body, np.uint8)).max(initial=0) :
    ].decode()
    boundaries, tail_tokens = encoder.boundaries(prefix + chunk["text"][-overlap:])
    shifted = (
        (pos - len(prefix), total_tokens - tail_tokens + n_before)
        for pos, n_before in boundaries.items()
    )
    return [
        (pos, n_before)
        for pos, n_before in shifted
        if _is_stable_boundary(pos, overlap)
    ]


def _is_stable_boundary(pos: int, overlap: int) -> bool:
    return EDGE_MARGIN_CHARS <= pos <= overlap - EDGE_MARGIN_CHARS
