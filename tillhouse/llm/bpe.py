"""Distributed divide-and-conquer BPE encoding, and decoding.

A long text is split recursively at its midpoint, and the leaves are encoded in separate tasks. When encodings are
merged back up the tree, only tokens near each boundary can be wrong. A window around the boundary is re-encoded,
and doubled until it exactly matches the left encoding before the boundary and the right encoding after it.

The result is exact because a token sequence is a valid BPE encoding if every adjacent pair is, and because
pre-tokenization needs only a few characters of context. The text doesn't need to contain whitespace.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.long_texts import (
    TEXT_KEY,
    distribute_chunks,
    restore_duplicates,
    split_by_length,
)
from tillhouse.llm.tasks import make_arrow_udf, map_batches, map_groups, slice_batches
from tillhouse.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    Encoder,
    encoder_for,
    broadcast_vocabulary,
)

INITIAL_WINDOW_CHARS = 192
# Twice the number of tokens that a special token or contraction can produce when split at a boundary.
MIN_MATCHING_TOKENS = 32


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 1 << 14,
    decode: bool = False,
) -> DataFrame:
    """Return `doc_id` and `ids`, matching the tokenizers library on each full text without adding special tokens.

    If `decode` is set, a `decoded` column holds the text decoded from the ids. Texts that fit in one leaf aren't
    shuffled. Null and empty texts have no ids. Every input row produces an output row, even with a null or
    duplicate `doc_id`. Other columns are dropped.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")

    def make_output(ids: pa.ListArray) -> dict:
        return {
            "ids": ids,
            "decoded": encoder_for(vocabulary.value).decode(ids) if decode else None,
        }

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
            ids = encoder_for(vocabulary.value).encode(batch["text"])
            yield dict(zip(batch.column_names, batch.columns), ids=ids)

    def encode_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            leaves | make_output(leaves["ids"]) for leaves in encode_leaves(batches)
        )

    def merge_leaves(group: pa.Table) -> dict:
        group = group.sort_by("piece")
        leaves = [
            EncodedText(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(group["text"], group["ids"])
        ]
        ids = merge_encodings(encoder_for(vocabulary.value), leaves).ids
        return {name: group[name][:1] for name in TEXT_KEY} | make_output(
            pa.ListArray.from_arrays([0, len(ids)], ids)
        )

    short_df, long_df = split_by_length(docs, leaf_chars)
    leaves = distribute_chunks(
        long_df, lambda length: split_leaf_ranges(0, length, leaf_chars)
    )
    encoded = map_batches(
        leaves, encode_leaves, f"{leaves.schema.toDDL()}, ids array<int>"
    )
    merged = map_groups(encoded, TEXT_KEY, merge_leaves, f"{schema}, copies long")
    return map_batches(
        short_df.select("doc_id", "text"), encode_unsplit, schema
    ).unionByName(restore_duplicates(merged))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids`, adding or replacing the `decoded` column. Null lists count as empty; unknown ids are skipped."""
    vocabulary = broadcast_vocabulary(encoded.sparkSession, tokenizer_path)
    decode_udf = make_arrow_udf(
        lambda ids: encoder_for(vocabulary.value).decode(ids), "string"
    )
    return encoded.withColumn("decoded", decode_udf(F.col("ids")))


def split_leaf_ranges(start: int, stop: int, leaf_chars: int) -> list[tuple[int, int]]:
    """Recursively bisect a character range into ranges of at most `leaf_chars` characters."""
    if stop - start <= leaf_chars:
        return [(start, stop)]
    middle = (start + stop) // 2
    return split_leaf_ranges(start, middle, leaf_chars) + split_leaf_ranges(
        middle, stop, leaf_chars
    )


def merge_encodings(encoder: Encoder, leaves: list[EncodedText]) -> EncodedText:
    """Merge leaf encodings into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(encoder, leaves[:middle])
    right = merge_encodings(encoder, leaves[middle:])
    radius = INITIAL_WINDOW_CHARS
    while (ids := _splice(encoder, left, right, radius)) is None:
        radius *= 2
    return EncodedText(left.text + right.text, ids)


def _splice(
    encoder: Encoder, left: EncodedText, right: EncodedText, radius: int
) -> np.ndarray | None:
    """Splice two encodings by re-encoding `radius` characters on each side. Return None unless both sides match."""
    before = left.text[-radius:]
    after = right.text[:radius]
    window = encoder.encode_one(before + after)
    head = tail = (0, 0)
    if len(left.text) > radius:
        head = _has_base_character(before) and _find_splice_point(
            left.ids, encoder.encode_one(before), window
        )
    if len(right.text) > radius:
        tail = _has_base_character(after) and _find_splice_point(
            right.ids[::-1], encoder.encode_one(after)[::-1], window[::-1]
        )
    if not (head and tail):
        return None
    (keep_left, skip_first), (keep_right, skip_last) = head, tail
    middle = window[skip_first : len(window) - skip_last]
    return np.concatenate(
        [left.ids[:keep_left], middle, right.ids[len(right.ids) - keep_right :]]
    )


def _find_splice_point(
    side_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the midpoint of a matching token run as indices into `side_ids` and `window_ids`, or None if too short.

    `overlap_ids` encodes the text they share. It ends where the side ends and starts where the window starts, so
    it aligns the two even if the text is repetitive.
    """
    match_start = len(overlap_ids) - _common_prefix_length(
        side_ids[::-1], overlap_ids[::-1]
    )
    match_end = _common_prefix_length(overlap_ids, window_ids)
    if match_end - match_start < MIN_MATCHING_TOKENS:
        return None
    middle = (match_start + match_end) // 2
    return len(side_ids) - len(overlap_ids) + middle, middle


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmax(np.append(first[:length] != second[:length], True)))


def _has_base_character(text: str) -> bool:
    """Check that the text contains a character other than a combining mark.

    Unicode normalisation reorders a run of combining marks as a whole, so a window must extend beyond the run.
    """
    return any(
        not unicodedata.category(character).startswith("M") for character in text
    )
