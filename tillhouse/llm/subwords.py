"""Subword tokenization for the language model, using a public byte-level BPE rank file.

Words are lowercased (ASCII only) and encoded with a leading space, and an end-of-text id is appended to each text.
A text's ids are packed into a binary value of 16-bit integers, which is about the size of the compressed text.
"""

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges
from tillhouse.llm.words import Words, lower_words, text_bytes

# BPE is quadratic in the pre-token length, so very long words are split into several pre-tokens.
PRETOKENIZE_PATTERN = r" ?[^ ]{1,256}| "

# The word cache has 2**CACHE_BITS slots, each holding a word's hash and up to IDS_PER_SLOT token ids.
CACHE_BITS = 21
IDS_PER_SLOT = 8
UNUSED_ID = 0xFFFF


class SubwordTokenizer:
    def __init__(self, rank_file: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, rank_file.splitlines())
        }
        self.end_id = len(ranks)
        if self.end_id >= UNUSED_ID:
            raise ValueError("the vocabulary must have fewer than 65,535 tokens")
        self.spellings = [*sorted(ranks, key=ranks.get), b""]
        self._lengths = np.array([len(token) for token in self.spellings])
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._cached_words = np.zeros(1 << CACHE_BITS, np.uint64)
        self._cached_ids = np.zeros((1 << CACHE_BITS, IDS_PER_SLOT), "<u2")

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        data, bounds = text_bytes(pc.binary_join_element_wise("", words, " "))
        ids = self._encoding.encode_to_numpy(
            str(data, "utf-8"), disallowed_special=()
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._lengths[ids]), bounds), ids
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        words = lower_words(texts)
        ids, word_offsets = self._encode_cached(words)
        offsets = word_offsets[words.offsets]
        ids = np.insert(ids, offsets[1:], self.end_id)
        bounds = (2 * (offsets + np.arange(len(offsets)))).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
        )

    def _encode_cached(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word offsets. Caching a word evicts the entry in its hash slot."""
        hashes = words.hashes()
        slots = (hashes >> (64 - CACHE_BITS)).view(np.int64)
        misses = np.flatnonzero(self._cached_words.take(slots) != hashes)
        cached = self._cached_ids.take(slots, axis=0)
        cached[misses] = UNUSED_ID
        is_used = cached != UNUSED_ID
        # View each slot's eight flags as one uint64 to count them with a single popcount.
        counts = np.bitwise_count(is_used.view(np.uint64)[:, 0]).astype(np.int64)

        encoded = self.encode_words(words.strings(misses))
        new_ids = encoded.values.to_numpy()
        new_offsets = encoded.offsets.to_numpy()
        sizes = np.diff(new_offsets)
        ids = np.insert(
            cached.take(np.flatnonzero(is_used)),
            np.repeat(sizes_to_offsets(counts)[misses], sizes),
            new_ids,
        )
        counts[misses] = sizes

        cacheable = np.flatnonzero(sizes <= IDS_PER_SLOT)
        target_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        to_cache = cacheable[first_idx]
        self._cached_words[target_slots], self._cached_ids[target_slots] = (
            hashes[misses[to_cache]],
            UNUSED_ID,
        )
        positions = concat_ranges(target_slots * IDS_PER_SLOT, sizes[to_cache])
        self._cached_ids.ravel()[positions] = new_ids[
            concat_ranges(new_offsets[to_cache], sizes[to_cache])
        ]
        return ids, sizes_to_offsets(counts)


@lru_cache(maxsize=1)
def subwords_for(rank_file: str) -> SubwordTokenizer:
    """Return this Python worker's tokenizer, whose word cache is reused across tasks."""
    return SubwordTokenizer(rank_file)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets."""
    data, bounds = text_bytes(packed)
    return data.view("<u2"), bounds // 2
