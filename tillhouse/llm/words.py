"""Vectorised tokenisation of text batches into words, represented as byte ranges and 64-bit hashes.

Operators treat words with equal hashes as equal. Two distinct words collide with probability 2**-64.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64

# Words up to this length are hashed in vectorised 8-byte chunks; longer words are hashed individually.
LONG_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

ASCII_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Spaces and punctuation from Latin-1 and the Unicode general and CJK punctuation blocks.
OTHER_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class Words:
    """A tokenised batch. Word i is `data[starts[i]:ends[i]]`, and text t spans words `offsets[t]:offsets[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive words within a single text."""
        return np.flatnonzero(
            np.arange(width, len(self) + width)
            <= np.repeat(self.offsets[1:], self.counts)
        )

    def passage(self, start: int, stop: int) -> bytes:
        """Return the bytes from word `start` to word `stop` (exclusive), including the whitespace between words."""
        return self.data[self.starts[start] : self.ends[stop - 1]]

    def eight_bytes(
        self, offset: int = 0, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Read eight bytes of each selected word, starting at `offset`, as a zero-padded uint64."""
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return (
            u64_view[self.starts[indices] + offset]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[indices] - offset, 8)]
        )

    def hashes(self) -> np.ndarray:
        hashes = mix64(self.eight_bytes() + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        remaining = np.flatnonzero(self.lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            hashes[remaining] = mix64(
                hashes[remaining] ^ self.eight_bytes(offset, remaining)
            )
            remaining = remaining[self.lengths[remaining] > offset + 8]
        hashes[remaining] = np.array(
            [xxh3_64_intdigest(self.passage(i, i + 1)) for i in remaining], np.uint64
        )
        return hashes

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return all words as strings, or only those at `indices`, which must be in ascending order."""
        bounds = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(bounds) - 1, 2))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array, translation: bytes | None = None) -> Words:
    """Split non-null texts on whitespace after applying an optional byte translation table."""
    data, text_offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    padded = data.tobytes().translate(translation) + b" " * 8
    bounds = np.flatnonzero(
        np.diff(is_space(np.frombuffer(padded, np.uint8)), prepend=True)
    )
    starts = bounds[0::2].copy()
    ends = bounds[1::2].copy()
    return Words(padded, starts, ends, np.searchsorted(starts, text_offsets))


def lower_words(texts: pa.Array) -> Words:
    """Split texts into ASCII-lowercased words."""
    return split_words(pc.ascii_lower(texts))


def plain_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating punctuation as whitespace."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), OTHER_PUNCTUATION, " "
    )
    return split_words(normalized, ASCII_PUNCTUATION_TO_SPACE)
