"""Noisy-channel decoding of words obfuscated by leetspeak, spacing or repetition.

Each run of identical characters has several candidate decodings, each with a channel cost for producing the
observed run. The Viterbi algorithm finds the path through this lattice that minimizes the combined channel and
character language model cost. Words with no sign of obfuscation have a single path and are skipped.
"""

import re
import string
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.character_model import NGRAM_ORDER, WORD_START, CharacterModel
from tillhouse.llm.words import Words, split_words

# Maps each leetspeak digit or symbol to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Non-whitespace characters inserted between letters to break up a word.
SEPARATORS = "*-./_~"
MIN_SPACED_LETTERS = 3
MAX_CACHED_CHARS = 64

# Channel costs in nats.
LEET_COST = 1.5
SEPARATOR_COST = 1.0
DOUBLING_COST = 6.0
STRETCHING_COST = 3.0

LETTER = 1
LEET_SIGN = 2
SEPARATOR = 4
LEET_ENDING = 8
BYTE_CLASS_FLAGS = bytes(
    LETTER * (byte >= 0x80 or character.isalpha())
    + LEET_SIGN * (character in LEET)
    + SEPARATOR * (character in SEPARATORS)
    + LEET_ENDING * (character in LEET and character != "!")
    for byte, character in enumerate(map(chr, range(256)))
)
UNAMBIGUOUS_WORD_PATTERN = re.compile(r"(?:([^\W\d_])(?!\1))*")


class Deobfuscator:
    """Deobfuscates text with a character language model, memoizing results in bounded LRU caches."""

    def __init__(self, model: CharacterModel):
        self._step = lru_cache(1 << 17)(model.step)
        self._remembered_viterbi = lru_cache(1 << 16)(self._viterbi)

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each obfuscated span with its most likely decoding."""
        lowercased = pc.utf8_lower(texts)
        words = split_words(lowercased)
        first_words, last_words = find_obfuscated_spans(words)
        text_ends = np.cumsum(pc.binary_length(lowercased).to_numpy() + 1) - 1
        spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
        restored, offset = [], 0
        for text_end, num_spans in zip(
            text_ends.tolist(),
            np.diff(np.searchsorted(first_words, words.offsets)).tolist(),
        ):
            parts = []
            for _, (start, end) in zip(range(num_spans), spans):
                parts += (
                    words.data[offset:start],
                    self.restore(words.data[start:end].decode()).encode(),
                )
                offset = end
            restored.append(b"".join([*parts, words.data[offset:text_end]]))
            offset = text_end + 1
        return pa.array(restored, pa.binary()).view(pa.string())

    def restore(self, span: str) -> str:
        """Return the most likely decoding of a span between two word boundaries.

        Unambiguous leading and trailing letters beyond the model's n-gram context cost the same on every path,
        so they are excluded from the search.
        """
        prefix_len = UNAMBIGUOUS_WORD_PATTERN.match(span).end()
        context = (WORD_START + span[:prefix_len])[1 - NGRAM_ORDER :]
        remainder = span[prefix_len:]
        suffix_len = UNAMBIGUOUS_WORD_PATTERN.match(remainder[::-1]).end() - (
            NGRAM_ORDER - 1
        )
        ambiguous = remainder[: len(remainder) - max(suffix_len, 0)]
        decode = (
            self._remembered_viterbi
            if len(ambiguous) <= MAX_CACHED_CHARS
            else self._viterbi
        )
        return (
            span[:prefix_len] + decode(context, ambiguous) + remainder[len(ambiguous) :]
        )

    def _viterbi(self, context: str, observed: str) -> str:
        paths = {context: (0.0, None)}
        for candidates in build_lattice(observed):
            next_paths = {}
            for prev_state, (path_cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    state, cost = prev_state, path_cost + channel_cost
                    for character in candidate:
                        state, step_cost = self._step(state, character)
                        cost += step_cost
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (backpointer, candidate)
            paths = next_paths
        _, backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + self._step(state, " ")[1])
        ]
        reversed_path = []
        while backpointer:
            backpointer, candidate = backpointer
            reversed_path.append(candidate)
        return "".join(reversed(reversed_path))


def build_lattice(observed: str) -> list[list[tuple[str, float]]]:
    """Return the (decoding, channel cost) candidates for each run of identical characters, unchanged run first."""
    lattice = []
    for character, run in groupby(observed):
        length = len(list(run))
        candidates = [(character * length, 0.0)]
        if character in SEPARATORS or character in string.whitespace:
            candidates.append(("", SEPARATOR_COST))
        substitution_cost = 0.0 if character.isalpha() else LEET_COST
        for letter in character if character.isalpha() else LEET.get(character, ""):
            if substitution_cost and length <= 2:
                candidates.append((letter * length, substitution_cost))
            repeat_cost = DOUBLING_COST if length == 2 else STRETCHING_COST
            candidates += [
                (letter * count, substitution_cost + repeat_cost)
                for count in (1, 2)
                if count < length
            ]
        lattice.append(candidates)
    return lattice


def find_obfuscated_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted first and last word indices of spans with more than one possible decoding.

    A span is either a sequence of spaced-out characters or a word containing a repeated letter, leetspeak or
    an internal separator.
    """
    data = np.frombuffer(words.data, np.uint8)
    flags = np.frombuffer(words.data.translate(BYTE_CLASS_FLAGS), np.uint8)
    # The buffer has trailing spaces, so indexing the neighbours of a non-space byte stays in bounds.
    symbol_offsets = np.flatnonzero(flags > LETTER)
    symbol_flags = flags[symbol_offsets]
    prev_flags = flags[symbol_offsets - 1]
    next_flags = flags[symbol_offsets + 1]
    is_leet = ((symbol_flags & LEET_SIGN > 0) & (next_flags == LETTER)) | (
        (symbol_flags & LEET_ENDING > 0) & (prev_flags == LETTER)
    )
    is_inner_separator = (
        (symbol_flags == SEPARATOR)
        & (prev_flags > 0)
        & (next_flags & (LETTER | LEET_SIGN) > 0)
    )
    flagged_offsets = [
        symbol_offsets[is_leet | is_inner_separator],
        _find_repeated_letters(data, flags),
    ]
    flagged_words = (
        np.searchsorted(words.starts, np.concatenate(flagged_offsets), "right") - 1
    )

    is_single_char = (words.lengths == 1 + (data[words.starts] >= 0xC0)) & (
        flags[words.starts] > 0
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_single_char, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    spaced_spans = [
        span
        for start, stop in np.column_stack([starts, stops])[
            stops - starts >= MIN_SPACED_LETTERS
        ].tolist()
        for span in _find_spaced_letter_spans(words, start, stop)
    ]
    first_words, last_words = np.array(spaced_spans, int).reshape(-1, 2).T
    flagged_words = np.setdiff1d(
        flagged_words, concat_ranges(first_words, last_words - first_words + 1)
    )
    return np.sort(np.append(first_words, flagged_words)), np.sort(
        np.append(last_words, flagged_words)
    )


def _find_repeated_letters(data: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return the byte offset of each letter that is immediately followed by the same letter."""
    ascii_repeats = np.flatnonzero(
        (data[1:] == data[:-1]) & (flags[1:] == LETTER) & (data[1:] < 0x80)
    )
    multibyte_starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[multibyte_starts] >= 0xE0) + (data[multibyte_starts] >= 0xF0)
    byte_matches = [
        (i >= sizes)
        | (data[multibyte_starts + i] == data[multibyte_starts + sizes + i])
        for i in range(4)
    ]
    return np.append(
        ascii_repeats, multibyte_starts[np.logical_and.reduce(byte_matches)]
    )


def _find_spaced_letter_spans(
    words: Words, start: int, stop: int
) -> list[tuple[int, int]]:
    """Split a run of single-character words into spans at text boundaries, dropping spans that are too short.

    A final letter followed by punctuation is included in the run.
    """
    if (
        stop < len(words)
        and len(words.passage(stop, stop + 1).decode().rstrip(string.punctuation)) == 1
    ):
        stop += 1
    groups = (
        list(group)
        for _, group in groupby(range(start, stop), words.owners.__getitem__)
    )
    return [
        (group[0], group[-1]) for group in groups if len(group) >= MIN_SPACED_LETTERS
    ]
