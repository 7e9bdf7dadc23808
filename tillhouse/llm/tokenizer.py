"""Fast batch encoding with a public tokenizer file, by encoding each distinct word only once."""

import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.tasks import iter_slices
from tillhouse.llm.words import is_space, text_bytes

# Each call rehashes the cached words, so a batch should contain about as many words to amortize that cost.
ENCODE_BATCH_BYTES = 3 << 20
MAX_CACHED_WORDS = 400_000
MAX_CACHED_BYTES = 32 << 20
# The tokenizers library needs on the order of a hundred bytes of memory per byte encoded in a single call.
NEW_WORD_BYTES = 1 << 13

# Tokenizers that add a leading space or merge across word boundaries encode this text differently word by word.
PROBE_TEXT = "It's of the end.\n\nA  b,\tc!\r\n12 345\n x; \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file so that executors don't need a local copy. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class WordCache:
    """A bounded cache of token ids by word. Nothing is evicted, as words seen first tend to be the most frequent."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode_fn
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given the flattened words and per-text offsets."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[n_cached:])]
        )
        if (
            n_cached < MAX_CACHED_WORDS
            and ids.nbytes + dict_array.dictionary.nbytes <= MAX_CACHED_BYTES
        ):
            self._words, self._ids = dict_array.dictionary, ids
        ids_by_word = ids.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )


class Encoder:
    """Produces the same token ids as the tokenizers library, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_each)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = PROBE_TEXT + "".join(f"a  {token.content}  b" for token in added_tokens)
        if self.encode(pa.array([probe]))[0].as_py() != self.encode_one(probe).tolist():
            raise ValueError(
                "the tokenizer must start a new token at the white space after a word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[find_word_ends(data)] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return self._memo.encode(words, np.searchsorted(word_offsets, bounds))

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def boundaries(self, text: str) -> tuple[dict[int, int], int]:
        """Return a map from each pre-token's character offset to its preceding token count, and the total count."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        pretoken_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        return {
            offsets[token_idx][0]: token_idx for token_idx in pretoken_starts.tolist()
        }, len(encoding)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens. Null lists are treated as empty; unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if not in_vocab.all():
            flat_ids = flat_ids[in_vocab]
            offsets = sizes_to_offsets(in_vocab)[offsets]
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._spellings.take(flat_ids)), " "
            )
        sequences = np.split(flat_ids, offsets[1:-1])
        return pa.array(
            [
                self._tokenizer.decode(seq.tolist(), skip_special_tokens=False)
                for seq in sequences
            ]
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for word_slice in iter_slices(words, NEW_WORD_BYTES):
            batch = words[word_slice].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of ASCII whitespace that follows a character known not to be whitespace."""
    positions = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three bytes starting with E1 to E3.
    second_last = data.take(positions - 2, mode="clip")
    third_last = data.take(positions - 3, mode="clip")
    return positions[
        (second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))
    ]
