"""Train a causal self-attention model on the corpus's subword ids and use it to score texts.

The model uses a class-factored softmax: the network predicts a token's class, and the token's probability within
that class comes from corpus counts. This normalizes over the full vocabulary at the cost of a small softmax.
Classes are equal-frequency ranges of the sorted vocabulary, so tokens with a common prefix tend to share a class.

Training runs for one epoch. Each task runs Adam on its own partition, and Spark averages the resulting weights,
weighted by token count. A short warm-up phase gives all tasks a common starting point.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.attention import Adam, Architecture, ForwardPass
from tillhouse.llm.corpus import whole_text
from tillhouse.llm.subwords import subwords_for, unpack_ids
from tillhouse.llm.tallies import END_OF_TEXT
from tillhouse.llm.tasks import make_arrow_udf, map_batches, iter_slices
from tillhouse.llm.tokenizer import ENCODE_BATCH_BYTES

# Windows are built in large chunks and fed to the network in minibatches.
WINDOWS_PER_CHUNK = 3072
TRAIN_BATCH_SIZE = 192
SCORING_BATCH_SIZE = 384

# (cumulative fraction of the texts, learning rate) for each training phase.
TRAINING_PHASES = ((1 / 8, 0.02), (1.0, 0.01))


class WindowBatch(NamedTuple):
    """A batch of context windows: text indices, input tokens, and target tokens after the first `skip` positions.

    `counted` is the loss mask, which is false where a window extends past the end of its text.
    """

    texts: np.ndarray
    previous: np.ndarray
    skip: int
    tokens: np.ndarray
    counted: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Flattened network weights, plus each subword id's embedding row, class and within-class log probability."""

    architecture: Architecture
    flat_weights: np.ndarray
    embedding_rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def log10_probabilities(self, packed_ids: pa.Array) -> np.ndarray:
        weights = self.architecture.unpack(self.flat_weights)
        totals = np.zeros(len(packed_ids))
        for batch in context_windows(
            packed_ids, self.architecture.context, self.architecture.overlap
        ):
            inputs = self.embedding_rows.take(batch.previous)
            targets = self.classes.take(batch.tokens)
            scores = self.log_shares.take(batch.tokens)
            for minibatch in _parts(len(inputs), SCORING_BATCH_SIZE):
                scores[minibatch] += ForwardPass(
                    weights, inputs[minibatch], batch.skip
                ).log_probabilities(targets[minibatch])
            totals += np.bincount(
                batch.texts,
                np.einsum("ij,ij->i", scores, batch.counted),
                len(packed_ids),
            )
        return totals / np.log(10)


def subword_ids(vocabulary: Broadcast) -> Column:
    """Encode the text column as packed subword ids using a broadcast BPE ranks file.

    Null and empty texts encode to just the end-of-text token.
    """
    encode = make_arrow_udf(
        lambda texts: subwords_for(vocabulary.value).encode_texts(texts), "binary"
    )
    return encode(whole_text())


def train_language_model(
    encoded_df: DataFrame,
    word_counts: DataFrame,
    vocabulary: Broadcast,
    architecture: Architecture = Architecture(),
) -> LanguageModel:
    """Train a model on the `ids` column, as produced by `subword_ids`.

    `word_counts` is the output of `count_words` for the same texts. Rows are not deduplicated.
    Empty input produces a uniform distribution over tokens.
    """
    counts = _count_subwords(word_counts, vocabulary) + 0.1
    model = _init_unigram_model(
        counts, subwords_for(vocabulary.value).spellings, architecture
    )
    hash_fraction = F.pmod(F.xxhash64("ids"), F.lit(1 << 20)) / (1 << 20)
    for (start, _), (stop, learning_rate) in pairwise([(0.0, None), *TRAINING_PHASES]):
        model = _train_phase(
            encoded_df.select("ids").filter(
                (start <= hash_fraction) & (hash_fraction < stop)
            ),
            model,
            learning_rate,
        )
    return model


def score_texts(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `score`, the log10 probability of each row's `ids`, without a shuffle.

    Every token, including end-of-text, is scored exactly once regardless of text length. Context never crosses
    text boundaries, so duplicate rows get the same score and an empty text is scored on its end-of-text token alone.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)
    score = make_arrow_udf(
        lambda packed_ids: broadcast_model.value.log10_probabilities(packed_ids),
        "double",
    )
    return encoded_df.withColumn("score", score("ids"))


def context_windows(
    packed_ids: pa.Array, context: int, overlap: int, shuffle: bool = False
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows in which each token is scored exactly once.

    Every window except a text's first starts with `overlap` tokens that are used only as context.
    """
    ids, offsets = unpack_ids(packed_ids)
    lengths = np.diff(offsets)
    stride = context - overlap
    # Every text ends with the end-of-text id, so it also serves as the start token for the next text.
    windows = sliding_window_view(
        np.pad(ids, (1, context), "wrap" if len(ids) else "constant"), context + 1
    )
    window_counts = np.maximum(-((overlap - lengths) // stride), lengths > 0)
    text_indices = np.repeat(np.arange(len(lengths)), window_counts)
    starts = stride * concat_ranges(np.zeros_like(window_counts), window_counts)
    order = (
        np.random.default_rng(0).permutation(len(text_indices))
        if shuffle
        else np.arange(len(text_indices))
    )
    skips = np.minimum(starts[order], overlap)
    for skip in sorted({0, overlap}):
        window_indices = order[skips == skip]
        for chunk in _parts(len(window_indices), WINDOWS_PER_CHUNK):
            chunk_text_indices = text_indices[window_indices[chunk]]
            chunk_starts = starts[window_indices[chunk]]
            tokens = windows[offsets[chunk_text_indices] + chunk_starts]
            loss_mask = (
                np.arange(skip, context)
                < (lengths[chunk_text_indices] - chunk_starts)[:, None]
            )
            yield WindowBatch(
                chunk_text_indices,
                tokens[:, :-1],
                skip,
                tokens[:, skip + 1 :],
                loss_mask,
            )


def _parts(count: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _count_subwords(word_counts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        subwords = subwords_for(vocabulary.value)
        counts = np.zeros(len(subwords.spellings))
        for batch in batches:
            ids = subwords.encode_words(batch["word"])
            word_indices = ids.value_parent_indices()
            is_end = batch["is_end"].take(word_indices).to_numpy(zero_copy_only=False)
            tokens = np.where(is_end, subwords.end_id, ids.values.to_numpy())
            counts += np.bincount(
                tokens, batch["total"].take(word_indices).to_numpy(), len(counts)
            )
        yield {"cell": np.flatnonzero(counts), "value": counts[counts > 0]}

    words_df = word_counts.select(
        "word", "total", (F.col("word") == END_OF_TEXT).alias("is_end")
    )
    return _sum_vectors(
        words_df, count_partition, len(subwords_for(vocabulary.value).spellings)
    )


def _init_unigram_model(
    counts: np.ndarray, token_bytes: Sequence[bytes], architecture: Architecture
) -> LanguageModel:
    """Initialize a model from unigram counts. Frequent tokens get their own embedding; the rest share one per class."""
    sorted_ids = np.array(sorted(range(len(token_bytes)), key=token_bytes.__getitem__))
    probabilities = counts[sorted_ids] / counts.sum()
    classes = np.empty(len(counts), np.uint16)
    classes[sorted_ids] = (
        np.cumsum(probabilities) - probabilities / 2
    ) * architecture.classes
    class_counts = np.bincount(classes, counts, architecture.classes)
    frequent_ids = np.argsort(-counts, kind="stable")[
        : architecture.embeddings - architecture.classes
    ]
    embedding_rows = classes.copy()
    embedding_rows[frequent_ids] = architecture.classes + np.arange(len(frequent_ids))
    weights = architecture.initial_weights(class_counts / counts.sum())
    return LanguageModel(
        architecture,
        weights,
        embedding_rows,
        classes,
        np.log(counts / class_counts[classes]),
    )


def _train_phase(
    encoded_df: DataFrame, model: LanguageModel, learning_rate: float
) -> LanguageModel:
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        initial_model = broadcast_model.value
        flat_weights = initial_model.flat_weights.copy()
        num_tokens = 0
        weights = initial_model.architecture.unpack(flat_weights)
        optimiser = Adam(flat_weights, learning_rate)
        for packed_ids in (
            record_batch["ids"][chunk]
            for record_batch in batches
            for chunk in iter_slices(record_batch["ids"], ENCODE_BATCH_BYTES)
        ):
            for batch in context_windows(
                packed_ids, initial_model.architecture.context, overlap=0, shuffle=True
            ):
                inputs = initial_model.embedding_rows.take(batch.previous)
                targets = initial_model.classes.take(batch.tokens)
                for minibatch in _parts(len(inputs), TRAIN_BATCH_SIZE):
                    optimiser.step(
                        ForwardPass(weights, inputs[minibatch]).gradient(
                            targets[minibatch], batch.counted[minibatch]
                        )
                    )
                num_tokens += np.count_nonzero(batch.counted)
        if num_tokens:
            yield {
                "cell": np.arange(len(flat_weights) + 1),
                "value": num_tokens * np.append(flat_weights.astype(float), 1),
            }

    weighted_sums = _sum_vectors(
        encoded_df, train_partition, len(model.flat_weights) + 1
    )
    return (
        replace(
            model,
            flat_weights=(weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32),
        )
        if weighted_sums[-1]
        else model
    )


def _sum_vectors(df: DataFrame, partition_fn, size: int) -> np.ndarray:
    """Sum the vectors that `partition_fn` emits as (cell, value) rows. Only the sum is collected to the driver."""
    sums = (
        map_batches(df, partition_fn, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)
