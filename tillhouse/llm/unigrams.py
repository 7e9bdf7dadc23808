"""Unigram language model with add-one smoothing, used as a baseline for other language models.

The vocabulary grows with the corpus, so only a bounded number of the most frequent words is broadcast. This
scores nearly all tokens map-side, and only the remaining ones are joined against the full word count table.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import HashIndex, sizes_to_offsets, segment_sums
from tillhouse.llm.corpus import DOCUMENT_KEY, with_document_key, expand_struct
from tillhouse.llm.steps import ShuffleCleanupSteps
from tillhouse.llm.tallies import END_OF_TEXT, collect_most_frequent
from tillhouse.llm.tasks import make_arrow_udf
from tillhouse.llm.words import lower_words


def unigram_scores(
    docs: DataFrame, word_counts: DataFrame, max_broadcast_words: int = 400_000
) -> DataFrame:
    """Score each distinct document, keyed by `DOCUMENT_KEY`, using the `count_words` output for the training texts.

    Tokens are the ASCII-lowercased words plus an end-of-text token. Returns n_tokens, n_known (tokens seen in
    training), train_tokens and base_score, the sum of log10((count + 1) / (train_tokens + vocabulary size + 1)).
    """
    is_end = F.col("word") == END_OF_TEXT
    totals = word_counts.agg(
        F.sum("total"), F.count("*"), F.sum(F.when(is_end, F.col("total")))
    ).first()
    train_tokens, vocab_size, end_count = (value or 0 for value in totals)
    word_hash = make_arrow_udf(
        lambda words: lower_words(words).hashes().view(np.int64), "long"
    )

    with ShuffleCleanupSteps(docs.sparkSession) as steps:
        counts = steps.write(
            word_counts.filter(~is_end).select(
                word_hash("word").alias("word_hash"), "total"
            )
        )
        top_words = collect_most_frequent(counts, max_broadcast_words)
        partial_scores = steps.write(
            _score_frequent_words(with_document_key(docs), top_words).dropDuplicates(
                DOCUMENT_KEY
            )
        )
        rare_scores = (
            partial_scores.select(
                *DOCUMENT_KEY, F.explode("rare_words").alias("word_hash")
            )
            .join(counts.hint("shuffle_hash"), "word_hash")
            .select(
                *DOCUMENT_KEY,
                F.lit(0).alias("words"),
                F.lit(1).alias("known"),
                F.log10(F.col("total") + 1).alias("logs"),
            )
        )
        n_tokens = F.sum("words") + 1
        base_score = (
            F.sum("logs")
            + math.log10(end_count + 1)
            - n_tokens * math.log10(train_tokens + vocab_size + 1)
        )
        scores = (
            rare_scores.unionByName(partial_scores.drop("rare_words"))
            .groupBy(*DOCUMENT_KEY)
            .agg(
                n_tokens.alias("n_tokens"),
                (F.sum("known") + min(end_count, 1)).alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
            )
        )
        return ShuffleCleanupSteps(docs.sparkSession).write(scores)


def _score_frequent_words(docs: DataFrame, top_words: pa.Table) -> DataFrame:
    """Return each text's word count, the number and summed log counts of its frequent words, and its other hashes."""
    index = HashIndex(top_words["word_hash"].to_numpy().view(np.uint64))
    # A lookup miss returns -1, which selects the trailing 0 and leaves the sum unchanged.
    log_counts = np.append(np.log10(top_words["total"].to_numpy() + 1), 0)
    lookup_bc = docs.sparkSession.sparkContext.broadcast((index, log_counts))

    def score_batch(texts: pa.Array) -> dict:
        word_index, word_log_counts = lookup_bc.value
        words = lower_words(texts)
        hashes = words.hashes()
        indices = word_index.find(hashes)
        n_rare = segment_sums(indices < 0, words.offsets)
        return {
            "words": words.counts,
            "known": words.counts - n_rare,
            "logs": np.bincount(words.owners, word_log_counts[indices], len(texts)),
            "rare_words": pa.ListArray.from_arrays(
                sizes_to_offsets(n_rare), hashes[indices < 0].view(np.int64)
            ),
        }

    schema = "words long, known long, logs double, rare_words array<long>"
    return expand_struct(docs, make_arrow_udf(score_batch, schema)("text")).drop("text")
