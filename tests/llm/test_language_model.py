from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tillhouse.llm.attention import Architecture, ForwardPass
from tillhouse.llm.corpus import DOCUMENT_KEY, with_document_key
from tillhouse.llm.language_model import (
    context_windows,
    score_texts,
    subword_ids,
    train_language_model,
)
from tillhouse.llm.queries import MULTILINGUAL_RANKS
from tillhouse.llm.subwords import subwords_for, unpack_ids
from tillhouse.llm.tallies import count_words
from tillhouse.llm.tokenizer import broadcast_vocabulary, resolve_tokenizer_path
from tillhouse.llm.unigrams import unigram_scores
from tillhouse.llm.words import lower_words

TINY = Architecture(context=5, overlap=2, width=4, embeddings=7, classes=3)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return broadcast_vocabulary(spark, resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture
def flat():
    return np.random.default_rng(1).normal(
        0, 0.5, len(TINY.initial_weights(np.ones(3)))
    )


def train_model(docs, vocabulary, counted=None):
    counts = count_words(docs if counted is None else counted, lower_words)
    return train_language_model(
        docs.withColumn("ids", subword_ids(vocabulary)), counts, vocabulary
    )


def test_gradient_matches_finite_differences(flat):
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 7, (3, 5))
    targets = rng.integers(0, 3, (3, 5))
    loss_mask = rng.random((3, 5)) < 0.8

    def loss(weights):
        return (
            -ForwardPass(TINY.unpack(weights), inputs)
            .log_probabilities(targets)[loss_mask]
            .mean()
        )

    numeric_grad = [
        (loss(flat + delta) - loss(flat - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(flat))
    ]
    assert ForwardPass(TINY.unpack(flat), inputs).gradient(
        targets, loss_mask
    ) == pytest.approx(numeric_grad, abs=1e-7)


def test_predictions_sum_to_one_and_ignore_future_tokens(flat):
    network = ForwardPass(
        TINY.unpack(flat), np.array([[1, 2, 3, 4, 5], [1, 2, 3, 6, 5]])
    )
    probabilities = np.exp(
        [network.log_probabilities(np.full((2, 5), target)) for target in range(3)]
    )
    assert probabilities.sum(axis=0) == pytest.approx(1)
    assert probabilities[:, 0, :3] == pytest.approx(probabilities[:, 1, :3])
    assert probabilities[:, 0, 4] != pytest.approx(probabilities[:, 1, 4])


@pytest.mark.parametrize("scale", [1, 4], ids=["mild", "overflowing"])
def test_batched_attention_matches_reference_formula(flat, scale):
    def log_softmax(logits):
        return logits - np.logaddexp.reduce(logits)

    weights = TINY.unpack(scale * flat)
    inputs = np.array([1, 2, 3, 2, 6])
    embedded = weights.embedding[inputs] + weights.position
    expected = []
    for prefix in (embedded[: position + 1] for position in range(2, 5)):
        attention = np.exp(
            log_softmax(
                (prefix @ weights.key) @ (prefix[-1] @ weights.query) / TINY.width**0.5
            )
        )
        expected.append(
            log_softmax(
                (prefix[-1] + attention @ prefix @ weights.value) @ weights.output
                + weights.bias
            )
        )
    network = ForwardPass(TINY.unpack(np.float32(scale * flat)), inputs[None], skip=2)
    actual = np.concatenate(
        [network.log_probabilities(np.full((1, 3), target)) for target in range(3)]
    ).T
    assert np.exp(actual) == pytest.approx(np.exp(expected), abs=1e-4)


def test_overlapping_windows_score_each_token_once():
    lengths = [1, 2, 5, 6, 8, 9, 2000]
    packed = pa.array([np.arange(length, dtype="<u2").tobytes() for length in lengths])
    scored_counts = Counter(
        (text_idx, token)
        for batch in context_windows(packed, context=5, overlap=2)
        for text_idx, tokens, mask in zip(batch.texts, batch.tokens, batch.counted)
        for token in tokens[mask]
    )
    assert scored_counts == {
        (text_idx, token): 1
        for text_idx, length in enumerate(lengths)
        for token in range(length)
    }


def test_subword_ids_decode_to_lowercased_words(vocabulary):
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["Xy" * 50_000]
    subwords = subwords_for(vocabulary.value)
    uncached, cached = (subwords.encode_texts(pa.array(texts)) for _ in range(2))
    assert uncached == cached
    ids, offsets = unpack_ids(cached)
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert token_ids[-1] == subwords.end_id
        assert split_words(
            b"".join(subwords.spellings[token] for token in token_ids).decode()
        ) == split_words(lower_ascii(text))


def test_trained_model_beats_unigram_baseline_on_unseen_texts(spark, vocabulary):
    train_df = documents(
        spark, [*((n, generate_text(n, 500)) for n in range(200)), *EDGE_CASE_ROWS]
    )
    rows = [
        (1, generate_text(-900, 3000)),
        (2, generate_text(-900, 3000)[::-1]),
        (3, generate_text(-901, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    test_df = documents(spark, rows).withColumns(
        {"ids": subword_ids(vocabulary), "score": F.lit("x")}
    )
    models = train_model(train_df, vocabulary), train_model(
        train_df.limit(0), vocabulary, counted=train_df
    )
    scores, baseline = (
        score_texts(test_df, model).select("doc_id", "score").collect()
        for model in models
    )
    assert len(scores) == len(rows) and all(-np.inf < row.score < 0 for row in scores)
    scores, baseline = dict(scores), dict(baseline)
    assert scores[1] > 0.95 * baseline[1] > scores[2]
    assert scores[9001] == pytest.approx(scores[9002])


def test_model_without_training_data_is_uniform(spark, vocabulary):
    empty_df = documents(spark, [])
    scored_df = score_texts(
        documents(spark, [(1, None)]).withColumn("ids", subword_ids(vocabulary)),
        train_model(empty_df, vocabulary),
    )
    assert scored_df.first().score == pytest.approx(
        -log10(len(subwords_for(vocabulary.value).spellings))
    )
    assert unigram_scores(empty_df, count_words(empty_df, lower_words)).collect() == []


@pytest.mark.parametrize("broadcast_words", [10, 100_000])
def test_unigram_scores_match_brute_force(spark, broadcast_words):
    train_rows = [
        *((n, generate_text(n, 200).title()) for n in range(20)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, [(50, generate_text(50, 3000)), *train_rows])
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_words(lower_ascii(text)), None]
    )
    scores_df = unigram_scores(
        docs, count_words(documents(spark, train_rows), lower_words), broadcast_words
    )
    rows = with_document_key(docs).join(scores_df, DOCUMENT_KEY).collect()
    assert len(rows) == len(train_rows) + 1
    for row in rows:
        freqs = [counts[token] for token in [*split_words(lower_ascii(row.text)), None]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(freqs),
            np.count_nonzero(freqs),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((c + 1) / (counts.total() + len(counts) + 1)) for c in freqs)
        )
