from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    replace_random_words,
    normalize_rows,
    split_words,
)
from tillhouse.llm import near_duplicates
from tillhouse.llm.minhash import MinHashConfig
from tillhouse.llm.near_duplicates import mark_near_duplicates


@pytest.mark.parametrize(
    "similarity",
    [MinHashConfig(), MinHashConfig(bits=4, chunks=8, chunk_size=8, chunk_errors=2)],
)
def test_signatures_within_max_distance_share_a_join_key(similarity):
    rng = np.random.default_rng(1)
    signatures = rng.integers(
        0, 1 << similarity.bits, (500, similarity.symbols), np.uint16
    )
    errors = np.tile(np.arange(similarity.symbols) < similarity.max_distance, (500, 1))
    errors[1:] = rng.permuted(errors[1:], axis=1)
    # The worst case spreads the errors evenly over the chunks.
    errors[0] = errors[0].reshape(similarity.chunk_size, similarity.chunks).T.ravel()
    assert (
        (similarity.join_keys(signatures) == similarity.join_keys(signatures ^ errors))
        .any(axis=1)
        .all()
    )


def test_signature_distances_follow_binomial_distribution():
    config = MinHashConfig(shingle_words=1)
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * config.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * config.symbols, rel=0.1)


def brute_force(rows, width):
    def get_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    sets, labels = [get_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, sets, labels):
        min_id = min(
            (
                row[0]
                for row, other in zip(rows, labels)
                if other == label and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


@pytest.mark.parametrize("width", [2, 5])
def test_connected_components_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 10_000)
    base_text = generate_text(1, 150)
    chain = [generate_text(2, 150)]
    long_text = generate_text(3, 40_000)
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = (
        [replace_random_words(base_text, seed, seed % 12) for seed in range(120)]
        + chain[::2]
        + chain[1::2]
    )
    texts += [
        long_text,
        replace_random_words(long_text, 1, 50),
        "Word",
        "word ",
        "wÖrd",
        "wörd",
        "a b c d e",
        "a b c d e f",
        "a b c d",
    ]
    rows = [*enumerate(reversed(texts)), (None, base_text), *EDGE_CASE_ROWS]
    marked_df = mark_near_duplicates(
        documents(spark, rows), MinHashConfig(shingle_words=width)
    ).drop("text")
    assert normalize_rows(marked_df.collect()) == normalize_rows(
        brute_force(rows, width)
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []
    docs = documents(spark, [(1, "a b"), (2, "A B")]).withColumns(
        {"kept": F.lit("x"), "node": F.lit(7)}
    )
    assert mark_near_duplicates(docs).orderBy("doc_id").select(
        "kept", "node"
    ).collect() == [(True, 7), (False, 7)]
