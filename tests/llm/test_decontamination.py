import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support.frames import create_df
from tillhouse.llm.decontamination import BenchmarkIndex, MatchConfig, mark_contaminated
from tillhouse.llm.lines import remove_duplicate_lines
from tillhouse.llm.simhash import HammingIndex, window_fingerprints

ITEMS = {
    length: generate_text(length, length) for length in (3, 9, 14, 23, 37, 58, 120, 900)
}


def make_benchmark(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def test_window_fingerprints_match_naive_weighted_simhash():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 64, 9000, np.uint64)
    weights = rng.integers(1, 13, 9000)
    starts = {width: np.arange(0, 9000 - width + 1, 97) for width in (1, 20, 512)}
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ) * weights[:, None]
    for width, fingerprints in window_fingerprints(hashes, weights, starts).items():
        expected = [
            np.packbits(votes[start : start + width].sum(axis=0) > 0).view(np.uint64)[0]
            for start in starts[width]
        ]
        assert fingerprints.tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 300, np.uint64)
    queries = np.tile(fingerprints, 10) ^ np.packbits(
        rng.random((3000, 64)) < rng.random((3000, 1)) / 5
    ).view(np.uint64)
    matches = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1000])
def test_detects_quotations_at_any_offset(spark, shard_bytes):
    rows = [
        (
            100 * item_id + offset,
            f"{generate_text(-1000 - offset, offset)} {text.upper()}, {generate_text(2000, offset % 2 * 30)}",
        )
        for item_id, text in ITEMS.items()
        for offset in range(14)
    ]
    benchmark_df = make_benchmark(
        spark, [*ITEMS.items(), (14, ITEMS[14]), (1, None), (2, " ... ")]
    )
    marked_rows = mark_contaminated(
        documents(spark, rows), benchmark_df, shard_bytes=shard_bytes
    ).collect()
    assert {row.doc_id: row.quoted for row in marked_rows} == {
        doc_id: [(doc_id // 100, 1.0)] for doc_id, _ in rows
    }


def test_detects_lightly_edited_quotations_without_false_positives(spark):
    texts = [
        replace_random_words(ITEMS[120], 1, 1),
        f"{generate_text(5000, 150_000)} {ITEMS[14]}\n{ITEMS[37]}",
        " ".join(reversed(ITEMS[58].split())),
        " ".join(ITEMS[58].split()[:25]),
        generate_text(5001, 3000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, ITEMS[9]), *EDGE_CASE_ROWS]
    marked_rows = (
        mark_contaminated(documents(spark, rows), make_benchmark(spark, ITEMS.items()))
        .drop("text")
        .collect()
    )
    matches = [
        (row.doc_id, [item_id for item_id, _ in row.quoted])
        for row in marked_rows
        if row.contaminated
    ]
    assert len(marked_rows) == len(rows)
    assert sorted(matches, key=repr) == [
        (0, [120]),
        (0, [120]),
        (1, [14, 37]),
        (None, [9]),
    ]


def max_window_similarity(doc_words, item_words):
    def build_shingles(words):
        return set(zip(*(words[offset:] for offset in range(min(5, len(item_words))))))

    def sum_weights(shingles):
        return sum(weights[shingle] for shingle in shingles)

    item_shingles = build_shingles(item_words)
    weights = {
        shingle: sum(min(len(word.encode()), 12) for word in shingle)
        for shingle in item_shingles | build_shingles(doc_words)
    }
    windows = (
        build_shingles(doc_words[max(start, 0) : start + len(item_words)])
        for start in range(1 - len(item_words), len(doc_words))
    )
    return max(
        sum_weights(item_shingles & window) / sum_weights(item_shingles | window)
        for window in windows
    )


def edited_quotation(item_text, seed):
    """Generate a text that quotes an item with phrases replaced, inserted or deleted, or with its ends truncated."""
    rng = random.Random(seed)
    words = item_text.split()
    if seed % 6 == 0:
        return " ".join(
            words[
                rng.randint(0, len(words) // 8) : len(words)
                - rng.randint(0, len(words) // 8)
            ]
        )
    for edit_idx in range(rng.randint(1, 2)):
        start = rng.randrange(len(words))
        max_span = 1 + len(words) // 16
        words[start : start + rng.randint(0, max_span)] = generate_text(
            7000 + seed + edit_idx, rng.randint(0, max_span)
        ).split()
    return " ".join(
        [
            generate_text(8000 + seed, seed % 19),
            *words,
            generate_text(9000 + seed, seed % 7),
        ]
    )


@pytest.mark.parametrize("min_similarity", [0.6, 0.8, 1.0])
@pytest.mark.parametrize("length", [3, 23, 58, 120])
def test_edited_quotation_detection_matches_brute_force_window_scan(
    length, min_similarity
):
    texts = [edited_quotation(ITEMS[length], seed) for seed in range(60)]
    similarities = [
        max_window_similarity(text.split(), ITEMS[length].split()) for text in texts
    ]
    item_idx = list(ITEMS).index(length)
    expected = {
        (text_idx, item_idx): score
        for text_idx, score in enumerate(similarities)
        if score >= min_similarity
    }
    index = BenchmarkIndex(
        pa.array(list(ITEMS.values())), MatchConfig(min_similarity=min_similarity)
    )
    assert expected and index.quotations(pa.array(texts)) == expected


def test_long_item_lines_match_independently(spark):
    lines = [generate_text(1, 13), generate_text(2, 12), generate_text(3, 30)]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(10 + n, 40)} {line} {generate_text(20 + n, 40)}")
            for n, line in enumerate(lines)
        ],
    )
    marked_rows = (
        mark_contaminated(docs, make_benchmark(spark, [(1, "\n".join(lines))]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in marked_rows] == [True, False, True]


def test_detects_partial_quotations_after_line_deduplication(spark):
    items = {
        1: "\n".join(
            [generate_text(1, 11), generate_text(2, 30), generate_text(3, 11)]
        ),
        2: "\n".join(
            [
                generate_text(4, 1),
                generate_text(5, 20),
                "",
                generate_text(6, 8),
                generate_text(7, 5),
            ]
        ),
        3: "\n".join(["Question:", generate_text(8, 20), "Answer:"]),
    }
    rows = [
        (
            n,
            f"{generate_text(100 + n, 40)} {items[n // 10]} {generate_text(200 + n, 40)}",
        )
        for n in (10, 11, 20, 21)
    ]
    docs = remove_duplicate_lines(
        documents(spark, [*rows, (30, "a question, answer and remark")])
    )
    marked_rows = mark_contaminated(
        docs, make_benchmark(spark, items.items())
    ).collect()
    actual = {
        row.doc_id: (row.n_removed_lines, [item_id for item_id, _ in row.quoted])
        for row in marked_rows
    }
    assert actual == {
        10: (0, [1]),
        11: (1, [1]),
        20: (0, [2]),
        21: (2, [2]),
        30: (0, []),
    }


def test_handles_empty_inputs_and_column_name_collisions(spark):
    assert (
        mark_contaminated(
            documents(spark, []), make_benchmark(spark, ITEMS.items())
        ).collect()
        == []
    )
    docs = documents(spark, [(1, ITEMS[14])]).withColumns(
        {"quoted": F.lit(1), "rank": F.lit(2), "_result": F.lit(3)}
    )
    marked_df = mark_contaminated(docs, make_benchmark(spark, []))
    assert marked_df.select("contaminated", "quoted", "rank", "_result").first() == (
        False,
        [],
        2,
        3,
    )
