from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    normalize_rows,
    split_words,
)
from tests.support.frames import create_df
from tillhouse.llm.quality import fit_references, jensen_shannon_distance, score_quality

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [(generate_text(seed, 200), "xx") for seed in range(30)] + [
        (generate_text(1, 60), "rare"),
        (None, "xx"),
        (generate_text(2, 2000), None),
    ]
    return fit_references(create_df(spark, "text string, lang string", rows))


def test_references_contain_most_common_words_for_languages_with_enough_text(
    references,
):
    (reference,) = references
    assert reference.lang == "xx" and set(COMMON_WORDS) <= set(reference.common_words)
    assert (
        reference.class_shares.sum() == pytest.approx(1) == reference.word_shares.sum()
    )


def test_low_quality_documents_do_not_shift_character_distribution(spark, references):
    rows = [
        (generate_text(seed, 200).replace(" ", "### " if seed % 5 == 0 else " "), "xx")
        for seed in range(30)
    ]
    (reference,) = fit_references(create_df(spark, "text string, lang string", rows))
    assert reference.class_shares == pytest.approx(
        references[0].class_shares, abs=0.003
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[5, 5, 0], [0, 0, 3], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.5579], abs=1e-4)


def test_base_metrics_match_brute_force(spark, references):
    texts = [
        "a b c a b c a b",
        "x\n\nx\n \n \nx \nx",
        "<b>#1</b> & 5%",
        "é" * 99 + " w" * 3,
        generate_text(1, 150_000),
    ]
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}",
        f"{generate_text(2, 15)} {generate_text(3, 29)} {generate_text(2, 15)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scored_df = score_quality(documents(spark, rows), references).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert normalize_rows(scored_df.collect()) == normalize_rows(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in rows
    )


def test_rejects_divergent_documents_and_retains_prose(spark, references):
    text = generate_text(99, 300)
    keywords = " ".join(word for word in text.split() if word not in COMMON_WORDS)
    texts = [
        text,
        generate_text(98, 50),
        text.upper(),
        text.replace(" ", "### "),
        keywords,
        generate_text(97, 24),
    ]
    scored_rows = (
        score_quality(documents(spark, enumerate(texts)), references)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True, True, False, False, False, False]
    assert [row.base_failed for row in scored_rows] == [False] * 5 + [True]
    assert (
        scored_rows[2].word_distance == scored_rows[0].word_distance
        and scored_rows[5].word_distance is None
    )


def test_only_base_rules_apply_without_references(spark):
    empty_references = fit_references(create_df(spark, "text string, lang string", []))
    row = score_quality(
        documents(spark, [(1, generate_text(1, 80).upper())]), empty_references
    ).first()
    assert empty_references == [] and row.kept and row.char_distance is None


def test_handles_empty_input_and_column_name_collisions(spark, references):
    assert score_quality(documents(spark, []), references).collect() == []
    docs = documents(spark, [(1, generate_text(1, 80))]).withColumns(
        {"KEPT": F.lit("no"), "_result": F.lit(7)}
    )
    assert score_quality(docs, references).select("kept", "_result").first() == (
        True,
        7,
    )
