import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
    normalize_rows,
    split_words,
)
from tillhouse.llm.substrings import ShardingConfig, remove_repeated_spans
from tillhouse.llm.suffix_automaton import SuffixAutomaton


def longest_matching_suffix(text, stop, is_match):
    return max(
        length
        for length in range(stop + 1)
        if not length or is_match(text[stop - length : stop])
    )


@settings(deadline=None, database=None)
@given(
    passages=st.lists(st.text("ab", max_size=20), max_size=3),
    probe=st.text("abc", max_size=30),
)
def test_matching_statistics_match_brute_force(passages, probe):
    automaton = SuffixAutomaton()
    for i, passage in enumerate(passages):
        prefix = "|".join([*passages[:i], ""])
        stops = range(1, len(passage) + 1)
        expected = [
            longest_matching_suffix(
                passage, stop, (prefix + passage[: stop - 1]).__contains__
            )
            for stop in stops
        ]
        assert automaton.add(passage) == expected
    expected = [
        longest_matching_suffix(probe, stop + 1, "|".join(passages).__contains__)
        for stop in range(len(probe))
    ]
    assert automaton.matching_statistics(probe) == expected


def brute_force(rows, window_size):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = split_words(row[1]), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        results[row] = (
            len(words),
            sorted(removed),
            [word for pos, word in enumerate(words) if pos not in removed],
        )
    return [(row[0], *results[row]) for row in rows]


def collect_results(cleaned_df):
    for row in cleaned_df.collect():
        removed = [
            pos for start, stop in row.removed_spans for pos in range(start, stop)
        ]
        assert row.n_removed == len(removed)
        yield row.doc_id, row.n_words, removed, split_words(row.kept_text)


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(block_words=64, broadcast_words=70, lane_words=100),
    ],
)
def test_span_removal_matches_brute_force_regardless_of_sharding(spark, sharding):
    base_text = generate_text(1, 300)
    passage = generate_text(2, 60)
    edited = replace_random_words(base_text, 1, 6)
    texts = [
        base_text,
        edited,
        edited.replace(" ", "\n "),
        base_text.upper(),
        "ha " * 200,
        "a b c " * 50,
        "ha " * 20,
    ]
    texts += [
        f"{generate_text(10 + n, 30)} {passage} {generate_text(50 + n, n)}"
        for n in range(20)
    ]
    texts += [
        " ".join(passage.split()[:19]),
        f"{generate_text(3, 25)} x {generate_text(3, 25)}",
        f"{generate_text(4, 40_000)} {passage}",
    ]
    rows = [
        *enumerate(texts),
        (0, base_text),
        (2, texts[2]),
        (None, base_text),
        *EDGE_CASE_ROWS,
    ]
    cleaned_df = remove_repeated_spans(documents(spark, rows), 20, sharding)
    assert normalize_rows(collect_results(cleaned_df)) == normalize_rows(
        brute_force(rows, 20)
    )


def test_handles_two_word_vocabulary_with_mostly_shared_anchors(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    cleaned_df = remove_repeated_spans(
        documents(spark, rows), 13, ShardingConfig(anchor_words=4, broadcast_words=0)
    )
    assert normalize_rows(collect_results(cleaned_df)) == normalize_rows(
        brute_force(rows, 13)
    )


def test_handles_empty_input_and_column_name_collisions_and_preserves_whitespace(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    docs = documents(spark, [(1, "a b\n\nc\ta b d  e")]).withColumns(
        {"n_words": F.lit("x"), "start": F.lit(7)}
    )
    assert remove_repeated_spans(docs, 2).select(
        "n_words", "start", "kept_text"
    ).first() == (7, 7, "a b\n\nc\td  e")
