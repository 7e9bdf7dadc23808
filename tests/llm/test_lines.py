import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    normalize_rows,
    split_words,
)
from tests.support.frames import create_df
from tillhouse.llm import lines
from tillhouse.llm.edit_distance import within_edit_distance
from tillhouse.llm.lines import remove_duplicate_lines


def add_typos(text, rng, num_edits, alphabet="abz"):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def generate_ascii_text(seed, num_words):
    return generate_text(seed, num_words).encode("ascii", "ignore").decode()


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_verification_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab\n😀", k=rng.choice([0, 1, 3, 9, 30, 200])))
        for _ in range(1500)
    ]
    pairs_df = create_df(
        spark,
        "a string, b string",
        [(t, add_typos(t, rng, rng.randrange(9), "ab😀")) for t in texts],
    )
    result_df = pairs_df.select(
        within_edit_distance(F.col("a"), F.col("b"), max_edits),
        F.levenshtein("a", "b") <= max_edits,
    )
    assert set(map(tuple, result_df.collect())) == {(True, True), (False, False)}


def brute_force(rows, max_edits, min_fuzzy_chars):
    long_lines = list(
        {
            line
            for _, text in rows
            for line in (text or "").split("\n")
            if len(line) >= min_fuzzy_chars
        }
    )
    query = """SELECT a, list(b) FROM unnest($long) x(a), unnest($long) y(b)
        WHERE CASE WHEN abs(len(a) - len(b)) <= $edits THEN levenshtein(a, b) <= $edits END GROUP BY a"""
    fuzzy_matches = dict(
        duckdb.execute(query, {"long": long_lines, "edits": max_edits}).fetchall()
    )
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        doc_lines, retained = (row[1] or "").split("\n"), []
        for line in doc_lines:
            if not split_words(line) or seen.isdisjoint(
                fuzzy_matches.get(line, [line])
            ):
                retained.append(line)
            seen.add(line)
        results[row] = (
            "\n".join(retained),
            sum(bool(split_words(line)) for line in doc_lines),
            len(doc_lines) - len(retained),
        )
    return [(row[0], *results[row]) for row in rows]


@pytest.mark.parametrize("max_edits", [2, 3])
def test_line_deduplication_matches_brute_force(
    spark, monkeypatch, without_broadcast, max_edits
):
    monkeypatch.setattr(lines, "TILE_LINES", 16)
    rng = random.Random(max_edits)
    originals = [
        generate_ascii_text(n, 40)[:length]
        for n, length in enumerate([4, 29, 31, 47, 48, 59, 60, 61, 64, 96, 97])
    ]
    originals += [originals[-1]] * 8
    texts = [
        "\n".join(
            add_typos(rng.choice(originals), rng, rng.randrange(5))
            + rng.choice(["", "\n", "\n "])
            for _ in range(6)
        )
        for _ in range(90)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), *EDGE_CASE_ROWS]
    cleaned_df = remove_duplicate_lines(
        documents(spark, rows), max_edits, min_fuzzy_chars=30
    )
    assert normalize_rows(cleaned_df.collect()) == normalize_rows(
        brute_force(rows, max_edits, 30)
    )


def test_handles_very_long_lines_and_column_name_collisions(spark):
    line = generate_text(1, 20_000)
    rows = [(1, line), (2, f"😀{line[1:]}é\nrest"), (3, f"xyz{line}")]
    docs = documents(spark, rows).withColumns({"n_lines": F.lit("x"), "rank": F.lit(7)})
    cleaned_df = (
        remove_duplicate_lines(docs).orderBy("doc_id").select("text", "n_lines", "rank")
    )
    assert cleaned_df.collect() == [(line, 1, 7), ("rest", 2, 7), (rows[2][1], 1, 7)]


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
