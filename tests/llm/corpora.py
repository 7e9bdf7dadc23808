"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re

from tests.support.frames import create_df

COMMON_WORDS = "the of and to in is that it for with as was on by at".split()
SYLLABLES = "ka lo mi ne ru sa te vo pi da fe gu ré ön".split()

# Null, empty and whitespace-only texts, a duplicate row, one ID with two texts, and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\r "),
    (9004, "One  WORD\u00a0joined\u2003too ÄÖ 😀 中文"),
    (9005, "a row that is listed twice"),
    (9005, "a row that is listed twice"),
    (9006, "one id"),
    (9006, "with two texts"),
    (None, "a text without an id"),
    (None, None),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = "".join(rng.choices(SYLLABLES, k=5))
    return " ".join(words)


def documents(spark, rows):
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def normalize_rows(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)
