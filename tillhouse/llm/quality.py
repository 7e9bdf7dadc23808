"""Quality filters based on length, repetition, and divergence from the corpus's per-language distributions.

Prose in any language has a stable distribution of letters, spaces and punctuation, and stable frequencies for
its most common words. All-caps text, markup, tables and keyword lists deviate from one or the other. Both
histograms of a document are compared with those of the nearest language using Jensen-Shannon distance.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import HashIndex, rolling_hashes, segment_sums
from tillhouse.llm.corpus import whole_text, expand_struct
from tillhouse.llm.tallies import sum_by_key
from tillhouse.llm.tasks import make_arrow_udf, map_batches, iter_slices
from tillhouse.llm.words import Words, plain_words, split_words, text_bytes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Maps each character class to its Unicode category prefixes. The first matching class is used.
CHARACTER_CLASSES = {
    "upper": ("Lu", "Lt"),
    "lower": ("Ll",),
    "caseless": ("L", "M"),
    "digit": ("N",),
    "space": ("Z",),
    "punctuation": ("P",),
    "symbol": ("S", "C"),
}
CLASS_NAMES = list(CHARACTER_CLASSES)
# Number of bins used to quantize a character class's relative frequency in a document.
SHARE_STEPS = 1000

METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, nearest_lang string, char_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Distances range from 0 (identical) to 1 (disjoint).

    The two distance thresholds are the axes of an ellipse, so a document that is close to both also fails.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.3
    # Histograms with fewer characters or words than this are too noisy to justify rejecting a document.
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 25


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and common word distributions. The last word bin covers all other words."""

    lang: str
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common_words: int = 16,
    min_words: int = 1000,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """Fit reference distributions for each `lang` from all documents that pass the length and repetition rules.

    Each character class uses its median frequency across documents, which is more robust to junk than the mean.
    Documents with a null language are ignored, as are languages with fewer than `min_words` words.
    `max_languages` bounds the model's size; exceeding it raises ValueError.
    """
    texts = docs.select(
        F.col("lang").cast("string"), whole_text().alias("text")
    ).filter(F.isnotnull("lang"))
    group_keys = ["lang", "kind", "name"]
    partial_counts = map_batches(
        texts,
        lambda batches: sum_by_key(_count_language_stats(batches, rules), group_keys),
        "lang string, kind string, name string, total long",
    )
    # Only words are ranked together, so each task shuffles just its top k. Other bins rank first in their own partition.
    rank_window = Window.partitionBy(
        "lang", "kind", F.when(F.col("kind") != "word", F.col("name"))
    )
    rank = F.row_number().over(rank_window.orderBy(F.desc("total"), "name"))
    total_words = F.sum(F.when(F.col("kind") == "all", F.col("total")))
    language_rows = (
        partial_counts.groupBy(*group_keys)
        .agg(F.sum("total").alias("total"))
        .withColumn("place", rank)
        .filter(F.col("place") <= n_common_words)
        .groupBy("lang")
        .agg(
            F.collect_list(F.struct("place", "kind", "name", "total")).alias("counts"),
            total_words.alias("all"),
        )
        .filter(F.col("all") >= max(min_words, 1))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"the lang column names more than {max_languages} languages")
    return [
        _build_language_reference(language_row, n_common_words)
        for language_row in language_rows
    ]


def score_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the columns in `METRICS_SCHEMA` to each document, without a shuffle.

    `base_failed` flags documents that are too short or repetitive, including null and empty texts. `kept` also
    requires the distances to be within their thresholds, which are widened by the sampling noise expected at
    the text's length. Only the text is used, so a null or incorrect `lang` has no effect; ties resolve to the
    first reference. If there are no references or the text is too short to compare, distances are null and never
    cause a rejection. Duplicate rows get identical results, and existing columns named after a metric are
    overwritten.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        words = split_words(texts)
        metrics = (
            _text_statistics(texts, words)
            | _apply_base_rules(words, rules)
            | _language_divergence(texts, references, rules)
        )
        return metrics | {"kept": ~(metrics["base_failed"] | metrics["diverges"])}

    return expand_struct(
        docs, make_arrow_udf(compute_metrics, METRICS_SCHEMA)(whole_text())
    )


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute the base-2 Jensen-Shannon distance between each row of `counts` and the `expected` distribution."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt(
        np.maximum(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
        )
    )


def _text_statistics(texts: pa.Array, words: Words) -> dict:
    data, offsets = text_bytes(texts)
    n_spaces = np.diff(offsets) - segment_sums(words.lengths, words.offsets)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS.encode()])
    )
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
    }


def _apply_base_rules(words: Words, rules: QualityRules) -> dict:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = (
        rolling_hashes(words.hashes(), REPEAT_WINDOW) + words.owners.view(np.uint64)
    )[starts]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    n_repeat_words = segment_sums(is_repeated, words.offsets)
    failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": n_repeat_words,
        "base_failed": failed,
    }


def _language_divergence(
    texts: pa.Array, references: Sequence[LanguageReference], rules: QualityRules
) -> dict:
    if not references:
        null_metrics = dict.fromkeys(
            ["nearest_lang", "char_distance", "word_distance"], [None] * len(texts)
        )
        return null_metrics | {"diverges": np.zeros(len(texts), bool)}
    class_counts = _class_counts(texts)
    words = plain_words(texts)
    char_dist_by_lang = np.array(
        [
            jensen_shannon_distance(class_counts, language.class_shares)
            for language in references
        ]
    )
    word_dist_by_lang = np.array(list(_word_distances(words, references)))
    nearest = np.argmin(char_dist_by_lang**2 + word_dist_by_lang**2, axis=0)
    rows = np.arange(len(texts))
    n_chars = class_counts.sum(axis=1)
    n_word_bins = np.array([len(language.word_shares) for language in references])
    char_distance = np.where(
        n_chars >= rules.min_chars_to_compare, char_dist_by_lang[nearest, rows], np.nan
    )
    word_distance = np.where(
        words.counts >= rules.min_words_to_compare,
        word_dist_by_lang[nearest, rows],
        np.nan,
    )
    char_ratio = np.nan_to_num(
        char_distance
        / _adjust_limit_for_sample_size(
            rules.max_char_distance, len(CLASS_NAMES), n_chars
        )
    )
    word_ratio = np.nan_to_num(
        word_distance
        / _adjust_limit_for_sample_size(
            rules.max_word_distance, n_word_bins[nearest], words.counts
        )
    )
    return {
        "nearest_lang": [
            references[i].lang if count else None
            for i, count in zip(nearest, words.counts)
        ],
        "char_distance": char_distance,
        "word_distance": word_distance,
        "diverges": np.hypot(char_ratio, word_ratio) > 1,
    }


def _adjust_limit_for_sample_size(
    limit: float, n_bins: np.ndarray | int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Widen a distance threshold by the divergence expected for same-sized samples from the reference itself."""
    return np.sqrt(
        limit**2 + (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    )


def _word_distances(
    words: Words, references: Sequence[LanguageReference]
) -> Iterator[np.ndarray]:
    reference_words = split_words(
        pa.array([" ".join(language.common_words) for language in references])
    )
    vocabulary, columns = np.unique(reference_words.hashes(), return_inverse=True)
    word_ids = HashIndex(vocabulary).find(words.hashes())
    counts = _histograms(
        words.owners[word_ids >= 0],
        word_ids[word_ids >= 0],
        len(words.counts),
        len(vocabulary),
    )
    for language, language_columns in zip(
        references, np.split(columns, reference_words.offsets[1:-1])
    ):
        common_counts = counts[:, language_columns]
        yield jensen_shannon_distance(
            np.column_stack([common_counts, words.counts - common_counts.sum(axis=1)]),
            language.word_shares,
        )


def _class_counts(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        str(text_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    row_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    class_lookup = _character_classes(int(code_points.max(initial=0xFF)).bit_length())
    return _histograms(
        row_indices, class_lookup.take(code_points), len(texts), len(CLASS_NAMES)
    )


def _histograms(
    row_indices: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(row_indices * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


@cache
def _character_classes(bits: int) -> np.ndarray:
    """Build a character class lookup table for all code points that fit in `bits` bits."""

    @cache
    def get_class_index(category: str) -> int:
        return next(
            i
            for i, prefixes in enumerate(CHARACTER_CLASSES.values())
            if category.startswith(prefixes)
        )

    characters = map(chr, range(min(1 << bits, sys.maxunicode + 1)))
    categories = (
        "Z" if c.isspace() else "S" if c in SYMBOLS else unicodedata.category(c)
        for c in characters
    )
    return np.fromiter(map(get_class_index, categories), np.uint8)


def _count_language_stats(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.Table]:
    """Yield per-language word totals, word counts, and document counts per character class and frequency bin."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in iter_slices(texts):
                valid_texts = texts[row_slice].filter(
                    ~_apply_base_rules(split_words(texts[row_slice]), rules)[
                        "base_failed"
                    ]
                )
                words = plain_words(valid_texts)
                class_counts = _class_counts(valid_texts)
                frequency_bins = (
                    (SHARE_STEPS - 1)
                    * class_counts
                    // np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
                )
                bin_counts = (
                    pa.array(bins).cast(pa.string()).value_counts().flatten()
                    for bins in frequency_bins.T
                )
                for kind, names, totals in (
                    ("all", [""], [len(words)]),
                    *((name, *counts) for name, counts in zip(CLASS_NAMES, bin_counts)),
                    ("word", *words.strings().value_counts().flatten()),
                ):
                    key_cols = {
                        "lang": pa.repeat(lang, len(names)),
                        "kind": pa.repeat(kind, len(names)),
                    }
                    yield pa.table(key_cols | {"name": names, "total": totals})


def _build_language_reference(language_row, n_common_words: int) -> LanguageReference:
    counts = defaultdict(list)
    for _, kind, name, total in sorted(language_row["counts"]):
        counts[kind].append((name, total))
    class_medians = (
        np.array(
            [
                _median({int(bin_id): total for bin_id, total in counts[name]})
                for name in CLASS_NAMES
            ]
        )
        + 0.5
    )
    words, totals = zip(*counts["word"][:n_common_words])
    word_shares = (
        np.array([*totals, language_row["all"] - sum(totals)]) / language_row["all"]
    )
    return LanguageReference(
        language_row["lang"],
        class_medians / class_medians.sum(),
        list(words),
        word_shares,
    )


def _median(frequencies: dict[int, int]) -> int:
    values = sorted(frequencies)
    cumulative_counts = np.cumsum([frequencies[value] for value in values])
    return values[np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2)]
