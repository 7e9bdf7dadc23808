"""Toxicity scoring of deobfuscated text.

A few words make a text toxic regardless of its length, so the scorer is a noisy-OR over binary features: words
and word prefixes that occur at least once or at least twice. Features are selected greedily by log-likelihood
gain on the toxic examples not yet covered, which excludes words that merely co-occur with toxic ones. A second
pass adds high-precision features that were skipped because other features already covered their examples.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import GOLDEN_GAMMA, HashIndex, mix64, sizes_to_offsets
from tillhouse.llm.character_model import CharacterModel, fit_character_model
from tillhouse.llm.corpus import whole_text, expand_struct
from tillhouse.llm.deobfuscation import Deobfuscator
from tillhouse.llm.steps import ShuffleCleanupSteps
from tillhouse.llm.tallies import sum_by_key
from tillhouse.llm.tasks import SLICE_BYTES, make_arrow_udf, map_batches, slice_batches
from tillhouse.llm.words import LOW_BYTE_MASKS, plain_words

STEM_BYTES = range(4, 9)

# A high-precision feature occurs in no clean examples and in at least this number and fraction of toxic ones.
HIGH_PRECISION_MIN_EXAMPLES = 9
HIGH_PRECISION_MIN_SHARE = 0.03

# Every row index in a batch slice fits in this mask, so it can be packed into the low bits of a hash.
ROW_MASK = np.uint64(2 * SLICE_BYTES - 1)


@dataclass(frozen=True)
class NoisyOr:
    """Noisy-OR model with a toxicity probability per feature and a leak probability for texts with no features."""

    cues: np.ndarray
    strengths: np.ndarray
    leak: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, feature_indices = _match_features(texts, self.cues)
        log_prob_clean = np.bincount(
            rows, np.log1p(-self.strengths[feature_indices]), minlength=len(texts)
        )
        return 1 - (1 - self.leak) * np.exp(log_prob_clean)


@dataclass(frozen=True)
class ToxicityModel:
    spelling: CharacterModel
    scorer: NoisyOr


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_candidates: int = 5000,
    min_gain: float = 8.0,
) -> ToxicityModel:
    """Fit the spelling model on all documents and the scorer on those in `labels` (doc_id, toxic 0 or 1).

    Samples at most `max_examples` labelled ids by hash, with one text per id. Null labels and ids are ignored,
    and an id with conflicting labels is treated as toxic. Greedy selection considers the top `max_candidates`
    features and requires a gain of at least `min_gain` nats. Without toxic examples, every score is close to 0.
    """
    spelling = fit_character_model(docs)
    sample = (
        labels.select(
            F.col("doc_id").cast("long"),
            (F.col("toxic").cast("long") == 1).alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    restored_text = _map_restored_text(
        docs, spelling, lambda restored: restored, "string"
    )
    with ShuffleCleanupSteps(docs.sparkSession) as steps:
        deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        examples = steps.write(
            deduplicated.select("toxic", restored_text.alias("text"))
        )
        n_toxic, n_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        candidates, clean_counts = _candidates(
            examples, _base_rate(n_toxic, n_clean), max_candidates
        )

        def match_candidates(restored: pa.Array) -> pa.Array:
            rows, feature_indices = _match_features(restored, candidates)
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(restored)))
            return pa.ListArray.from_arrays(offsets, feature_indices[np.argsort(rows)])

        matches = make_arrow_udf(match_candidates, "array<int>")("text")
        toxic_features = (
            examples.filter("toxic").select(matches).toArrow()[0].combine_chunks()
        )
    selected, strengths, n_uncovered = _select_features(
        toxic_features, clean_counts, n_clean, min_gain
    )
    return ToxicityModel(
        spelling,
        NoisyOr(candidates[selected], strengths, _base_rate(n_uncovered, n_clean)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a lowercase `restored_text` and its toxicity `score` (0 to 1) without a shuffle.

    The score depends only on the text. Null and empty texts score the same as a text with no features. Duplicate
    rows get identical scores, and existing columns with these two names are overwritten.
    """
    score = model.scorer.score
    schema = "restored_text string, score double"
    scored = _map_restored_text(
        docs,
        model.spelling,
        lambda text: {"restored_text": text, "score": score(text)},
        schema,
    )
    return expand_struct(docs, scored)


@lru_cache(maxsize=1)
def _get_restorer(spelling: CharacterModel) -> Deobfuscator:
    return Deobfuscator(spelling)


def _map_restored_text(
    docs: DataFrame, spelling: CharacterModel, func: Callable, return_type: str
) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(spelling)
    return make_arrow_udf(
        lambda texts: func(_get_restorer(model_bc.value).restore_all(texts)),
        return_type,
    )(whole_text())


def _extract_features(
    texts: pa.Array, stems: HashIndex | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature) pairs, optionally restricted to the stems in `stems`.

    A feature is encoded as the high bits of a stem's hash, plus 1 if it represents the stem's second occurrence.
    """
    words = plain_words(texts)
    stemmable = np.flatnonzero(words.lengths >= STEM_BYTES[0])
    prefixes = words.eight_bytes(0, stemmable)
    lengths = words.lengths[stemmable]
    word_rows = words.owners[stemmable]
    row_hashes = [(words.owners, words.hashes())]
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        row_hashes.append(
            (
                word_rows[long_enough],
                (prefixes[long_enough] & LOW_BYTE_MASKS[size]) * GOLDEN_GAMMA,
            )
        )
    keys = np.concatenate(
        [(hashes & ~ROW_MASK) | rows.view(np.uint64) for rows, hashes in row_hashes]
    )
    if stems is not None:
        keys = keys[stems.find(keys & ~ROW_MASK) >= 0]
    keys, counts = np.unique(keys, return_counts=True)
    repeats = keys[counts > 1]
    return (np.append(keys, repeats) & ROW_MASK).view(np.int64), np.append(
        keys & ~ROW_MASK, (repeats & ~ROW_MASK) + 1
    )


def _match_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (row index, vocabulary index) pair for each `vocabulary` feature found in each text."""
    rows, features = _extract_features(
        texts, HashIndex(np.unique(vocabulary & ~ROW_MASK))
    )
    indices = HashIndex(mix64(vocabulary)).find(mix64(features))
    return rows[indices >= 0], indices[indices >= 0]


def _candidates(
    examples: DataFrame, base_rate: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by individual gain, and the number of clean examples containing each."""

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            rows, features = _extract_features(batch["text"])
            toxic = batch["toxic"].cast(pa.int64()).to_numpy()[rows]
            yield pa.table(
                {"cue": features.view(np.int64), "toxic": toxic, "clean": 1 - toxic}
            )

    partials = map_batches(
        examples,
        lambda batches: sum_by_key(emit_counts(batches), ["cue"]),
        "cue long, toxic long, clean long",
    )
    counts = partials.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    predictive = counts.filter(
        (toxic > 1) & (_feature_strength(toxic, clean) > base_rate)
    )
    top = (
        predictive.orderBy(
            F.desc(_log_likelihood_gain(toxic, clean, base_rate, F.log)), "cue"
        )
        .limit(limit)
        .toArrow()
    )
    return top["cue"].to_numpy().view(np.uint64), top["clean"].to_numpy()


def _select_features(
    toxic_features: pa.ListArray,
    clean_counts: np.ndarray,
    n_clean: int,
    min_gain: float,
) -> tuple[list[int], np.ndarray, int]:
    """Return the selected candidate indices, their strengths, and the toxic count left uncovered by the greedy pass."""
    rows = toxic_features.value_parent_indices().to_numpy()
    features = toxic_features.flatten().to_numpy()
    selected = []
    strengths = []
    n_uncovered = len(toxic_features)
    while len(features):
        candidates, toxic_counts = np.unique(features, return_counts=True)
        base_rate = _base_rate(n_uncovered, n_clean)
        rates = _feature_strength(toxic_counts, clean_counts[candidates])
        gains = np.where(
            rates > base_rate,
            _log_likelihood_gain(
                toxic_counts, clean_counts[candidates], base_rate, np.log
            ),
            0,
        )
        if gains[best := np.argmax(gains)] < min_gain:
            break
        selected.append(candidates[best])
        strengths.append(rates[best])
        n_uncovered -= toxic_counts[best]
        is_uncovered = ~np.isin(rows, rows[features == selected[-1]])
        rows = rows[is_uncovered]
        features = features[is_uncovered]
    high_precision = _find_high_precision_features(
        toxic_features, clean_counts, selected
    )
    return (
        [*selected, *high_precision],
        np.array([*strengths, *high_precision.values()]),
        int(n_uncovered),
    )


def _find_high_precision_features(
    toxic_features: pa.ListArray, clean_counts: np.ndarray, selected: list[int]
) -> dict[int, float]:
    """Return the strengths of features that occur in many toxic examples and no clean ones.

    A feature is skipped if it always co-occurs with the same already selected feature. This excludes other
    prefixes of a selected word, and the harmless words of a heavily duplicated toxic text.
    """
    rows = toxic_features.value_parent_indices().to_numpy()
    features = toxic_features.flatten().to_numpy()
    toxic_counts = np.bincount(features, minlength=len(clean_counts))

    def occurs_without(feature: int) -> np.ndarray:
        return (
            np.bincount(
                features[~np.isin(rows, rows[features == feature])],
                minlength=len(clean_counts),
            )
            > 0
        )

    eligible = (clean_counts == 0) & (
        toxic_counts
        >= max(
            HIGH_PRECISION_MIN_EXAMPLES, HIGH_PRECISION_MIN_SHARE * len(toxic_features)
        )
    )
    for feature in selected:
        eligible &= occurs_without(feature)
    strengths = {}
    while eligible.any():
        feature = int(np.argmax(toxic_counts * eligible))
        strengths[feature] = _feature_strength(toxic_counts[feature], 0)
        eligible &= occurs_without(feature)
    return strengths


def _base_rate(n_toxic: int, n_clean: int) -> float:
    return (n_toxic + 0.01) / (n_toxic + n_clean + 1)


def _feature_strength(n_toxic, n_clean):
    return n_toxic / (n_toxic + n_clean + 1)


def _log_likelihood_gain(n_toxic, n_clean, base_rate: float, log: Callable):
    """Return the log-likelihood gain of a feature-specific rate over the base rate. Accepts Columns or arrays."""
    rate = _feature_strength(n_toxic, n_clean)
    return n_toxic * log(rate / base_rate) + n_clean * log((1 - rate) / (1 - base_rate))
