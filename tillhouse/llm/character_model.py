"""A character n-gram model of the words in a corpus, with Witten-Bell smoothing."""

from collections import Counter
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import ShuffleCleanupSteps
from tillhouse.llm.tallies import END_OF_TEXT, count_words, collect_most_frequent
from tillhouse.llm.words import plain_words

NGRAM_ORDER = 5
BOUNDARY = " "
WORD_START = BOUNDARY * (NGRAM_ORDER - 1)
UNSEEN_CHARACTER_PROB = 1e-3


class CharacterModel:
    """Predicts the next character, or the end of the word, from up to four preceding characters in the word.

    `histories` holds each history's total count and number of distinct continuations before pruning, so retained
    n-grams have the same probability as in the unpruned model. Pruned counts go to other characters by back-off.
    """

    def __init__(self, ngrams: dict[str, int], histories: dict[str, tuple[int, int]]):
        self._ngrams = ngrams
        retained = Counter()
        for ngram, count in ngrams.items():
            retained[ngram[:-1]] += count
        self._histories = {
            history: (total, n_types, total - retained[history])
            for history, (total, n_types) in histories.items()
        }

    def step(self, context: str, character: str) -> tuple[str, float]:
        """Return the next context and the character's negative log probability in nats.

        Consecutive non-alphanumeric characters count as a single word boundary.
        """
        if character.isalnum():
            return context[1:] + character, -log(self.probability(context, character))
        return WORD_START, (
            0.0 if context == WORD_START else -log(self.probability(context, BOUNDARY))
        )

    def probability(self, context: str, symbol: str) -> float:
        probability = UNSEEN_CHARACTER_PROB
        for start in reversed(range(len(context) + 1)):
            history = context[start:]
            if history in self._histories:
                total, n_types, pruned_count = self._histories[history]
                count = self._ngrams.get(history + symbol, pruned_count * probability)
                probability = (count + n_types * probability) / (total + n_types)
        return probability


def fit_character_model(docs: DataFrame, max_ngrams: int = 200_000) -> CharacterModel:
    """Count the character n-grams of every word in the corpus, and prune the model to the most frequent ones."""
    words = count_words(docs, plain_words).filter(F.col("word") != END_OF_TEXT)
    padded = F.concat(F.lit(WORD_START), "word", F.lit(BOUNDARY))
    max_order_ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{NGRAM_ORDER}}})).")
    )
    suffixes = F.array(
        *(F.right("ngram", F.lit(length + 1)) for length in range(NGRAM_ORDER))
    )
    counts = words
    for ngrams in (max_order_ngrams, suffixes):
        counts = (
            counts.withColumn("ngram", F.explode(ngrams))
            .groupBy("ngram")
            .agg(F.sum("total").alias("total"))
        )
    with ShuffleCleanupSteps(docs.sparkSession) as steps:
        counts = steps.write(counts)
        top_ngrams = collect_most_frequent(counts, max_ngrams).to_pydict()
        histories = (
            _histories(counts, min(top_ngrams["total"])) if top_ngrams["total"] else {}
        )
    return CharacterModel(
        dict(zip(top_ngrams["ngram"], top_ngrams["total"])), histories
    )


def _histories(counts: DataFrame, min_count: int) -> dict[str, tuple[int, int]]:
    """Return total and distinct continuation counts for histories with an n-gram seen at least `min_count` times."""
    history = F.left("ngram", F.length("ngram") - 1).alias("history")
    totals = counts.groupBy(history).agg(
        F.sum("total").alias("seen"),
        F.count("*").alias("kinds"),
        F.max("total").alias("most"),
    )
    stats = totals.filter(F.col("most") >= min_count).toArrow().to_pydict()
    return dict(zip(stats["history"], zip(stats["seen"], stats["kinds"])))
