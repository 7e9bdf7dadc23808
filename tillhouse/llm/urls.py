"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of host and path.

Everything runs in the JVM. Classification is a single projection, with the model weights as a constant array.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic model whose log odds of blocking are the intercept plus the weights of the URL's n-gram buckets."""

    intercept: float
    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        # One string that Catalyst constant-folds into an array is much cheaper to plan than thousands of literals.
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<double>"
        )
        buckets = ngram_buckets(host, path, len(self.weights))
        log_odds = F.aggregate(
            buckets,
            F.lit(self.intercept),
            lambda acc, bucket: acc + F.get(weights, bucket),
        )
        return 1 / (1 + F.exp(-log_odds))


def with_host_and_path(df: DataFrame) -> DataFrame:
    """Parse `url` into an ASCII-lowercased `host` and a `path`. Both are empty if the URL has no `://`."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return df.withColumns(
        {"host": host, "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)}
    )


def ngram_buckets(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of all character n-grams, using separate namespaces for host and path."""

    def hash_ngrams(namespace: str, text: Column, size: int) -> Column:
        ngrams = F.regexp_extract_all(F.lower(text), F.lit(f"(?s)(?=(.{{{size}}}))."))
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(buckets)),
        )

    parts = {"host": host, "path": path}
    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(*part, size)
                for part in parts.items()
                for size in NGRAM_SIZES
            )
        )
    )


def train_url_model(
    labelled_df: DataFrame, buckets: int = 1 << 14, reg_param: float = 0.002
) -> UrlModel:
    """Fit an L2-regularised logistic regression on the `url` and boolean `blocked` columns.

    Unlabelled rows are ignored, and duplicate rows each count. With no blocked examples the model allows
    everything; with only blocked examples it blocks everything.
    """
    examples = with_host_and_path(labelled_df.filter(F.isnotnull("blocked"))).select(
        F.col("blocked").cast("double").alias("label"),
        ngram_buckets(F.col("host"), F.col("path"), buckets)
        .cast("array<string>")
        .alias("buckets"),
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel(float("inf" if max_label else "-inf"), [0.0])
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(bucket) for bucket in range(buckets)], "buckets", "features"
    )
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40
    ).fit(vectorizer.transform(examples))
    return UrlModel(model.intercept, model.coefficients.toArray().round(6).tolist())


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add host, path, rule, verdict and block_probability columns based on `url`.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is null and the
    model blocks at or above `threshold`; a null or malformed URL is scored by the intercept alone. URLs are never
    truncated, duplicate rows get identical results, and existing columns with these names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_attr(attribute: str, default: Column) -> Column:
        matches = [
            F.when(rule.fits(host, path), getattr(rule, attribute))
            for rule in sorted_rules
        ]
        return F.coalesce(*matches, default)

    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        with_host_and_path(pages)
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("rule", get_matching_rule_attr("name", F.lit(None).cast("string")))
        .withColumn("verdict", get_matching_rule_attr("verdict", model_verdict))
    )
