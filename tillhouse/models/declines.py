"""Predict the probability that a card attempt is declined from its amount, hour, brand, card type and bank."""

import math
from datetime import UTC, date, datetime, time
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_bucket
from tillhouse.functions.money import null_as_zero, parse_amount, safe_divide
from tillhouse.mart import Mart
from tillhouse.models.quality import record_metric
from tillhouse.operators.shapes import union_by_name
from tillhouse.payments.reports import DECLINED, is_decided_sale
from tillhouse.settings import month_start_before, resolve_run_date
from tillhouse.storage.scratch import materialize

# Without a cutoff, the test set is the current month plus this many preceding months.
TEST_MONTHS = 6

FEATURES = ("log_amount", "amount_missing", "hour", "brand", "card_type", "bank")
NUM_HASH_FEATURES = 1 << 12
SCORE_BINS = 10_000


def card_attempts(reports: DataFrame) -> DataFrame:
    """Return one row per decided sale, with its outcome and the features from its earliest report.

    Card type and bank are used as categorical features while still encrypted, so the model needs no key. Log
    amounts are rounded to one decimal place, so many attempts have identical features.
    """
    first_report = F.min(
        F.struct(
            "created", "subtotal_iva", "payment_brand", "card_type", "issuing_bank"
        )
    )
    attempts = (
        reports.filter(is_decided_sale())
        .groupBy("transaction_id")
        .agg(
            F.bool_or(F.col("transaction_status") == DECLINED).alias("declined"),
            first_report.alias("first"),
        )
    )
    amount = parse_amount("first.subtotal_iva")
    return attempts.select(
        "transaction_id",
        "declined",
        "first.created",
        F.round(F.log1p(null_as_zero(F.abs(amount))), 1).alias("log_amount"),
        amount.isNull().alias("amount_missing"),
        F.pmod(time_bucket("first.created", 3600), F.lit(24))
        .cast("string")
        .alias("hour"),
        F.upper(F.trim("first.payment_brand")).alias("brand"),
        F.hex("first.card_type").alias("card_type"),
        F.hex("first.issuing_bank").alias("bank"),
    )


def fit_decline_model(attempts: DataFrame) -> PipelineModel:
    """Fit a logistic regression, aggregating identical attempts into weighted rows that each iteration rereads.

    One pseudo-observation per class keeps the fit well defined when the training data lacks either class.
    """
    groups = attempts.groupBy(
        *FEATURES, F.col("declined").cast("long").alias("label")
    ).count()
    prior = attempts.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("count")
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(
        materialize(union_by_name(groups, prior))
    )


def with_decline_probability(attempts: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(attempts).select(
        *attempts.columns, vector_to_array("probability")[1].alias("probability")
    )


def _save_model(mart: Mart, model: PipelineModel) -> None:
    """Save the model to a unique directory, then record its path in the `decline_model` table."""
    model_dir = f"_models/declines-{uuid4().hex}"
    model.save(f"{mart.folder}/{model_dir}")
    mart.table("decline_model").overwrite(
        mart.spark.range(1, numPartitions=1).select(F.lit(model_dir).alias("folder"))
    )


def load_decline_model(mart: Mart) -> PipelineModel:
    """Load the most recently saved model."""
    return PipelineModel.load(
        f"{mart.folder}/{mart.read('decline_model').first().folder}"
    )


def _record_metrics(mart: Mart, scored_df: DataFrame, train_df: DataFrame) -> None:
    """Record ROC AUC and log loss against a baseline that always predicts the training decline rate."""

    def log_loss(probability: Column) -> Column:
        likelihood = F.when(F.col("declined"), probability).otherwise(1 - probability)
        return -F.sum(F.log(F.greatest(likelihood, F.lit(math.ulp(1.0)))))

    base_rate = train_df.agg(F.avg(F.col("declined").cast("int"))).first()[0]
    bins = scored_df.groupBy(
        F.floor(F.col("probability") * SCORE_BINS).alias("step")
    ).agg(
        F.count_if("declined").alias("bad"),
        F.count_if(~F.col("declined")).alias("good"),
        log_loss(F.col("probability")).alias("loss"),
        log_loss(F.lit(base_rate).cast("double")).alias("baseline_loss"),
    )
    negatives_below = (
        F.sum("good").over(Window.partitionBy(F.lit(0)).orderBy("step"))
        - F.col("good") / 2
    )
    test_count = F.sum("good") + F.sum("bad")
    auc, loss, baseline_loss = (
        bins.withColumn("outranked", negatives_below)
        .agg(
            safe_divide(
                safe_divide(F.sum(F.col("bad") * F.col("outranked")), F.sum("bad")),
                F.sum("good"),
            ),
            safe_divide(F.sum("loss"), test_count),
            safe_divide(F.sum("baseline_loss"), test_count),
        )
        .first()
    )
    record_metric(mart, "declines", "area_under_roc", auc, 0.5)
    record_metric(mart, "declines", "log_loss", loss, baseline_loss)


def payment_decline_model(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    cutoff: datetime | None = None,
    today: date | None = None,
) -> DataFrame:
    """Train on attempts before `cutoff`, save the model, and score attempts at or after `cutoff`."""
    mart = Mart(spark, raw_dir, mart_dir)
    cutoff = cutoff or datetime.combine(
        month_start_before(resolve_run_date(today, mart.is_trial), TEST_MONTHS),
        time(),
        UTC,
    )
    attempts = materialize(card_attempts(mart.raw.read("card_payments")))
    train_df = attempts.filter(F.col("created") < cutoff)
    _save_model(mart, fit_decline_model(train_df))
    scored_df = with_decline_probability(
        attempts.filter(F.col("created") >= cutoff), load_decline_model(mart)
    )
    scored_df = materialize(
        scored_df.select("transaction_id", "declined", "probability")
    )
    _record_metrics(mart, scored_df, train_df)
    return scored_df
