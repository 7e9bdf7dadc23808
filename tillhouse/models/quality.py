"""Track each model's evaluation metrics against its baseline across runs."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.mart import Mart

log = logging.getLogger(__name__)


def record_metric(
    mart: Mart, model: str, metric: str, value: float | None, baseline: float | None
) -> None:
    """Log a metric and append it to the model_quality table. `value` is None if there was no test data."""
    log.info("%s: %s is %s against a baseline of %s", model, metric, value, baseline)
    metric_df = mart.spark.range(1, numPartitions=1).select(
        F.lit(model).alias("model"),
        F.lit(metric).alias("metric"),
        F.lit(value).cast("double").alias("value"),
        F.lit(baseline).cast("double").alias("baseline"),
        F.lit(mart.settings.run_ts).alias("run_ts"),
    )
    mart.table("model_quality").append(metric_df)


def record_absolute_error(
    mart: Mart,
    model: str,
    test_df: DataFrame,
    actual_col: str,
    estimate: Column,
    baseline: Column,
) -> None:
    """Record the total absolute error of an estimate and of its baseline."""
    errors = test_df.agg(
        *(
            F.sum(F.abs(prediction.cast("double") - F.col(actual_col)))
            for prediction in (estimate, baseline)
        )
    )
    record_metric(mart, model, "total_absolute_error", *errors.first())
