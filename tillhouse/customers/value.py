"""RFM (recency, frequency, monetary) scores from 1 to 5 for identified EC customers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import MONEY_TYPE, total
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.measures import signed_sales
from tillhouse.sales.parties import with_ec_customer, with_hex_ids
from tillhouse.settings import EC, SAMPLE_TODAY, DateWindow
from tillhouse.sources.documents import DOCUMENT_KEY, billing_headers
from tillhouse.storage.scratch import materialize

MAX_SCORE = 5


def with_quintile_scores(customers: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Add a quintile score per metric, from the share of customers with a strictly lower value. Ties score equally.

    A global ranking would move all customers to a single partition. Instead, a cumulative histogram is
    computed in parallel to find the minimum value for each score: at most five thresholds per metric.
    """
    values = customers.select(
        *(metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items())
    )
    histogram = (
        values.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    cumulative = with_running_totals(
        histogram, ["merit"], ["value"], {"count": "count"}
    )
    count_below = F.col("running_count") - F.col("count")
    score = (F.call_function("div", count_below * MAX_SCORE, "total_count") + 1).cast(
        "int"
    )
    thresholds = (
        cumulative.groupBy("merit", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        candidates = (
            F.when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.merit == name
        )
        return F.array_max(F.array(F.lit(1), *candidates))

    return customers.withColumns({name: score_metric(name) for name in metrics})


def customer_value(
    spark: SparkSession, raw_dir: str, today: date = SAMPLE_TODAY
) -> DataFrame:
    """Return first purchase date, recency, document count, net spend and RFM scores per identified EC customer."""
    inputs = SalesInputs.from_raw(spark, raw_dir, EC)
    headers = billing_headers(inputs.raw, EC, window=DateWindow(date.min, today))
    identified = with_ec_customer(headers, inputs.raw).filter(
        F.isnotnull("customer_id")
    )
    documents = signed_sales(inputs, identified).groupBy(
        *DOCUMENT_KEY, "customer_id", "sale_date"
    )
    customers = (
        documents.agg(F.sum("net").alias("net"))
        .groupBy("customer_id")
        .agg(
            F.min("sale_date").alias("first_on"),
            F.datediff(date_literal(today), F.max("sale_date")).alias("recency_days"),
            F.count("*").alias("documents"),
            total("net").alias("net"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("documents"),
        "m_score": F.col("net"),
    }
    return with_hex_ids(with_quintile_scores(materialize(customers), metrics))
