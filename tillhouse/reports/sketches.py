"""Approximate aggregations using fixed-size sketches, for dashboards that don't need exact results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total
from tillhouse.functions.text import is_non_empty
from tillhouse.mart import Mart
from tillhouse.operators.shapes import union_by_name
from tillhouse.sources.documents import aggregate_billing_lines, read_invoice_headers
from tillhouse.sources.raw import RawTables

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error under 1%.
BUYER_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many products bounds the count error to 0.05% of all lines. A product with 0.5% of the
# lines is therefore always estimated above the reporting threshold, and one with 0.4% never is.
TRACKED_PRODUCTS = 6000
REPORTING_SHARE = 0.0045
MERGE_GROUPS = 256


def estimate_buyers(
    sketches_df: DataFrame, group_keys: Sequence[Column | str]
) -> DataFrame:
    """Merge the stored monthly sketches by `group_keys` into document counts and approximate distinct buyers."""
    return sketches_df.groupBy(*group_keys).agg(
        F.sum("documents").alias("documents"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )


def approx_distinct_customers(
    spark: SparkSession, raw_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per channel and month, per channel, and per source.

    Monthly sketches are written to buyer_sketches so that `estimate_buyers` can merge them for other periods.
    """
    mart = Mart(spark, raw_dir, mart_dir)
    levels = ["src", "vtweg", "month_start"]
    invoices_df = read_invoice_headers(mart.raw).filter(
        all_not_null("sale_date", "vtweg") & is_non_empty("kunag")
    )
    table = mart.table("buyer_sketches")
    table.overwrite(
        invoices_df.withColumn("month_start", month_start("sale_date"))
        .groupBy(*levels)
        .agg(
            F.count("*").alias("documents"),
            F.hll_sketch_agg("kunag", BUYER_SKETCH_BITS).alias("sketch"),
        )
    )
    sketches_df = table.read()
    estimate_dfs = (
        estimate_buyers(sketches_df, levels[: depth + 1]).withColumn(
            "depth", F.lit(depth)
        )
        for depth in range(len(levels))
    )
    return union_by_name(*estimate_dfs).select(
        "src", "depth", "vtweg", "month_start", "documents", "buyers"
    )


def approx_ticket_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice value per channel, currency and year."""
    raw = RawTables(spark, raw_dir)
    invoices_df = (
        read_invoice_headers(raw)
        .filter(F.isnotnull("sale_date"))
        .withColumn("sale_year", F.year("sale_date"))
    )
    group_keys = ["vtweg", "waerk", "sale_year"]
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        aggregate_billing_lines(
            raw.live("billing_lines"), invoices_df, group_keys, value=total("netwr")
        )
        .groupBy("src", *group_keys)
        .agg(
            F.count("*").alias("tickets"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def approx_frequent_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find products that account for roughly 0.5% or more of a source's billing lines.

    These are the hot keys in any join on product. Partial sketches are merged in two stages so that
    no single task has to merge all of them.
    """
    lines_df = (
        RawTables(spark, raw_dir).live("billing_lines").filter(is_non_empty("matnr"))
    )
    max_tracked = F.lit(TRACKED_PRODUCTS)
    partial_sketches_df = lines_df.groupBy(
        "src", F.spark_partition_id() % MERGE_GROUPS
    ).agg(
        F.count("*").alias("lines"),
        F.call_function("approx_top_k_accumulate", "matnr", max_tracked).alias(
            "summary"
        ),
    )
    merged_sketches_df = partial_sketches_df.groupBy("src").agg(
        F.sum("lines").alias("total_lines"),
        F.call_function("approx_top_k_combine", "summary", max_tracked).alias(
            "summary"
        ),
    )
    most_frequent = F.call_function(
        "approx_top_k_estimate", "summary", F.lit(int(2 / REPORTING_SHARE))
    )
    return merged_sketches_df.select(
        "src", F.inline(most_frequent).alias("matnr", "estimated_lines"), "total_lines"
    ).filter(F.col("estimated_lines") >= F.col("total_lines") * REPORTING_SHARE)
