"""Web order funnel: conversion and elapsed time by status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, utc_date
from tillhouse.sources.raw import RawTables

# The statuses that a web order may reach after it is created.
STATUSES = ("PICKING", "SHIPPED", "COMPLETED", "CANCELLED")

SECONDS_PER_HOUR = 3600


def web_order_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count web orders by creation month, with how many reached each status and the mean hours to reach it.

    A status is reached at the minimum timestamp of the versions with that status, so no sort is needed.
    """
    reached_at = (
        F.min(F.when(F.col("status") == status, F.col("modified_ts"))).alias(status)
        for status in STATUSES
    )
    hours = (
        F.unix_seconds("reached_ts") - F.unix_seconds("created_ts")
    ) / SECONDS_PER_HOUR
    return (
        RawTables(spark, raw_dir)
        .live("web_orders")
        .groupBy("code", "src")
        .agg(F.min("created_ts").alias("created_ts"), *reached_at)
        .unpivot(["src", "created_ts"], list(STATUSES), "status", "reached_ts")
        .groupBy(
            "src", month_start(utc_date("created_ts")).alias("month_start"), "status"
        )
        .agg(
            F.count("*").alias("orders"),
            F.count("reached_ts").alias("reached"),
            F.avg(hours).alias("mean_hours"),
        )
    )
