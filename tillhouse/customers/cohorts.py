"""Monthly cohort retention for web shop accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, month_start, utc_date
from tillhouse.functions.money import safe_divide
from tillhouse.orders.web_versions import newest_versions
from tillhouse.settings import SAMPLE_TODAY
from tillhouse.sources.raw import RawTables

CANCELLED = "CANCELLED"
COHORT_KEY = ("src", "cohort_month")


def web_account_cohorts(
    spark: SparkSession, raw_dir: str, today: date = SAMPLE_TODAY
) -> DataFrame:
    """Compute monthly retention and cumulative repeat accounts for cohorts defined by first order month."""
    created_on = utc_date("created_ts")
    orders = newest_versions(RawTables(spark, raw_dir).read("web_orders")).filter(
        F.isnotnull("user_pk")
        & ~F.col("status").eqNullSafe(CANCELLED)
        & (created_on <= date_literal(today))
    )
    # Aggregate by month first to bound each account's window partition, regardless of its order count.
    monthly_counts = orders.groupBy(
        "src", "user_pk", month_start(created_on).alias("month")
    ).count()
    account_window = Window.partitionBy("user_pk", "src").orderBy("month")
    running_count = F.sum("count").over(account_window)
    account_months = monthly_counts.withColumns(
        {
            "cohort_month": F.min("month").over(account_window),
            "came_back": (running_count >= 2) & (running_count - F.col("count") < 2),
        }
    )
    metrics = F.struct(
        F.count("*").alias("active"),
        F.sum("count").alias("orders"),
        F.count_if("came_back").alias("back"),
    )
    active_months = account_months.groupBy(*COHORT_KEY, "month").agg(
        metrics.alias("figures")
    )

    # Fill gaps: expand each active month to cover the inactive months that follow it.
    cohort_window = Window.partitionBy(*COHORT_KEY).orderBy("month")
    gap_end = F.coalesce(
        F.add_months(F.lead("month").over(cohort_window), -1),
        month_start(date_literal(today)),
    )
    start_offset, end_offset = (
        F.months_between(month, "cohort_month").cast("int")
        for month in ("month", gap_end)
    )
    all_months = active_months.withColumns(
        {
            "cohort_size": F.first("figures.active").over(cohort_window),
            "repeat_accounts": F.sum("figures.back").over(cohort_window),
            "numbers": F.sequence(start_offset, end_offset),
        }
    ).select("*", F.posexplode("numbers").alias("quiet_months", "months_since"))
    active_accounts, order_count = (
        F.when(F.col("quiet_months") == 0, F.col("figures")[name]).otherwise(0)
        for name in ("active", "orders")
    )
    return all_months.select(
        *COHORT_KEY,
        "months_since",
        "cohort_size",
        active_accounts.alias("active_accounts"),
        order_count.alias("order_count"),
        "repeat_accounts",
        safe_divide(active_accounts, "cohort_size").alias("retention"),
    )
