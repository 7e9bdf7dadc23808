"""Operators for expanding monthly data to a daily grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_month_days(df: DataFrame, month_col: str, day_col: str) -> DataFrame:
    """Explode each row into one row per day of its month. `month_col` holds the first day of the month."""
    return df.withColumn(
        day_col, F.explode(F.sequence(month_col, F.last_day(month_col)))
    ).drop(month_col)


def find_missing_months(df: DataFrame, month_col: str) -> DataFrame:
    """Return the months with no rows between the earliest and latest month in the data."""
    all_months = F.sequence(
        F.min(month_col), F.max(month_col), F.expr("interval 1 month")
    )
    return df.agg(
        F.array_except(all_months, F.collect_set(month_col)).alias(month_col)
    ).withColumn(month_col, F.explode(month_col))
