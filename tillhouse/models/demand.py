"""Weekly forecast of invoiced units per centre.

A single centre's weekly series is too noisy to show seasonality, and wholesale orders skew the noise. Seasonality
and growth are therefore estimated from the invoice count of the whole source. That forecast is then scaled by
each centre's median ratio of units to source invoices over recent weeks.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import QUANTITY_TYPE, null_as_zero, safe_divide
from tillhouse.mart import Mart
from tillhouse.models.quality import record_absolute_error
from tillhouse.operators.joins import lookup
from tillhouse.settings import DateWindow, resolve_run_date
from tillhouse.sources.documents import (
    aggregate_billing_lines,
    billed_units,
    read_invoice_headers,
)
from tillhouse.sources.raw import RawTables
from tillhouse.storage.scratch import materialize

HORIZON_WEEKS = 8
RECENT_WEEKS = 26
WEEKS_PER_YEAR = 52

CENTRE = ("src", "werks")


def weekly_demand(raw: RawTables, origin: date, weeks: int) -> DataFrame:
    """Aggregate units and invoice counts by centre and week. Week 0 starts at `origin`; earlier weeks are negative."""
    date_window = DateWindow(date.min, origin + timedelta(weeks=weeks, days=-1))
    items = raw.live("billing_lines").filter(F.isnotnull("werks"))
    headers = read_invoice_headers(raw, window=date_window)
    invoices = aggregate_billing_lines(
        items, headers, ["sale_date", "werks"], units=F.sum(billed_units())
    )
    week = (
        F.floor(F.datediff("sale_date", date_literal(origin)) / 7)
        .cast("int")
        .alias("week")
    )
    return invoices.groupBy(*CENTRE, week).agg(
        F.sum("units").alias("units"), F.count("*").alias("invoices")
    )


def _forecast_traffic(traffic: DataFrame, weeks: int) -> DataFrame:
    """Forecast the invoice count per source for each week in the horizon.

    Uses the centred three-week average from a year earlier, scaled by recent year-over-year growth. Falls back
    to the recent average with less than a year of history.
    """
    week, invoices = F.col("week"), F.col("traffic")
    shifted_week = week + WEEKS_PER_YEAR
    recent_avg = F.avg(F.when(week >= -RECENT_WEEKS, invoices))
    prior_year_avg = F.avg(F.when(shifted_week.between(-RECENT_WEEKS, -1), invoices))
    seasonal_avg = F.avg(F.when(F.abs(shifted_week - F.col("ahead")) <= 1, invoices))
    return (
        traffic.withColumn("ahead", F.explode(F.lit(list(range(weeks)))))
        .groupBy("src", "ahead")
        .agg(
            F.coalesce(
                seasonal_avg * safe_divide(recent_avg, prior_year_avg), recent_avg
            ).alias("traffic")
        )
        .withColumnRenamed("ahead", "week")
    )


def forecast_units(history: DataFrame, weeks: int) -> DataFrame:
    """Forecast weekly units for each centre in `history`, starting at week 0."""
    traffic = history.groupBy("src", "week").agg(F.sum("invoices").alias("traffic"))
    first_weeks = history.groupBy(*CENTRE).agg(
        F.greatest(F.min("week"), F.lit(-RECENT_WEEKS)).alias("first_week")
    )
    recent_weeks = first_weeks.select(
        *CENTRE, F.explode(F.sequence("first_week", F.lit(-1))).alias("week")
    )
    unit_ratios = (
        lookup(
            lookup(recent_weeks, history, [*CENTRE, "week"]), traffic, ["src", "week"]
        )
        .groupBy(*CENTRE)
        .agg(F.median(safe_divide(null_as_zero("units"), "traffic")).alias("share"))
    )
    horizon = unit_ratios.withColumn("week", F.explode(F.lit(list(range(weeks)))))
    joined = lookup(horizon, _forecast_traffic(traffic, weeks), ["src", "week"])
    return joined.select(
        *CENTRE,
        "week",
        null_as_zero(F.col("share") * F.col("traffic")).alias("forecast"),
    )


def store_demand_forecast(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    origin: date | None = None,
    weeks: int = HORIZON_WEEKS,
    today: date | None = None,
) -> DataFrame:
    """Forecast weekly units from `origin` (a Monday) using only earlier sales, and store them with the actuals.

    Without `origin`, backtests the last full weeks up to today. The error is recorded against a naive baseline
    that repeats the last observed week.
    """
    tomorrow = resolve_run_date(today, is_trial=not mart_dir) + timedelta(days=1)
    origin = origin or tomorrow - timedelta(weeks=weeks, days=tomorrow.weekday())
    if origin.weekday():
        raise ValueError(f"weeks start on Monday, which {origin} isn't")
    mart = Mart(spark, raw_dir, mart_dir)
    demand = materialize(weekly_demand(mart.raw, origin, weeks))
    last_week = demand.filter(F.col("week") == -1).select(
        *CENTRE, F.col("units").alias("last_week")
    )
    forecast = forecast_units(demand.filter(F.col("week") < 0), weeks)
    table = mart.table("demand_forecast")
    table.overwrite(
        lookup(lookup(forecast, demand, [*CENTRE, "week"]), last_week, CENTRE).select(
            *CENTRE,
            F.date_add(date_literal(origin), F.col("week") * 7).alias("week_start"),
            null_as_zero("units").cast(QUANTITY_TYPE).alias("actual"),
            "forecast",
            "last_week",
        )
    )
    stored_df = table.read()
    record_absolute_error(
        mart,
        "demand",
        stored_df,
        "actual",
        F.col("forecast"),
        null_as_zero("last_week"),
    )
    return stored_df.drop("last_week")
