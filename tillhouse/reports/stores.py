"""Sales reports by store, concept and country. Sales are attributed to the billing centre, not the reporting centre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.catalogs.floor_area import monthly_area_ec, monthly_area_pe
from tillhouse.catalogs.rates import DOLLAR, daily_rates, rate_catalog
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    MONEY_TYPE,
    QUANTITY_TYPE,
    divide_half_up,
    safe_divide,
    total,
)
from tillhouse.functions.text import UNDEFINED_LABEL
from tillhouse.mart import Mart
from tillhouse.operators.joins import lookup, lookup_as_of
from tillhouse.operators.shapes import union_by_name
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.measures import dated_sales, signed_sales
from tillhouse.sources.documents import DOCUMENT_KEY

# 52 weeks, so that each day is compared with the same weekday.
YOY_OFFSET_DAYS = 364


def sales_by_concept(
    spark: SparkSession, raw_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly sales summary per store concept and currency, including average ticket value."""
    mart = Mart(spark, raw_dir, mart_dir)
    inputs = SalesInputs(mart.raw)
    group_keys = ["src", "month_start", "concept", "waerk"]
    # Two distinct counts expand the input threefold, so pre-aggregate by ticket, which needs no shuffle.
    sales_by_ticket = dated_sales(inputs).groupBy(
        *DOCUMENT_KEY, "sale_date", "waerk", "werks"
    )
    summary_df = (
        sales_by_ticket.agg(
            *(F.sum(name).alias(name) for name in ("qty", "net", "tax"))
        )
        .transform(lookup, inputs.centres, ["werks", "src"])
        .withColumn("month_start", month_start("sale_date"))
        .fillna({"concept": UNDEFINED_LABEL})
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("vbeln").alias("tickets"),
            F.count_distinct("werks").alias("centres"),
            total("qty", QUANTITY_TYPE).alias("qty"),
            total("net").alias("net"),
            total("tax").alias("tax"),
        )
    )
    table = mart.table("sales_by_concept")
    table.overwrite(
        summary_df.withColumn("average_ticket", safe_divide("net", "tickets"))
    )
    return table.read()


def sales_per_square_metre(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly net sales per square metre for each centre, using the largest floor area if there are several."""
    inputs = SalesInputs.from_raw(spark, raw_dir)
    join_keys = ["src", "werks", "month_start"]
    sales_df = (
        dated_sales(inputs)
        .filter(F.isnotnull("werks"))
        .withColumn("month_start", month_start("sale_date"))
        .groupBy(*join_keys, "waerk")
        .agg(total("net").alias("net"))
    )
    areas_df = union_by_name(monthly_area_ec(inputs.raw), monthly_area_pe(inputs.raw))
    max_areas_df = areas_df.groupBy(*join_keys).agg(F.max("metros").alias("metros"))
    net_per_metre = F.when(F.col("metros") > 0, safe_divide("net", "metros"))
    return lookup(sales_df, max_areas_df, join_keys).withColumn(
        "net_per_metre", net_per_metre
    )


def store_year_over_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute daily net sales per centre, with month-to-date and rolling 28-day totals and same-weekday YoY growth."""
    series_keys = ["src", "werks", "waerk"]
    lines_df = dated_sales(SalesInputs.from_raw(spark, raw_dir)).dropna(
        subset=series_keys
    )
    daily_sales_df = lines_df.groupBy(*series_keys, "sale_date").agg(
        total("net").alias("net")
    )
    daily_window = Window.partitionBy(*series_keys).orderBy("day_number")
    month_to_date_window = Window.partitionBy(
        *series_keys, month_start("sale_date")
    ).orderBy("day_number")
    comparison_df = daily_sales_df.withColumn(
        "day_number", F.unix_date("sale_date")
    ).withColumns(
        {
            "trailing_28": F.sum("net")
            .over(daily_window.rangeBetween(-27, 0))
            .cast(MONEY_TYPE),
            "net_last_year": F.max("net").over(
                daily_window.rangeBetween(-YOY_OFFSET_DAYS, -YOY_OFFSET_DAYS)
            ),
        }
    )
    net_last_year = F.col("net_last_year")
    return comparison_df.select(
        *daily_sales_df.columns,
        F.sum("net").over(month_to_date_window).cast(MONEY_TYPE).alias("month_to_date"),
        "trailing_28",
        net_last_year,
        F.when(
            net_last_year > 0, safe_divide(F.col("net") - net_last_year, net_last_year)
        ).alias("growth"),
    )


def like_for_like_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly total sales, and YoY growth for centres that also had sales in the same month a year earlier.

    Store openings and closures affect the total but not the growth rate.
    """
    series_keys = ["src", "waerk", "werks"]
    lines_df = dated_sales(SalesInputs.from_raw(spark, raw_dir)).dropna(
        subset=series_keys
    )
    monthly_sales_df = lines_df.groupBy(
        *series_keys, month_start("sale_date").alias("month_start")
    ).agg(total("net").alias("net"))
    yearly_window = Window.partitionBy(*series_keys, F.month("month_start")).orderBy(
        F.year("month_start")
    )
    comparable_net = F.col("comparable_net")
    net_last_year = F.col("net_last_year")
    return (
        monthly_sales_df.withColumn(
            "net_last_year", F.max("net").over(yearly_window.rangeBetween(-1, -1))
        )
        .groupBy("src", "waerk", "month_start")
        .agg(
            F.count("*").alias("centres"),
            total("net").alias("net"),
            F.count(net_last_year).alias("comparable_centres"),
            total(F.when(net_last_year.isNotNull(), F.col("net"))).alias(
                "comparable_net"
            ),
            total(net_last_year).alias("net_last_year"),
        )
        .withColumn(
            "growth",
            F.when(
                net_last_year > 0,
                safe_divide(comparable_net - net_last_year, net_last_year),
            ),
        )
    )


def sales_usd_consolidated(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly net sales per country in USD. Dates without an exchange rate use the latest earlier rate."""
    inputs = SalesInputs.from_raw(spark, raw_dir)
    rates_df = daily_rates(rate_catalog(inputs.raw), by="to_currency")
    dated_headers_df = inputs.headers.filter(F.isnotnull("sale_date"))
    headers_with_rates_df = lookup_as_of(
        dated_headers_df, rates_df, {"to_currency": "waerk"}, "sale_date", "valid_on"
    )
    net_usd = F.when(F.col("waerk") == DOLLAR, F.col("net")).otherwise(
        divide_half_up("net", "rate")
    )
    return (
        signed_sales(inputs, headers_with_rates_df)
        .filter(F.isnotnull("net"))
        .withColumn("dollars", net_usd)
        .groupBy("src", "land1", month_start("sale_date").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("dollars")).alias("unconverted"),
            total("dollars").alias("net_usd"),
        )
    )
