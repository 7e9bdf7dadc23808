"""Unit costs from the stock and cost extracts: monthly stock cost, moving average price and daily web cost."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, erp_date, erp_date_in_window
from tillhouse.functions.money import PRECISE_MONEY_TYPE, MONEY_TYPE, divide_half_up
from tillhouse.mart import Mart
from tillhouse.operators.joins import lookup
from tillhouse.operators.shapes import Transform, cast_columns, union_by_name
from tillhouse.settings import EC, DateWindow, RunSettings
from tillhouse.sources.raw import RawTables

# The centre and storage location that hold the EC web shop's stock.
EC_WEB_CENTRE = "WC03"
MAIN_STORAGE = "PR01"

# Cutover dates for counting stock in the current system and for applying web costs to web sales.
CURRENT_SYSTEM_START = date(2021, 1, 1)
WEB_COST_START = date(2021, 1, 1)

# Reporting labels for the current and historical web cost feeds.
CURRENT_FEED_LABEL = "SAP"
HISTORICAL_FEED_LABEL = "HISTORICO"


def read_stock_snapshots(raw: RawTables, window: DateWindow | None = None) -> DataFrame:
    """Union current EC stock counts with legacy monthly counts mapped to each matching current product number."""
    in_window = erp_date_in_window("fecha", window) if window else F.lit(True)
    current_df = raw.cost_feed(["STOCK"], EC).filter(in_window)
    before_cutover = DateWindow(date.min, CURRENT_SYSTEM_START - timedelta(days=1))
    legacy_df = (
        raw.cost_feed(["STOCK_HIST"], EC)
        .filter(in_window & erp_date_in_window("fecha", before_cutover))
        .drop("matnr")
    )
    id_mapping_df = raw.live("products", EC).select("legacy_id", "matnr")
    mapped_legacy_df = lookup(
        legacy_df,
        id_mapping_df,
        ["legacy_id"],
        spread=["fecha", "werks", "quantity", "amount"],
    )
    return union_by_name(current_df, mapped_legacy_df).select(
        "feed",
        erp_date("fecha").alias("stock_date"),
        "werks",
        "lgort",
        "matnr",
        "quantity",
        "amount",
    )


def compute_monthly_unit_costs(snapshots_df: DataFrame) -> DataFrame:
    """Return the maximum nonzero unit cost per product and month from the web centre's stock counts."""
    web_counts_df = snapshots_df.filter(
        (F.col("werks") == EC_WEB_CENTRE) & (F.col("lgort") == MAIN_STORAGE)
    )
    # Cast the dividend to scale 7 so the quotient keeps enough decimal places to avoid double rounding.
    unit_cost = divide_half_up(F.col("amount").cast("decimal(20,7)"), "quantity", 7)
    return (
        web_counts_df.select(
            "matnr",
            F.last_day("stock_date").alias("month_end"),
            unit_cost.alias("unit_cost"),
        )
        .filter(F.col("unit_cost") != 0)
        .dropna()
        .groupBy("matnr", "month_end")
        .agg(F.max("unit_cost").alias("unit_cost"))
    )


def read_moving_average_prices(
    raw: RawTables, source: str, centres: Sequence[str]
) -> DataFrame:
    """Read nonzero moving average prices for the given centres. A product may have several prices."""
    prices_df = raw.cost_feed(["PRICE"], source).filter(
        F.col("werks").isin(*centres) & (F.col("amount") != 0)
    )
    return prices_df.select("src", "matnr", "werks", "amount")


def web_costs(
    raw: RawTables,
    *sources: str,
    with_history: bool = True,
    narrow: Transform | None = None
) -> DataFrame:
    """Return one web unit cost per source, country, product and day. `narrow` optionally pre-filters the feeds.

    `operational_cost` uses only the current feed. `reprocess_cost` falls back to the historical feed
    for days with no row in the current feed. EC costs are the same in every country.
    """
    is_ec = F.col("src") == EC
    is_current = F.col("feed") == "WEB"
    feeds_df = raw.cost_feed(["WEB", "WEB_HIST"] if with_history else ["WEB"], *sources)
    costs_df = (
        (narrow(feeds_df) if narrow else feeds_df)
        .withColumns(
            {
                "land1": F.when(is_ec, EC).otherwise(F.col("land1")),
                "cost_date": erp_date("fecha"),
            }
        )
        .dropna(subset=["land1", "matnr", "cost_date"])
        .filter(
            is_ec | is_current | (F.col("cost_date") >= date_literal(WEB_COST_START))
        )
    )
    has_current = F.bool_or(is_current)
    current_cost = F.max(F.when(is_current, F.col("amount")))
    return costs_df.groupBy("src", "land1", "matnr", "cost_date").agg(
        current_cost.alias("operational_cost"),
        F.when(has_current, CURRENT_FEED_LABEL)
        .otherwise(HISTORICAL_FEED_LABEL)
        .alias("cost_source"),
        F.when(has_current, current_cost)
        .otherwise(F.max("amount"))
        .alias("reprocess_cost"),
    )


def stock_snapshots_conformed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return current and legacy EC stock counts in a common schema."""
    return cast_columns(
        read_stock_snapshots(RawTables(spark, raw_dir)),
        MONEY_TYPE,
        "quantity",
        "amount",
    )


def unit_stock_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each product's monthly unit cost at the EC web centre."""
    return cast_columns(
        compute_monthly_unit_costs(read_stock_snapshots(RawTables(spark, raw_dir))),
        PRECISE_MONEY_TYPE,
        "unit_cost",
    )


def web_cost_source_pick(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each product's daily web unit cost for both run modes, along with its source feed."""
    return cast_columns(
        web_costs(RawTables(spark, raw_dir)),
        MONEY_TYPE,
        "operational_cost",
        "reprocess_cost",
    )


def web_costs_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite daily web costs for the run's sources and date window. The daily run publishes this table."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("cost_feeds")
    sources = mart.settings.sources
    window = mart.settings.window
    costs_df = web_costs(
        mart.raw,
        *sources,
        narrow=lambda feeds_df: feeds_df.filter(erp_date_in_window("fecha", window)),
    )
    costs_df = cast_columns(costs_df, MONEY_TYPE, "operational_cost", "reprocess_cost")
    return mart.load("web_costs", costs_df, *sources, window=window).select(
        *costs_df.columns
    )


def web_cost_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Collapse consecutive equal daily web costs into validity periods. The latest period is open-ended."""
    product_key = ["src", "land1", "matnr"]
    window_spec = Window.partitionBy(*product_key).orderBy("cost_date")
    daily_costs_df = web_costs(RawTables(spark, raw_dir)).filter(
        F.isnotnull("reprocess_cost")
    )
    cost_changes_df = daily_costs_df.withColumns(
        {
            "previous_cost": F.lag("reprocess_cost").over(window_spec),
            "position": F.row_number().over(window_spec),
            "end_position": F.count("*").over(Window.partitionBy(*product_key)) + 1,
        }
    ).filter(~F.col("reprocess_cost").eqNullSafe(F.col("previous_cost")))
    return cost_changes_df.select(
        *product_key,
        F.col("cost_date").alias("valid_from"),
        F.date_sub(F.lead("cost_date").over(window_spec), 1).alias("valid_to"),
        F.col("reprocess_cost").cast(MONEY_TYPE).alias("cost"),
        (
            F.coalesce(F.lead("position").over(window_spec), "end_position")
            - F.col("position")
        ).alias("days_seen"),
    )
