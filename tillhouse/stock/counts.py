"""Daily stock counts: a snapshot table holding the full stock position for each day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import erp_date, erp_date_in_window
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.mart import Mart
from tillhouse.settings import DateWindow, RunSettings
from tillhouse.sources.raw import RawTables


def read_stock_counts(
    raw: RawTables, *sources: str, window: DateWindow | None = None
) -> DataFrame:
    """Read the current system's stock counts with parsed dates, optionally filtered by source and date window."""
    counts_df = raw.read("cost_feeds").filter(F.col("feed") == "STOCK")
    if sources:
        counts_df = counts_df.filter(F.col("src").isin(*sources))
    if window:
        counts_df = counts_df.filter(erp_date_in_window("fecha", window))
    measures = (F.col(name).cast(MONEY_TYPE) for name in ("quantity", "amount"))
    return counts_df.select(
        erp_date("fecha").alias("stock_date"),
        "src",
        "land1",
        "werks",
        "lgort",
        "matnr",
        *measures
    )


def stock_counts_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite stock counts for the run's sources and date window. The stock run publishes this table."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("cost_feeds")
    sources = mart.settings.sources
    window = mart.settings.window
    counts_df = read_stock_counts(mart.raw, *sources, window=window)
    return mart.load("stock_counts", counts_df, *sources, window=window).select(
        *counts_df.columns
    )
