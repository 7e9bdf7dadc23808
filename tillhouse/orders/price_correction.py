"""Backfill missing costs on stored EC order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import PRECISE_MONEY_TYPE, null_as_zero
from tillhouse.mart import Mart
from tillhouse.operators.joins import lookup
from tillhouse.operators.mutations import merge_update
from tillhouse.settings import EC
from tillhouse.sources.documents import order_lines
from tillhouse.stock.valuation import EC_WEB_CENTRE, read_moving_average_prices
from tillhouse.storage.table import StoredTable


def merge_prices(
    target: StoredTable, prices: DataFrame, quarantine: StoredTable
) -> None:
    """Backfill null or zero costs in the target as quantity times product price.

    `prices` must have matnr and amount columns. Products with conflicting amounts are skipped, and the
    quarantine table is overwritten with their prices for manual review.
    """
    prices = prices.select("matnr", "amount").dropna().distinct()
    price_stats = prices.groupBy("matnr").agg(
        F.count("*").alias("offers"), F.max("amount").alias("price")
    )
    quarantine.overwrite(
        lookup(
            prices,
            price_stats.filter(F.col("offers") > 1).drop("price"),
            ["matnr"],
            how="inner",
        )
    )

    valid_prices = price_stats.filter(F.col("offers") == 1).select("matnr", "price")
    needs_cost = (null_as_zero("cost") == 0) & F.isnotnull("kwmeng")
    assignments = {"cost": F.col("kwmeng") * F.col("price"), "updated": True}
    target.rewrite(
        affected=lambda lines: lines.filter(needs_cost).join(
            valid_prices, "matnr", "left_semi"
        ),
        change=lambda lines: merge_update(
            lines, valid_prices, ["matnr"], needs_cost, assignments
        ),
    )


def price_correction_merge(
    spark: SparkSession, raw_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Merge the web centre's moving average prices into the stored EC order costs.

    The first run initializes the table from the ERP order lines.
    """
    mart = Mart(spark, raw_dir, mart_dir)
    target = mart.table("order_costs")
    if not target.exists():
        initial_columns = {
            "cost": F.col("wavwr").cast(PRECISE_MONEY_TYPE),
            "updated": F.lit(False),
        }
        lines = order_lines(mart.raw, EC).withColumns(initial_columns)
        target.overwrite(
            lines.select(
                "vbeln", "posnr", "erdat", "matnr", "kwmeng", "cost", "updated"
            )
        )
    merge_prices(
        target,
        read_moving_average_prices(mart.raw, EC, [EC_WEB_CENTRE]),
        mart.table("ambiguous_prices"),
    )
    return target.read().select("vbeln", "posnr", "matnr", "cost", "updated")
