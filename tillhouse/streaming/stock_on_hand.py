"""Stock on hand per storage location and product, updated incrementally from goods movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import erp_date
from tillhouse.functions.money import QUANTITY_TYPE, total
from tillhouse.functions.signs import negate_credits
from tillhouse.functions.text import is_non_empty, null_if
from tillhouse.mart import Mart
from tillhouse.operators.picks import first_per_key
from tillhouse.settings import RunSettings
from tillhouse.storage.changes import ChangeLog
from tillhouse.streaming.runner import BATCH_BYTES, process_available_batches

STOCK_POSITION_KEY = ("src", "werks", "lgort", "matnr")


def stream_stock_on_hand(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate new goods movements into running totals per stock position.

    The totals are held in Spark's streaming state, which grows with the number of positions, not movements.
    Each batch appends the updated totals for changed positions to stock_on_hand. A position's current row
    is the one with the highest movement count, so replaying a batch is idempotent.
    """
    mart = Mart(spark, raw_dir, mart_dir, settings)
    stock = ChangeLog(
        mart.table("stock_on_hand"),
        lambda df: first_per_key(df, STOCK_POSITION_KEY, [F.desc("movements")]),
    )
    positions = (
        mart.raw.stream("goods_movements", batch_bytes)
        .filter(mart.raw.is_live() & F.isnotnull("werks") & is_non_empty("matnr"))
        .withColumn("lgort", null_if("lgort", ""))
        .groupBy(*STOCK_POSITION_KEY)
        .agg(
            F.count("*").alias("movements"),
            total(negate_credits("menge"), QUANTITY_TYPE).alias("qty"),
            total(negate_credits("dmbtr")).alias("stock_value"),
            F.max(erp_date("budat_mkpf")).alias("last_posted_on"),
        )
    )
    process_available_batches(
        mart, "stock_on_hand", positions, stock.add, mode="update"
    )
    return stock.read()
