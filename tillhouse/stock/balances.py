"""Stock metrics derived from movements: daily balances, ageing, days of cover and moving average price.

Movements are aggregated by day before any sorting, so a window partition has at most one row per day,
even for the highest-volume product.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.dates import date_literal, erp_date, erp_date_in_window
from tillhouse.functions.money import (
    MONEY_TYPE,
    QUANTITY_TYPE,
    null_as_zero,
    safe_divide,
    total,
)
from tillhouse.functions.signs import CREDIT, negate_credits
from tillhouse.functions.text import is_non_empty
from tillhouse.settings import SAMPLE_TODAY, DateWindow
from tillhouse.sources.raw import RawTables
from tillhouse.stock.movements import stock_movements

# Movement types for supplier goods receipts, sales and customer returns.
PURCHASE_MOVEMENT_TYPE = "101"
SALE = "601"
RETURN_MOVEMENT_TYPE = "651"

# Lookback period for sales velocity, and the (min, max) days of cover considered healthy.
SALES_VELOCITY_DAYS = 90
HEALTHY_COVER_DAYS = (14, 180)

CENTRE_PRODUCT_KEY = ("src", "werks", "matnr")

# Inclusive age range in days for each column of the ageing report.
AGE_BANDS = {
    "up_to_90": (0, 90),
    "up_to_365": (91, 365),
    "over_365": (366, date.max.toordinal()),
}


def stock_daily_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the closing quantity and value per EC storage location and product for each day with a movement."""
    balance_key = ["werks", "lgort", "matnr"]
    daily_changes_df = (
        stock_movements(RawTables(spark, raw_dir))
        .filter(all_not_null("posted_on", "werks") & is_non_empty("matnr"))
        .groupBy(*balance_key, "posted_on")
        .agg(
            total("qty", QUANTITY_TYPE).alias("qty_change"),
            total("cost").alias("value_change"),
        )
    )
    window_spec = Window.partitionBy(*balance_key).orderBy("posted_on")
    return daily_changes_df.select(
        *balance_key,
        "posted_on",
        F.date_sub(F.lead("posted_on").over(window_spec), 1).alias("valid_to"),
        "qty_change",
        F.sum("qty_change").over(window_spec).cast(QUANTITY_TYPE).alias("closing_qty"),
        F.sum("value_change").over(window_spec).cast(MONEY_TYPE).alias("closing_value"),
    )


def aggregate_daily_flows(raw: RawTables, end_date: date = date.max) -> DataFrame:
    """Aggregate net change, receipts, net units sold and purchases by centre, product and day."""
    is_receipt = ~F.col("shkzg").eqNullSafe(CREDIT)
    is_purchase = (
        is_receipt & (F.col("bwart") == PURCHASE_MOVEMENT_TYPE) & F.isnotnull("dmbtr")
    )
    return (
        raw.live("goods_movements")
        .filter(F.isnotnull("werks") & is_non_empty("matnr") & (F.col("menge") > 0))
        .filter(erp_date_in_window("budat_mkpf", DateWindow(date.min, end_date)))
        .groupBy(*CENTRE_PRODUCT_KEY, erp_date("budat_mkpf").alias("posted_on"))
        .agg(
            F.sum(negate_credits("menge")).alias("change"),
            F.sum(F.when(is_receipt, F.col("menge"))).alias("received"),
            F.sum(
                F.when(
                    F.col("bwart").isin(SALE, RETURN_MOVEMENT_TYPE),
                    -negate_credits("menge"),
                )
            ).alias("sold"),
            F.sum(F.when(is_purchase, F.col("menge"))).alias("purchased"),
            F.sum(F.when(is_purchase, F.col("dmbtr"))).alias("paid"),
        )
    )


def stock_ageing(
    spark: SparkSession, raw_dir: str, today: date = SAMPLE_TODAY
) -> DataFrame:
    """Return stock on hand by age band. Assumes FIFO, so remaining stock comes from the latest receipts."""
    product_window = Window.partitionBy(*CENTRE_PRODUCT_KEY)
    later_days_window = product_window.orderBy(F.desc("posted_on")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flows_df = aggregate_daily_flows(RawTables(spark, raw_dir), today).withColumns(
        {
            "on_hand": F.sum("change").over(product_window),
            "received_since": F.sum("received").over(later_days_window),
        }
    )
    remaining_qty = F.least(
        null_as_zero("received"), F.col("on_hand") - null_as_zero("received_since")
    )
    remaining_df = flows_df.withColumn("left", remaining_qty).filter(F.col("left") > 0)
    age_days = F.datediff(date_literal(today), "posted_on")
    return remaining_df.groupBy(*CENTRE_PRODUCT_KEY).agg(
        total("left", QUANTITY_TYPE).alias("on_hand"),
        *(
            total(
                F.when(age_days.between(*bounds), F.col("left")), QUANTITY_TYPE
            ).alias(name)
            for name, bounds in AGE_BANDS.items()
        ),
        F.min("posted_on").alias("oldest_on"),
    )


def stock_cover(
    spark: SparkSession, raw_dir: str, today: date = SAMPLE_TODAY
) -> DataFrame:
    """Return days of cover per centre and product, based on recent sales velocity.

    Products with neither stock on hand nor recent net sales at a centre are excluded.
    """
    is_recent = F.datediff(date_literal(today), "posted_on") < SALES_VELOCITY_DAYS
    on_hand, sold = F.col("on_hand"), F.col("sold")
    min_cover_days, max_cover_days = HEALTHY_COVER_DAYS
    cover_status = (
        F.when(on_hand <= 0, "OUT_OF_STOCK")
        .when(sold <= 0, "NOT_SELLING")
        .when(on_hand * SALES_VELOCITY_DAYS < sold * min_cover_days, "LOW")
        .when(on_hand * SALES_VELOCITY_DAYS > sold * max_cover_days, "EXCESS")
        .otherwise("HEALTHY")
    )
    cover_days = F.when(
        (on_hand > 0) & (sold > 0), safe_divide(on_hand * SALES_VELOCITY_DAYS, sold)
    )
    return (
        aggregate_daily_flows(RawTables(spark, raw_dir), today)
        .groupBy(*CENTRE_PRODUCT_KEY)
        .agg(
            total("change", QUANTITY_TYPE).alias("on_hand"),
            total(F.when(is_recent, sold), QUANTITY_TYPE).alias("sold"),
        )
        .filter((on_hand > 0) | (sold > 0))
        .withColumns({"cover_days": cover_days, "verdict": cover_status})
    )


def _apply_daily_flow(state: Column, flow: Column) -> Column:
    """Update the moving average price and cumulative issued value with one day's flow."""
    purchase_price = flow["paid"] / flow["purchased"]
    weighted_avg_price = (flow["opening"] * state["price"] + flow["paid"]) / (
        flow["opening"] + flow["purchased"]
    )
    price = (
        F.when(flow["purchased"].isNull(), state["price"])
        .when((flow["opening"] > 0) & state["price"].isNotNull(), weighted_avg_price)
        .otherwise(purchase_price)
    )
    issued_value = state["issued_value"] + null_as_zero(flow["issued"] * price)
    return F.struct(price.alias("price"), issued_value.alias("issued_value"))


def moving_average_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return closing stock, moving average price and value issued at average cost per centre and product.

    Opening stock is summed exactly because the price resets on a purchase whenever that stock isn't positive.
    Only the price depends on the previous day's result, so it is computed by folding over the daily flows.
    """
    prior_days_window = (
        Window.partitionBy(*CENTRE_PRODUCT_KEY)
        .orderBy("posted_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flows_df = aggregate_daily_flows(RawTables(spark, raw_dir)).withColumns(
        {
            "opening": F.sum("change").over(prior_days_window),
            "issued": null_as_zero("received") - F.col("change"),
        }
    )
    measures = (
        F.col(name).cast("double").alias(name)
        for name in ("opening", "purchased", "paid", "issued")
    )
    sorted_flows = F.sort_array(F.collect_list(F.struct("posted_on", *measures)))
    initial_state = F.struct(
        F.lit(None).cast("double").alias("price"), F.lit(0.0).alias("issued_value")
    )
    final_state_df = flows_df.groupBy(*CENTRE_PRODUCT_KEY).agg(
        F.sum("change").cast(QUANTITY_TYPE).alias("stock"),
        F.aggregate(sorted_flows, initial_state, _apply_daily_flow).alias("final"),
    )
    return final_state_df.select(
        *CENTRE_PRODUCT_KEY, "stock", "final.price", "final.issued_value"
    )
