"""Delivery performance: lead times by carrier and on-time delivery of web orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.catalogs.shipping import with_address_tariff
from tillhouse.functions.cipher import Cipher
from tillhouse.functions.dates import erp_date, month_start, utc_date
from tillhouse.operators.joins import lookup
from tillhouse.orders.milestones import HANDOVER, with_milestones
from tillhouse.settings import EC, SAMPLE_KEY
from tillhouse.sources.documents import order_lines
from tillhouse.sources.raw import RawTables


def carrier_lead_times(
    spark: SparkSession, raw_dir: str, cipher_key: str = SAMPLE_KEY
) -> DataFrame:
    """Aggregate days from order to handover by carrier and order month, with an exact median and 90th percentile.

    Percentiles are computed from a histogram of whole days, which avoids shuffling a carrier's lines to one task.
    """
    raw = RawTables(spark, raw_dir)
    lines = with_milestones(order_lines(raw, EC), raw, Cipher(spark, cipher_key))
    ordered_on = erp_date("erdat")
    lead_days = F.datediff("delivered_on", ordered_on)
    histogram = (
        lines.groupBy(
            "carrier",
            month_start(ordered_on).alias("month_start"),
            lead_days.alias("days"),
        )
        .agg(F.count("*").alias("lines"))
        .filter(F.col("days") >= 0)
    )
    window = Window.partitionBy("carrier", "month_start")
    cumulative = histogram.withColumns(
        {
            "lines_so_far": F.sum("lines").over(window.orderBy("days")),
            "all_lines": F.sum("lines").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("lines_so_far") * 100 >= F.col("all_lines") * percent,
                F.col("days"),
            )
        )

    return cumulative.groupBy("carrier", "month_start").agg(
        F.sum("lines").alias("line_count"),
        (F.sum(F.col("days") * F.col("lines")) / F.sum("lines")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def _handover_per_web_order(raw: RawTables) -> DataFrame:
    """Return the latest handover date, if any, for each web order code in the ERP."""
    handovers = raw.live("doc_flow", EC).filter(F.col("vbtyp_n") == HANDOVER)
    latest_handovers = handovers.groupBy("vbelv").agg(
        F.max(erp_date("erdat")).alias("delivered_on")
    )
    orders = (
        raw.live("order_lines", EC)
        .select(F.col("bstnk").alias("code"), "vbeln")
        .dropna()
        .distinct()
    )
    return (
        lookup(orders, latest_handovers, {"vbelv": "vbeln"})
        .groupBy("code")
        .agg(
            F.max("delivered_on").alias("delivered_on"),
            F.count("*").alias("erp_orders"),
        )
    )


def delivery_promise(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report whether each EC web order with a promised delivery time was delivered on time."""
    raw = RawTables(spark, raw_dir)
    promises = (
        with_address_tariff(raw.live("web_orders", EC), raw)
        .groupBy("code")
        .agg(
            utc_date(F.min("created_ts")).alias("ordered_on"),
            F.max("max_days").alias("promised_days"),
        )
        .filter(F.isnotnull("promised_days"))
    )
    days_late = F.datediff("delivered_on", "ordered_on") - F.col("promised_days")
    outcome = (
        F.when(F.isnull("erp_orders"), "NOT_IN_ERP")
        .when(F.isnull("delivered_on"), "UNDELIVERED")
        .when(days_late <= 0, "ON_TIME")
        .otherwise("LATE")
    )
    return lookup(promises, _handover_per_web_order(raw), ["code"]).select(
        "code",
        "ordered_on",
        "promised_days",
        "delivered_on",
        outcome.alias("outcome"),
        F.when(days_late <= 0, 0).otherwise(days_late).alias("days_late"),
    )
