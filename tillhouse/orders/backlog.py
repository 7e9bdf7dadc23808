"""Order lines that have not been fully invoiced."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import null_as_false
from tillhouse.functions.dates import date_literal, erp_date
from tillhouse.functions.money import MONEY_TYPE, QUANTITY_TYPE, null_as_zero, prorate
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.joins import lookup
from tillhouse.settings import SAMPLE_TODAY
from tillhouse.sources.documents import (
    join_billing_lines,
    billed_units,
    read_invoice_headers,
    order_lines,
)
from tillhouse.sources.raw import RawTables

CANCELLED_STATUS = "05"


def order_backlog(
    spark: SparkSession, raw_dir: str, today: date = SAMPLE_TODAY
) -> DataFrame:
    """Return the open quantity, value and age of order lines. Credits and cancellations don't reopen an order."""
    raw = RawTables(spark, raw_dir)
    is_cancelled = is_non_empty("abgru") | (F.col("zzestado") == CANCELLED_STATUS)
    ordered = order_lines(
        raw, where=(F.col("kwmeng") > 0) & ~null_as_false(is_cancelled)
    )
    invoiced = join_billing_lines(
        raw.live("billing_lines").dropna(subset=["vgbel", "vgpos"]),
        read_invoice_headers(raw),
    )
    billed_quantities = invoiced.groupBy("vgbel", "vgpos", "src").agg(
        F.sum(billed_units()).alias("billed_qty")
    )
    lines = lookup(
        ordered, billed_quantities, {"vgbel": "vbeln", "vgpos": "posnr", "src": "src"}
    )
    open_qty = F.col("kwmeng") - null_as_zero("billed_qty")
    return lines.filter(open_qty > 0).select(
        "src",
        "vbeln",
        "posnr",
        "waerk",
        null_as_zero("billed_qty").cast(QUANTITY_TYPE).alias("billed_qty"),
        open_qty.cast(QUANTITY_TYPE).alias("open_qty"),
        prorate("netwr", open_qty, "kwmeng").cast(MONEY_TYPE).alias("open_net"),
        F.datediff(date_literal(today), erp_date("erdat")).alias("age_days"),
    )
