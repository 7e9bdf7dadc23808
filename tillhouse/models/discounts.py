"""Discount sensitivity of shop sales by brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import has_values
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.labels import with_product
from tillhouse.sales.measures import signed_sales, with_ec_unit_figures
from tillhouse.settings import EC
from tillhouse.sources.documents import INVOICE, SHOP_CHANNEL

MIN_LINES = 30


def discount_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit a least-squares regression of quantity on discount rate per brand, using EC shop invoice lines.

    All brands are fitted in one aggregation from running moments, so a brand's rows never need to be co-located.
    """
    inputs = SalesInputs.from_raw(spark, raw_dir, EC)
    shop_invoices = inputs.headers.filter(
        has_values({"vbtyp": [INVOICE], "vtweg": [SHOP_CHANNEL]})
    )
    lines = with_product(
        with_ec_unit_figures(signed_sales(inputs, shop_invoices)), inputs
    )
    qty = F.col("qty").cast("double")
    discount = F.col("discount_rate").cast("double")
    regressions = (
        lines.filter((F.col("qty") > 0) & F.isnotnull("brand"))
        .groupBy("brand")
        .agg(
            F.count("*").alias("line_count"),
            F.avg(discount).alias("mean_discount"),
            F.regr_intercept(qty, discount).alias("intercept"),
            F.regr_slope(qty, discount).alias("slope"),
            (F.min(discount) < F.max(discount)).alias("varies"),
        )
    )
    return regressions.filter(
        (F.col("line_count") >= MIN_LINES) & F.col("varies")
    ).drop("varies")
