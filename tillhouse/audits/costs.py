"""Breakdown of the reported cost of sales into billed and imputed costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import PRECISE_MONEY_TYPE, total
from tillhouse.sales.costs import imputed_ec_sales
from tillhouse.sales.inputs import SalesInputs
from tillhouse.settings import EC


def cost_basis_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate EC line count, net sales and cost by month and cost basis (the imputation step that set the cost).

    Margins are overstated by NOT_FOUND sales, which have no cost, and by PENDING sales, which
    predate imputation and still have the placeholder cost.
    """
    lines = imputed_ec_sales(SalesInputs.from_raw(spark, raw_dir, EC))
    return lines.groupBy(
        month_start("sale_date").alias("month_start"), "cost_basis"
    ).agg(
        F.count("*").alias("line_count"),
        total("net").alias("net"),
        total("cost", PRECISE_MONEY_TYPE).alias("cost"),
    )
