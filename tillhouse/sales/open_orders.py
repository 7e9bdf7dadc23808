"""Open orders (status "in preparation"), which Bolivia counts as sales before they are billed."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import has_values
from tillhouse.functions.dates import erp_date
from tillhouse.mart import Mart
from tillhouse.operators.mutations import replace_where
from tillhouse.sales.costs import pe_day_cost, with_pe_web_cost
from tillhouse.sales.fact import as_fact_rows, load_sales
from tillhouse.sales.inputs import BOLIVIA, PERU, SalesInputs
from tillhouse.sales.order_fact import with_sales_columns
from tillhouse.sales.order_links import with_order_labels
from tillhouse.settings import PE, Mode, RunSettings
from tillhouse.sources.documents import order_lines

# Status code for orders in preparation.
IN_PREPARATION = "02"

COLUMNS = (
    "vbeln posnr return_flag sale_date booked_on land1 waerk matnr werks order_status qty net real_cost "
    "margin rate web_cost"
).split()


def open_order_rows(inputs: SalesInputs) -> DataFrame:
    """Build sales fact rows from Bolivia's open order lines, using web costs from the current feed."""
    inputs = dataclasses.replace(inputs, mode=Mode.OPERATIONAL)
    orders = order_lines(
        inputs.raw,
        PE,
        where=has_values({"zzestado": [IN_PREPARATION], "land1": [BOLIVIA]}),
    )
    net, cost = F.col("net"), F.col("cost")
    day_cost = pe_day_cost(
        inputs, orders.withColumn("sale_date", erp_date("erdat")), orders
    )
    return (
        with_sales_columns(orders, inputs, day_cost=day_cost)
        .transform(with_order_labels, inputs, orders)
        .withColumns(
            {
                "invoice_value": net + F.col("tax"),
                "real_cost": cost,
                "margin": net - cost,
            }
        )
        .transform(with_pe_web_cost)
        .transform(as_fact_rows)
    )


def open_orders_refresh(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Replace open order rows in the sales fact table with Bolivia's current ones, and return all PE source rows.

    Peru's open order rows are also deleted, but not replaced. If the mart has no PE sales yet,
    they are loaded first.
    """
    mart = Mart(spark, raw_dir, mart_dir, settings)
    fact_table = mart.table("sales_fact")
    pe_filter = {"src": PE}
    if not fact_table.has_rows(pe_filter):
        load_sales(mart, PE)
    is_stale = has_values({"order_status": [IN_PREPARATION], "land1": [BOLIVIA, PERU]})
    current_rows = mart.stamp(open_order_rows(SalesInputs.from_mart(mart, PE)))
    fact_table.rewrite(
        lambda df: df.filter(is_stale),
        lambda df: replace_where(df, is_stale, current_rows),
        share=pe_filter,
    )
    return fact_table.read(pe_filter).select(*COLUMNS)
