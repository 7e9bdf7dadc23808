"""Order fact table: demand by order line, with the same labels as the sales fact table so they can be compared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import erp_date, erp_date_in_window
from tillhouse.functions.money import MONEY_TYPE, QUANTITY_TYPE
from tillhouse.functions.text import null_if
from tillhouse.mart import Mart
from tillhouse.operators.joins import Series
from tillhouse.operators.shapes import cast_columns
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.labels import with_labels, with_product
from tillhouse.sales.order_links import order_details, with_microsite
from tillhouse.sales.parties import with_buyer, with_hex_ids
from tillhouse.sales.stores import with_store_details
from tillhouse.settings import RunSettings
from tillhouse.sources.documents import order_lines

AMOUNTS = ("net", "tax", "cost")
COLUMNS = (
    "src vbeln posnr order_created_on order_date order_class order_status rejection_reason web_code land1 waerk "
    "werks centre_name matnr product_group brand microsite customer_id qty net tax cost"
).split()


def with_sales_columns(
    orders: DataFrame, inputs: SalesInputs, **product_series: Series
) -> DataFrame:
    """Add sales measures and labels to order lines, using the creation date as the sale date."""
    sales_columns = {
        "order_no": F.col("vbeln"),
        "sale_date": erp_date("erdat"),
        "store_werks": F.col("werks"),
        "store_lgort": null_if("lgort", ""),
    }
    return (
        with_buyer(orders, inputs, "kunnr")
        .withColumns(order_details() | sales_columns)
        .withColumn("booked_on", F.coalesce("order_date", "sale_date"))
        .withColumnsRenamed(
            {"kwmeng": "qty", "netwr": "net", "mwsbp": "tax", "wavwr": "cost"}
        )
        .transform(with_product, inputs, orders, **product_series)
        .transform(with_store_details, inputs)
        .transform(with_microsite)
        .transform(with_labels, inputs)
    )


def order_fact_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Reload the order lines created in the run window for the configured sources, regardless of status."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("order_lines", "products", "partners", "lookups")
    sources = mart.settings.sources
    window = mart.settings.window
    orders = order_lines(mart.raw, *sources, where=erp_date_in_window("erdat", window))
    fact_rows = (
        with_sales_columns(orders, SalesInputs.from_mart(mart, *sources))
        .withColumn("rejection_reason", null_if("abgru", ""))
        .transform(cast_columns, QUANTITY_TYPE, "qty")
        .transform(cast_columns, MONEY_TYPE, *AMOUNTS)
    )
    return with_hex_ids(
        mart.load(
            "order_fact", fact_rows.select(*COLUMNS), *sources, window=window
        ).select(*COLUMNS)
    )
