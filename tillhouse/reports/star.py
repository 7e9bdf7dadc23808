"""Star schema join of the published sales fact and its dimensions, as analysts query it in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.skew import hot_keys
from tillhouse.sources.documents import LINE_KEY
from tillhouse.storage.area import TableArea

COLUMNS = (
    "src vbeln posnr return_flag sale_date waerk net customer_tax_id customer_records customer_name "
    "seller_tax_id seller_name centre_name product_name"
).split()


def sales_with_dimensions(warehouse: TableArea) -> DataFrame:
    """Join published sales to their dimensions without fan-out. Duplicate tax ids use the name with the lowest code."""
    sales_df = warehouse.read("sales_fact").withColumnsRenamed(
        {"customer_id": "customer_tax_id", "seller_id": "seller_tax_id"}
    )
    joined_df = sales_df.drop("centre_name", "product_name")
    for dimension, dim_key, fact_key in (
        ("customer", "tax_id", "customer_tax_id"),
        ("seller", "tax_id", "seller_tax_id"),
        ("centre", "code", "werks"),
        ("product", "code", "matnr"),
    ):
        grouped_dim = warehouse.read(f"{dimension}_catalog").groupBy(dim_key, "src")
        dim_df = grouped_dim.agg(
            F.min_by("name", "code").alias(f"{dimension}_name"),
            F.count("*").alias(f"{dimension}_records"),
        )
        skewed_keys = (
            None if fits_broadcast(dim_df) else hot_keys(sales_df.select(fact_key))
        )
        joined_df = lookup(
            joined_df,
            dim_df,
            {dim_key: fact_key, "src": "src"},
            spread=LINE_KEY,
            hot=skewed_keys,
            hashed=True,
        )
    return joined_df.fillna({"customer_records": 0}).select(*COLUMNS)
