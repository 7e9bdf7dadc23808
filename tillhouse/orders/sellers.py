"""Sellers, keyed by encrypted tax id because rehired staff get a new partner number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import erp_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.shapes import union_by_name
from tillhouse.settings import EC
from tillhouse.sources.raw import RawTables

# The partner role of the employee who made a sale.
SELLER_ROLE = "VE"


def get_order_sellers(order_items: DataFrame, raw: RawTables) -> DataFrame:
    """Return vbeln and tax_id per staff number with a seller role on an EC order. Unknown staff get a null tax_id."""
    roles = order_items.select("vbeln", F.inline("roles"))
    sellers = (
        roles.filter(F.col("parvw") == SELLER_ROLE).select("vbeln", "pernr").distinct()
    )
    staff = raw.partners("STAFF", EC).select("partner_no", "tax_id")
    return lookup(sellers, staff, {"partner_no": "pernr"}, spread=["vbeln"]).select(
        "vbeln", "tax_id"
    )


def order_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the distinct sellers of each EC order. An order without sellers gets one row with a null seller_id."""
    raw = RawTables(spark, raw_dir)
    items = raw.live("order_lines", EC)
    role_counts = items.groupBy("vbeln").agg(
        F.count_if(F.array_contains("roles.parvw", SELLER_ROLE)).alias("mentions")
    )
    sellers = union_by_name(
        get_order_sellers(items, raw).distinct(),
        role_counts.filter(F.col("mentions") == 0),
    )
    return sellers.select("vbeln", F.hex("tax_id").alias("seller_id"))


def seller_master_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deduplicate staff records by source and tax id, keeping the lowest partner number."""
    staff = RawTables(spark, raw_dir).partners("STAFF")
    return staff.groupBy("src", F.hex("tax_id").alias("seller_id")).agg(
        F.min("partner_no").alias("partner_no"),
        erp_date(F.min_by("erdat", "partner_no")).alias("registered_on"),
        F.count("*").alias("records"),
    )
