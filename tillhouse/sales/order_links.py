"""Join sales lines to their orders to derive order attributes, microsite and booking date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalogs.addresses import delivery_places
from tillhouse.functions.columns import any_of, has_values
from tillhouse.functions.dates import date_literal, erp_date, erp_date_or_unset
from tillhouse.operators.joins import as_master, lookup
from tillhouse.operators.picks import deduplicate_by_key
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.labels import with_product
from tillhouse.settings import EC, PE
from tillhouse.sources.documents import LINE_KEY

# Code for the main website, and the last date on which it was the only site for each source.
DEFAULT_MICROSITE = "M"
MICROSITE_CUTOFFS = {EC: date(2022, 4, 20), PE: date(2020, 4, 20)}

# Billing types for returns, by source.
RETURN_TYPES = {EC: ("ZTNE", "ZTNC"), PE: ("ZTNE", "ZTNS", "ZANB", "ZNCE")}

# return_flag values, indicating whether a row is booked on the order date or the return date.
ON_ORDER_DATE = 0
ON_RETURN_DATE = 1


def order_details() -> dict[str, Column]:
    """Return column expressions for the order line attributes added to sales."""
    return {
        "order_date": erp_date_or_unset("bstdk"),
        "order_created_on": erp_date("erdat"),
        "order_class": F.col("auart"),
        "order_status": F.col("zzestado"),
        "order_werks": F.col("werks"),
        "web_code": F.col("bstnk"),
    }


def with_order(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Add order_no and the order attributes.

    order_no comes from the billed order line; if there is no match, PE falls back to the originating order.
    Attributes are joined on the billing line's own item number (posnr) to match business reporting.
    """
    attributes = order_details()
    orders = (
        deduplicate_by_key(inputs.order_items, LINE_KEY)
        .withColumns(attributes)
        .select(*LINE_KEY, *attributes)
    )
    order_keys = orders.select(*LINE_KEY, F.col("vbeln").alias("order_no"))
    lines = lookup(
        lines,
        order_keys,
        {"vbeln": "vgbel", "posnr": "vgpos", "src": "src"},
        spread=LINE_KEY,
        hashed=True,
    )
    lines = lines.withColumn(
        "order_no", F.coalesce("order_no", F.when(F.col("src") == PE, F.col("aubel")))
    )
    return lookup(
        lines,
        orders,
        {"vbeln": "order_no", "posnr": "posnr", "src": "src"},
        spread=LINE_KEY,
        hashed=True,
    )


def with_order_labels(
    lines: DataFrame, inputs: SalesInputs, orders: DataFrame | None = None
) -> DataFrame:
    """Add order status, centre and delivery location labels. If given, `orders` must include every line's order."""
    if orders is None and inputs.is_narrow:
        orders = inputs.order_items
    web_codes = None if orders is None else orders.select("bstnk")
    labels = inputs.raw.lookup("label", *inputs.sources).filter(
        F.col("domname") == "STATUS"
    )
    statuses = labels.select("src", "code", F.col("ddtext").alias("order_status_text"))
    centres = inputs.centres.select(
        "src", "werks", F.col("centre_name").alias("order_centre_name")
    )
    locations = delivery_places(
        inputs.raw, inputs.sources, web_codes, ("province", "district")
    )
    locations = locations.withColumnsRenamed(
        {"province": "order_province", "district": "order_district"}
    )
    lines = lookup(
        lines,
        locations,
        {"code": "web_code", "src": "src"},
        spread=LINE_KEY,
        hashed=True,
    )
    lines = lookup(
        lines,
        as_master(statuses),
        {"code": "order_status", "src": "src"},
        spread=LINE_KEY,
    )
    return lookup(
        lines, centres, {"werks": "order_werks", "src": "src"}, spread=LINE_KEY
    )


def with_microsite(lines: DataFrame) -> DataFrame:
    """Add the microsite column. Requires order and product columns."""
    has_order = F.isnotnull("order_no")
    attribution_date = F.when(has_order, F.col("order_date")).otherwise(
        F.col("sale_date")
    )
    predates_microsites = any_of(
        (F.col("src") == source) & (attribution_date <= date_literal(cutoff))
        for source, cutoff in MICROSITE_CUTOFFS.items()
    )
    microsite = F.coalesce(
        F.when(predates_microsites, DEFAULT_MICROSITE),
        "product_microsite",
        F.when((F.col("src") == EC) & has_order, DEFAULT_MICROSITE),
    )
    return lines.withColumn("microsite", microsite)


def book_returns(lines: DataFrame) -> DataFrame:
    """Add return_flag and booked_on. Requires order columns.

    A return whose billing and order dates differ produces two rows, so reports can net it against the
    order or show it on the return date. Exploding the line avoids recomputing the upstream plan.
    """
    is_return = any_of(
        has_values({"src": [source], "fkart": types})
        for source, types in RETURN_TYPES.items()
    )
    both_flags = F.array(F.lit(ON_ORDER_DATE), F.lit(ON_RETURN_DATE))
    return_flags = F.when(
        is_return & (F.col("sale_date") != F.col("order_date")), both_flags
    )
    return_date = F.when(F.col("return_flag") == ON_RETURN_DATE, F.col("sale_date"))
    flagged_lines = lines.withColumn("return_flag", F.explode_outer(return_flags))
    return flagged_lines.withColumn(
        "booked_on", F.coalesce(return_date, "order_date", "sale_date")
    )


def invoice_order_link(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the order number, date, status and web code for each billing line."""
    inputs = SalesInputs.from_raw(spark, raw_dir)
    lines = inputs.lines(by_order=[with_order])
    return lines.select(
        "src", "vbeln", "posnr", "order_no", "order_date", "order_status", "web_code"
    )


def microsite_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the microsite that each billing line is attributed to."""
    inputs = SalesInputs.from_raw(spark, raw_dir)
    lines = with_microsite(with_product(inputs.lines(by_order=[with_order]), inputs))
    return lines.select("src", "vbeln", "posnr", "microsite")


def returns_double_entry(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each billing line's booking date, with two rows for returns whose billing and order dates differ."""
    inputs = SalesInputs.from_raw(spark, raw_dir)
    lines = book_returns(inputs.lines(by_order=[with_order]))
    return lines.select("src", "vbeln", "posnr", "return_flag", "booked_on")
