"""Enrich sales with exchange rates and reporting labels for centre, store, product and country."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import Series, as_master, lookup, lookup_with_series
from tillhouse.operators.shapes import union_by_name
from tillhouse.operators.skew import hot_keys
from tillhouse.sales.inputs import ECUADOR, SalesInputs
from tillhouse.sales.stores import with_ec_store, with_pe_store
from tillhouse.settings import EC, PE
from tillhouse.sources.documents import LINE_KEY

# Product group code and display label for services.
SERVICE_GROUP = "S"
SERVICE_LABEL = "SERVICIOS"

LABELS = (
    "centre_name",
    "concept",
    "store_name",
    "store_type",
    "product_group",
    "group_name",
    "brand",
    "country_name",
)


def group_name(group_col: str) -> Column:
    """Return the product group name, overriding the master data with SERVICE_LABEL for services."""
    return F.when(F.col(group_col) == SERVICE_GROUP, SERVICE_LABEL).otherwise(
        F.col("grp_name")
    )


def with_product(
    lines: DataFrame,
    inputs: SalesInputs,
    items: DataFrame | None = None,
    **figures: Series
) -> DataFrame:
    """Add the product dimension columns and any per-product series in `figures` in a single join.

    To handle skew, hot product keys are detected in `items`, the source of `lines` (the billing lines by default).
    """
    hot_products = hot_keys((inputs.items if items is None else items).select("matnr"))
    return lookup_with_series(
        lines,
        inputs.products,
        ["matnr", "src"],
        figures,
        spread=LINE_KEY,
        hot=hot_products,
    )


def with_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the USD exchange rate for the exact sale date. Ecuador uses USD, so its rate is always 1."""
    lines = lookup(lines, rates, {"land1": "land1", "valid_on": "sale_date"})
    return lines.withColumn(
        "rate", F.when(F.col("land1") == ECUADOR, Decimal(1)).otherwise(F.col("rate"))
    )


def with_labels(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Add the remaining reporting labels and the exchange rate. Requires store and product columns."""
    countries = inputs.raw.lookup("country", *inputs.sources).select(
        "src", "land1", "landx50"
    )
    labels = {
        "store_type": F.coalesce("store_type", "concept"),
        "group_name": group_name("product_group"),
        "country_name": F.col("landx50"),
    }
    return with_rate(
        lookup(lines, as_master(countries), ["land1", "src"]), inputs.rates
    ).withColumns(labels)


def sales_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the reporting labels and exchange rate for each billing line."""
    inputs = SalesInputs.from_raw(spark, raw_dir)
    ec, pe = (SalesInputs(inputs.raw, (source,)) for source in (EC, PE))
    lines = union_by_name(
        with_ec_store(with_product(ec.lines(), ec), ec),
        with_pe_store(with_product(pe.lines(), pe), pe),
    )
    return with_labels(lines, inputs).select(
        "src", "vbeln", "posnr", *LABELS, F.col("rate").cast("double")
    )
