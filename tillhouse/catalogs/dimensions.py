"""The customer, seller, centre and product catalogs that the facts refer to. People stay cipher in them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.cipher import get_encrypted_columns
from tillhouse.mart import Mart
from tillhouse.operators.joins import lookup
from tillhouse.operators.picks import first_per_key
from tillhouse.operators.shapes import union_by_name
from tillhouse.sales.labels import group_name
from tillhouse.settings import RunSettings
from tillhouse.sources.raw import RawTables

COLUMNS = (
    "dimension src code name category tax_id bukrs vtweg land1 country_name group_name brand activity microsite"
).split()

PARTNER_COLUMN_MAPPING = {"partner_no": "code", "name1": "name", "ktokd": "category"}


def customer_catalog(raw: RawTables, sources: Sequence[str]) -> DataFrame:
    """Every customer record, although several may share a tax id."""
    customers = raw.partners("CUSTOMER", *sources).withColumnsRenamed(
        PARTNER_COLUMN_MAPPING
    )
    return customers.select("src", "code", "name", "tax_id", "category")


def seller_catalog(raw: RawTables, sources: Sequence[str]) -> DataFrame:
    """The first staff record of each tax id, since rehired staff get a new number."""
    staff = raw.partners("STAFF", *sources).withColumnsRenamed(PARTNER_COLUMN_MAPPING)
    return first_per_key(staff, ["tax_id", "src"], ["code"]).select(
        "src", "code", "name", "tax_id"
    )


def centre_catalog(raw: RawTables, sources: Sequence[str]) -> DataFrame:
    centres = raw.lookup("centre", *sources).withColumnsRenamed(
        {"werks": "code", "concept": "category"}
    )
    countries = raw.lookup("country", *sources).select(
        "src", "land1", F.col("landx50").alias("country_name")
    )
    placed = lookup(centres.filter(F.isnotnull("code")), countries, ["land1", "src"])
    return placed.select(
        "src", "code", "name", "category", "bukrs", "vtweg", "land1", "country_name"
    )


def product_catalog(raw: RawTables, sources: Sequence[str]) -> DataFrame:
    products = raw.live("products", *sources).withColumns(
        {"code": F.col("matnr"), "category": F.coalesce("grp", "grp1")}
    )
    group = group_name("category").alias("group_name")
    return products.select(
        "src", "code", "name", "category", group, "brand", "activity", "microsite"
    )


CATALOGS = {
    "CUSTOMER": customer_catalog,
    "SELLER": seller_catalog,
    "CENTRE": centre_catalog,
    "PRODUCT": product_catalog,
}


def dimension_catalogs_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Replace the chosen sources' customers, sellers, centres and products. Gives them all, with cipher as hex."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("partners", "products", "lookups")
    sources = mart.settings.sources

    def load(dimension: str) -> DataFrame:
        build = CATALOGS[dimension]
        stored = mart.load(build.__name__, build(mart.raw, sources), *sources)
        return stored.withColumns(
            {
                "dimension": F.lit(dimension),
                **{name: F.hex(name) for name in get_encrypted_columns(stored)},
            }
        )

    return union_by_name(
        *run_concurrently(spark, {name: partial(load, name) for name in CATALOGS})
    ).select(*COLUMNS)
