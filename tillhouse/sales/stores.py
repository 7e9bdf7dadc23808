"""Assign each sale to its reporting centre and storage location.

Web sales are billed where they were picked or returned, but are reported under the web centres.
The EC and PE transforms both add store_werks, store_lgort and their catalog attributes, leaving the
line's original codes unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, has_values
from tillhouse.functions.text import UNDEFINED_CODE, null_if
from tillhouse.operators.joins import lookup
from tillhouse.sales.inputs import BOLIVIA, ECUADOR, PERU, SalesInputs
from tillhouse.settings import EC, PE
from tillhouse.sources.documents import SHOP_CHANNEL, WEB_CHANNEL
from tillhouse.stock.valuation import EC_WEB_CENTRE, MAIN_STORAGE

# Join keys mapping catalog columns to the assigned centre and storage location.
CENTRE_JOIN_KEY = {"werks": "store_werks", "src": "src"}
STORE_JOIN_KEY = {**CENTRE_JOIN_KEY, "lgort": "store_lgort"}
STORE_COLUMNS = "store_werks store_lgort company centre_name centre_channel concept store_name store_type".split()

# EC web overrides in order of precedence, as (column values to match, centre to assign).
EC_OVERRIDES = (
    ({"werks": ["MWEC"]}, EC_WEB_CENTRE),
    ({"werks": ["WD03"]}, "MWEC"),
    ({"fkart": ["ZFET"]}, "MWEC"),
    ({"fkart": ["ZANF"], "vtweg": [WEB_CHANNEL]}, "MWEC"),
    ({"fkart": ["ZTNCE", "ZTNE"], "vtweg": [WEB_CHANNEL]}, EC_WEB_CENTRE),
)

# EC billing types issued at the POS, and the centre type whose POS sales all come from the main storage location.
POS_BILLING_TYPES = ("ZTKF", "ZATF", "ZATN", "ZTNC")
SINGLE_STORAGE_TYPE = "A"

# The web centres of Peru and Bolivia.
PERU_WEB_CENTRE = "ETR1"
BOLIVIA_WEB_CENTRE = "ECB1"

# Billing type of in-store returns in Peru, and the fiscal series of the web invoices they may reference.
SHOP_RETURN_BILLING_TYPE = "ZTNE"
WEB_INVOICE_SERIES = ("01-0FE02", "03-0BE02")


def with_ec_store(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Assign a store to EC lines. Store columns are null unless the catalog lists the store in Ecuador."""
    override = F.coalesce(
        *(F.when(has_values(criteria), centre) for criteria, centre in EC_OVERRIDES)
    )
    lines = lines.withColumn("_override", override).withColumn(
        "store_werks", F.coalesce("_override", "werks")
    )
    lines = lookup(lines, inputs.centres, CENTRE_JOIN_KEY)

    is_single_storage_pos = has_values(
        {"local_type": [SINGLE_STORAGE_TYPE], "fkart": POS_BILLING_TYPES}
    )
    storage_location = (
        F.when(F.isnotnull("_override") | is_single_storage_pos, MAIN_STORAGE)
        .when(F.col("lgort") == "", UNDEFINED_CODE)
        .otherwise(F.col("lgort"))
    )
    lines = lookup(
        lines.withColumn("store_lgort", storage_location), inputs.stores, STORE_JOIN_KEY
    )

    is_known_store = F.col("store_listed") & has_values(
        {"centre_country": [ECUADOR], "land1": [ECUADOR]}
    )
    store_cols = {name: F.when(F.col("_known"), F.col(name)) for name in STORE_COLUMNS}
    return (
        lines.withColumn("_known", is_known_store)
        .withColumns(store_cols)
        .drop("_override", "_known")
    )


def with_pe_store(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Assign a store to Peru and Bolivia lines, even if the store is missing from the catalogs."""
    return with_store_details(_with_pe_store_codes(lines), inputs)


def with_store_details(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Add the catalog attributes for store_werks and store_lgort."""
    return lookup(
        lookup(lines, inputs.centres, CENTRE_JOIN_KEY), inputs.stores, STORE_JOIN_KEY
    )


def _with_pe_store_codes(lines: DataFrame) -> DataFrame:
    is_web_sale = F.col("vtweg") == WEB_CHANNEL
    is_web_return_in_shop = has_values(
        {"vtweg": [SHOP_CHANNEL], "fkart": [SHOP_RETURN_BILLING_TYPE]}
    ) & any_of(F.col("zuonr").startswith(series) for series in WEB_INVOICE_SERIES)
    web_centre = F.when(
        (F.col("land1") == PERU) & (is_web_sale | is_web_return_in_shop),
        PERU_WEB_CENTRE,
    ).when((F.col("land1") == BOLIVIA) & is_web_sale, BOLIVIA_WEB_CENTRE)
    return lines.withColumns(
        {
            "store_werks": F.coalesce(web_centre, "werks"),
            "store_lgort": F.when(web_centre.isNotNull(), MAIN_STORAGE).otherwise(
                null_if("lgort", "")
            ),
        }
    )


def _select_store_assignments(lines: DataFrame) -> DataFrame:
    return lines.select(
        "vbeln",
        "posnr",
        F.col("store_werks").alias("werks"),
        F.col("store_lgort").alias("lgort"),
    )


def store_assignment_ec(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the reporting centre and storage location of each EC billing line."""
    inputs = SalesInputs.from_raw(spark, raw_dir, EC)
    return _select_store_assignments(with_ec_store(inputs.lines(), inputs))


def store_assignment_pe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the reporting centre and storage location of each Peru and Bolivia billing line."""
    return _select_store_assignments(
        _with_pe_store_codes(SalesInputs.from_raw(spark, raw_dir, PE).lines())
    )
