"""The country and city catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.mart import Mart
from tillhouse.settings import EC, LIVE_LANGUAGE, PE, RunSettings
from tillhouse.sources.raw import RawTables

COUNTRY_COLUMNS = ("src", "land1", "country_name", "nationality", "currency")
CITY_COLUMNS = (
    "land1",
    "country_name",
    "bland",
    "province_name",
    "city_code",
    "city_name",
)

# Artifacts of mistyped accents in the ERP's province names, in removal order.
ENCODING_ARTIFACTS = ("’A", "’U")


def country_catalog(raw: RawTables, *sources: str) -> DataFrame:
    """Return the countries of each source. Only PE maintains the currency."""
    return raw.lookup_rows("country", *sources).select(
        "src",
        "land1",
        F.col("landx50").alias("country_name"),
        F.col("natio50").alias("nationality"),
        F.when(F.col("src") == PE, F.col("waers")).alias("currency"),
    )


def city_catalog(raw: RawTables) -> DataFrame:
    """Return the EC cities that have a matching province and country."""
    province_name = F.upper("bezei")
    for artifact in ENCODING_ARTIFACTS:
        province_name = F.replace(province_name, F.lit(artifact))
    countries = raw.lookup_rows("country", EC).select(
        "land1", F.col("landx").alias("country_name")
    )
    provinces = raw.lookup_rows("province", EC).select(
        "land1", "bland", province_name.alias("province_name")
    )
    cities = raw.lookup_rows("city", EC).filter(F.col("def_langu") == LIVE_LANGUAGE)
    return (
        cities.join(provinces, ["land1", "bland"])
        .join(countries, "land1")
        .select("src", *CITY_COLUMNS)
    )


def country_catalog_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite the selected sources' rows of the country catalog."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("lookups")
    sources = mart.settings.sources
    return mart.load(
        "country_catalog", country_catalog(mart.raw, *sources), *sources
    ).select(*COUNTRY_COLUMNS)


def city_catalog_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite the EC rows of the city catalog."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("lookups")
    return mart.load("city_catalog", city_catalog(mart.raw), EC).select(*CITY_COLUMNS)
