"""The catalog of storage locations used in sales and stock reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import UNDEFINED_CODE, UNDEFINED_LABEL
from tillhouse.mart import ERP, LEGACY_ERP, Mart
from tillhouse.operators.joins import not_in
from tillhouse.operators.shapes import union_by_name
from tillhouse.settings import EC, PE, RunSettings
from tillhouse.sources.raw import RawTables

COLUMNS = ("src", "werks", "lgort", "name", "store_type", "origin")

# Names that mark a PE storage location as closed or as holding damaged goods.
UNUSED_STORAGE_NAMES = ("NO USAR", "DETERIORADOS")


def _ec_stores(raw: RawTables) -> DataFrame:
    storage = raw.lookup_rows("storage", EC).select(
        "src", "werks", "lgort", F.col("lgobe").alias("name")
    )
    store_types = raw.lookup_rows("concept", EC).select(
        "werks",
        F.substring("almacen", 1, 4).alias("lgort"),
        F.col("name").alias("store_type"),
    )
    placeholders = storage.withColumns(
        {
            "lgort": F.lit(UNDEFINED_CODE),
            "name": F.lit(UNDEFINED_LABEL),
            "store_type": F.lit(UNDEFINED_LABEL),
        }
    )
    existing = union_by_name(
        storage.join(store_types, ["werks", "lgort"], "left"), placeholders
    )
    budget = raw.lookup_rows("budget", EC).select(
        "src", F.col("almacen").alias("lgort"), "name"
    )
    planned = not_in(budget, "lgort", storage, "lgort")
    return union_by_name(
        existing.withColumn("origin", F.lit(ERP)),
        planned.withColumn("origin", F.lit(LEGACY_ERP)),
    )


def _pe_stores(raw: RawTables) -> DataFrame:
    active = raw.lookup_rows("storage", PE).filter(
        ~F.col("lgobe").isin(*UNUSED_STORAGE_NAMES)
    )
    return active.withColumns(
        {
            "name": F.col("lgobe"),
            "store_type": F.lit(None).cast("string"),
            "origin": F.lit(ERP),
        }
    )


def store_catalog(raw: RawTables, source: str) -> DataFrame:
    """Return the storage locations of one source.

    EC adds a placeholder per centre, for sales without a location, and planned stores that appear
    only in the budget file. PE excludes locations whose name marks them as unused.
    """
    build_stores = {EC: _ec_stores, PE: _pe_stores}[source]
    return build_stores(raw).select(*COLUMNS).distinct()


def store_catalog_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite the selected sources' storage locations in the store catalog."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("lookups")
    sources = mart.settings.sources
    stores = union_by_name(*(store_catalog(mart.raw, source) for source in sources))
    return mart.load(
        "store_catalog", stores.withColumn("land1", F.col("src")), *sources
    ).select(*COLUMNS)
