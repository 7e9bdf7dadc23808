"""The shipping catalog: the destination, recipient and shipping tariff of each EC web order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cipher import Cipher
from tillhouse.functions.dates import format_time_at_offset
from tillhouse.mart import WEB_SHOP, Mart
from tillhouse.operators.joins import lookup, lookup_roles
from tillhouse.operators.picks import first_per_key
from tillhouse.orders.web_versions import newest_first
from tillhouse.settings import EC, RunSettings
from tillhouse.sources.raw import RawTables

PLACE_LEVELS = ("province", "city", "district")
TARIFF_TERMS = ("min_days", "max_days", "price")
LATEST_VERSION_COLUMNS = ("note", "shipping_mode", "modified_ts", "pk")
COLUMNS = (
    "code status recipient email doc_number phone street province city district zone pickup_zone "
    "min_days max_days price pickup_werks order_time"
).split()


def with_place_names(
    orders: DataFrame, raw: RawTables, sources: Sequence[str], roles: Mapping[str, str]
) -> DataFrame:
    """Add `<role>_name` and `<role>_zone` by looking up each role's geo code column."""
    return lookup_roles(orders, raw.lookup("geo", *sources), "code", roles, ["src"])


def with_address_tariff(
    orders: DataFrame, raw: RawTables, sources: Sequence[str] = (EC,)
) -> DataFrame:
    """Add the delivery address's place names and its city zone's tariff, falling back to the district zone's.

    shipping_mode is the delivery mode if either zone has a tariff for it.
    """
    orders = with_place_names(
        orders, raw, sources, {level: f"address.{level}" for level in PLACE_LEVELS}
    )
    tariffs = raw.lookup("tariff", *sources).withColumn(
        "shipping_mode", F.col("delivery_mode")
    )
    tariff_columns = (*TARIFF_TERMS, "shipping_mode")
    for level in ("city", "district"):
        level_tariffs = tariffs.withColumnsRenamed(
            {name: f"{level}_{name}" for name in tariff_columns}
        )
        orders = lookup(
            orders,
            level_tariffs,
            {"zone": f"{level}_zone", "delivery_mode": "delivery_mode", "src": "src"},
        )
    return orders.withColumns(
        {
            name: F.coalesce(f"city_{name}", f"district_{name}")
            for name in tariff_columns
        }
    )


def with_pickup_point(
    orders: DataFrame,
    raw: RawTables,
    sources: Sequence[str],
    levels: Sequence[str] = PLACE_LEVELS,
) -> DataFrame:
    """Add the attributes and place names of the pickup point referenced by the `pickup` column."""
    orders = lookup_roles(
        orders, raw.lookup("pickup", *sources), "code", {"pickup": "pickup"}, ["src"]
    )
    return with_place_names(
        orders, raw, sources, {f"pickup_{level}": f"pickup_{level}" for level in levels}
    )


def with_pickup_name(
    orders: DataFrame, raw: RawTables, sources: Sequence[str]
) -> DataFrame:
    """Add the name of the centre in pickup_werks."""
    centres = raw.lookup("centre", *sources).select(
        "src", "werks", F.col("name").alias("pickup_name")
    )
    return lookup(orders, centres, {"werks": "pickup_werks", "src": "src"})


def place_name(level: str) -> Column:
    """Return the delivery address's place name at `level`, falling back to the pickup point's."""
    return F.coalesce(f"{level}_name", f"pickup_{level}_name").alias(level)


def shipping_catalog(
    raw: RawTables, cipher: Cipher, excluded_codes: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated shipping details across all versions of EC web orders.

    Each field comes from the delivery address, falling back to the buyer or the pickup point. The web shop
    stores some document and phone numbers in plaintext; the catalog stores them all encrypted. Orders in
    `excluded_codes` are known to reference the wrong pickup point, so their pickup store and zone are set
    to null. Where versions differ only in their note or shipping mode, the latest version is kept.
    """
    orders = with_address_tariff(raw.live("web_orders", EC), raw)
    orders = with_pickup_point(
        orders.withColumn(
            "pickup", F.explode_outer(F.array_distinct("entries.pickup"))
        ),
        raw,
        [EC],
    )
    is_pickup_valid = ~F.col("code").isin(list(excluded_codes))
    details = orders.withColumn("note", F.col("address.note")).select(
        "src",
        "code",
        "status",
        F.coalesce("address.name", "buyer.name").alias("recipient"),
        F.coalesce("address.email", "buyer.email").alias("email"),
        F.coalesce(
            cipher.encrypt("address.doc_number"), cipher.if_readable("buyer.doc_number")
        ).alias("doc_number"),
        F.coalesce(
            cipher.if_readable("address.phone"), cipher.encrypt("buyer.mobile")
        ).alias("phone"),
        F.coalesce("address.street", "pickup_street").alias("street"),
        *map(place_name, PLACE_LEVELS),
        F.coalesce("city_zone", "district_zone").alias("zone"),
        F.when(
            is_pickup_valid, F.coalesce("pickup_city_zone", "pickup_district_zone")
        ).alias("pickup_zone"),
        *TARIFF_TERMS,
        F.when(is_pickup_valid, F.col("pickup_werks")).alias("pickup_werks"),
        format_time_at_offset("created_ts").alias("order_time"),
        *LATEST_VERSION_COLUMNS,
    )
    deduplicated = first_per_key(
        details, details.drop(*LATEST_VERSION_COLUMNS).columns, newest_first()
    )
    return with_pickup_name(deduplicated.drop("modified_ts", "pk"), raw, [EC])


def shipping_catalog_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
    excluded_codes: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the EC rows of the shipping catalog and return them decrypted."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("web_orders", "lookups")
    rows = shipping_catalog(mart.raw, mart.cipher, excluded_codes)
    stored = mart.load("shipping_catalog", rows, EC, system=WEB_SHOP).select(*COLUMNS)
    return mart.cipher.decrypt_all(stored).withColumn(
        "price", F.col("price").cast("double")
    )
