"""Delivery addresses for ERP orders, taken from the latest version of the matching web order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalogs.shipping import (
    PLACE_LEVELS,
    place_name,
    with_address_tariff,
    with_pickup_name,
    with_pickup_point,
    with_place_names,
)
from tillhouse.functions.cipher import Cipher
from tillhouse.mart import WEB_SHOP, Mart
from tillhouse.operators.joins import lookup
from tillhouse.operators.narrowing import KeyFilter
from tillhouse.orders.web_versions import newest_versions
from tillhouse.settings import RunSettings
from tillhouse.sources.raw import RawTables

COLUMNS = "src order_no web_code doc_number street province city district note shipping_mode pickup_name".split()


def _get_latest_orders(versions: DataFrame) -> DataFrame:
    """Return the latest version of each web order, with the first non-null pickup point in its entries."""
    return newest_versions(
        versions.withColumn("pickup", F.get(F.array_compact("entries.pickup"), 0))
    )


def delivery_places(
    raw: RawTables,
    sources: Sequence[str],
    order_codes: DataFrame | None,
    levels: Sequence[str],
) -> DataFrame:
    """Return src, code and the place name at each requested level for each web order.

    `order_codes` is an optional prefilter, so the result may still include other orders.
    """
    versions = raw.live("web_orders", *sources)
    if order_codes is not None:
        versions = KeyFilter(order_codes).narrow(versions, "code")
    orders = _get_latest_orders(
        versions.withColumns({level: F.col(f"address.{level}") for level in levels})
    )
    orders = with_place_names(orders, raw, sources, {level: level for level in levels})
    return with_pickup_point(orders, raw, sources, levels).select(
        "src", "code", *map(place_name, levels)
    )


def order_addresses(
    raw: RawTables, sources: Sequence[str], cipher: Cipher
) -> DataFrame:
    """Return delivery details for each ERP order and web code found in the web shop, with doc_number encrypted."""
    details = (
        _get_latest_orders(raw.live("web_orders", *sources))
        .transform(with_address_tariff, raw, sources)
        .transform(with_pickup_point, raw, sources)
        .transform(with_pickup_name, raw, sources)
        .select(
            "src",
            "code",
            F.coalesce(
                cipher.encrypt("address.doc_number"),
                cipher.if_readable("buyer.doc_number"),
            ).alias("doc_number"),
            F.coalesce("address.street", "pickup_street").alias("street"),
            *map(place_name, PLACE_LEVELS),
            "address.note",
            "shipping_mode",
            "pickup_name",
        )
    )
    orders = (
        raw.live("order_lines", *sources)
        .select("src", "vbeln", "bstnk")
        .distinct()
        .toDF(*COLUMNS[:3])
    )
    return lookup(orders, details, {"code": "web_code", "src": "src"}, how="inner")


def order_address_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite the selected sources' rows in order_addresses and return them decrypted."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("order_lines", "web_orders", "lookups")
    sources = mart.settings.sources
    stored = mart.load(
        "order_addresses",
        order_addresses(mart.raw, sources, mart.cipher),
        *sources,
        system=WEB_SHOP,
    )
    return mart.cipher.decrypt_all(stored.select(*COLUMNS))
