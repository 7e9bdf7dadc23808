"""Packing, shipping and handover milestones and the carrier for each EC order line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cipher import Cipher
from tillhouse.functions.dates import format_erp_time, erp_date_or_unset
from tillhouse.operators.joins import lookup, materialize_dimension
from tillhouse.operators.narrowing import KeyFilter
from tillhouse.operators.shapes import union_by_name
from tillhouse.settings import EC, SAMPLE_KEY
from tillhouse.sources.documents import LINE_KEY, order_lines
from tillhouse.sources.raw import RawTables

# Subsequent document types (vbtyp_n).
DELIVERY = "J"
PACKING = "X"
SHIPMENT = "8"
HANDOVER = "R"

DISPATCH_COLUMNS = ("packed_on", "packed_time", "shipped_on", "shipped_time", "carrier")
COLUMNS = (
    "packed_on",
    "packed_time",
    "shipped_on",
    "shipped_time",
    "delivered_on",
    "delivered_time",
    "carrier",
)


def _milestone_columns(prefix: str, doc_type: str) -> dict[str, Column]:
    """Build date and time columns that are populated only for document flow rows of the given type."""
    is_doc_type = F.col("vbtyp_n") == doc_type
    return {
        f"{prefix}_on": F.when(is_doc_type, erp_date_or_unset("erdat")),
        f"{prefix}_time": F.when(is_doc_type, format_erp_time("erzet")),
    }


def _dispatch_per_delivery(doc_flow: DataFrame, carriers: DataFrame) -> DataFrame:
    dispatch_events = doc_flow.filter(F.col("vbtyp_n").isin(PACKING, SHIPMENT))
    carrier_no = F.when(F.col("vbtyp_n") == SHIPMENT, F.col("tdlnr"))
    return (
        lookup(dispatch_events, carriers, {"partner_no": carrier_no}, spread=["vbelv"])
        .withColumns(
            _milestone_columns("packed", PACKING)
            | _milestone_columns("shipped", SHIPMENT)
        )
        .groupBy(F.col("vbelv").alias("delivery"))
        .agg(*(F.max(name).alias(name) for name in DISPATCH_COLUMNS))
    )


def with_milestones(
    lines: DataFrame, raw: RawTables, cipher: Cipher, orders: DataFrame | None = None
) -> DataFrame:
    """Add the latest milestones and the decrypted carrier name for each order line's product.

    An order can have multiple deliveries, each with multiple packings and shipments. Aggregating to the
    latest values before each join avoids that fan-out. If `orders` provides order numbers, the document
    flow is prefiltered to those orders and their deliveries.
    """
    doc_flow = raw.live("doc_flow", EC)
    carriers = materialize_dimension(raw.partners("CARRIER", EC)).select(
        "partner_no", cipher.decrypt("name1").alias("carrier")
    )
    product_flow = doc_flow.filter(F.isnotnull("matnr"))
    is_delivery = F.col("vbtyp_n") == DELIVERY
    if orders is not None:
        product_flow = KeyFilter(orders).narrow(product_flow, "vbelv")
        doc_flow = KeyFilter(product_flow.filter(is_delivery).select("vbeln")).narrow(
            doc_flow, "vbelv"
        )
    deliveries = (
        product_flow.filter(is_delivery).select("vbelv", "matnr", "vbeln").distinct()
    )
    dispatches = lookup(
        deliveries,
        _dispatch_per_delivery(doc_flow, carriers),
        {"delivery": "vbeln"},
        how="inner",
    )
    handovers = product_flow.filter(F.col("vbtyp_n") == HANDOVER).withColumns(
        _milestone_columns("delivered", HANDOVER)
    )
    by_order_product = union_by_name(dispatches, handovers).groupBy("vbelv", "matnr")
    latest_milestones = by_order_product.agg(
        *(F.max(name).alias(name) for name in COLUMNS)
    )
    return lookup(
        lines, latest_milestones, {"vbelv": "vbeln", "matnr": "matnr"}, spread=LINE_KEY
    )


def delivery_milestones(
    spark: SparkSession, raw_dir: str, cipher_key: str = SAMPLE_KEY
) -> DataFrame:
    """Return each EC order line with its carrier and latest packing, shipping and handover milestones."""
    raw = RawTables(spark, raw_dir)
    return with_milestones(order_lines(raw, EC), raw, Cipher(spark, cipher_key)).select(
        "vbeln", "posnr", *COLUMNS
    )
