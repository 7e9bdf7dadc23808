"""Read ERP billing and order documents, filtering to live tenants and deduplicating lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import erp_date, erp_date_in_window
from tillhouse.functions.money import LINE_MONEY_TYPE, null_as_zero
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.picks import deduplicate_by_key
from tillhouse.operators.shapes import Transform, union_by_name
from tillhouse.operators.skew import hot_keys
from tillhouse.settings import DateWindow
from tillhouse.sources.raw import RawTables

# The document number comes first because Spark sorts fastest on a selective leading key.
DOCUMENT_KEY = ["vbeln", "src"]
LINE_KEY = ["vbeln", "src", "posnr"]

# Billing document categories (vbtyp).
INVOICE = "M"
CREDIT_NOTE = "O"
CANCELLATION = "N"

# Distribution channels (vtweg).
SHOP_CHANNEL = "10"
WEB_CHANNEL = "50"

# Pricing condition types for a line's cost and discounts.
COST_CONDITIONS = ("VPRS",)
DISCOUNT_CONDITIONS = ("ZED1", "ZED2", "ZADE", "ZDCE", "ZDGL")


def _sum_conditions(condition_types: Sequence[str], field_name: str) -> Column:
    """Sum a field over a line's pricing conditions of the given types. The result is null if none match."""

    def add_condition(acc: Column, condition: Column) -> Column:
        value = condition[field_name]
        total = F.coalesce(acc + value, acc, value).cast(LINE_MONEY_TYPE)
        return F.when(condition["kschl"].isin(*condition_types), total).otherwise(acc)

    return F.aggregate("conditions", F.lit(None).cast(LINE_MONEY_TYPE), add_condition)


def billing_headers(
    raw: RawTables, *sources: str, window: DateWindow | None = None
) -> DataFrame:
    """Read billing headers with the billing date as sale_date, optionally filtered to a date window."""
    headers = raw.live("billing_headers", *sources).withColumnRenamed(
        "loaded_at", "header_loaded_at"
    )
    if window:
        headers = headers.filter(erp_date_in_window("fkdat", window))
    return headers.withColumn("sale_date", erp_date("fkdat"))


def with_condition_totals(items: DataFrame) -> DataFrame:
    """Reduce the pricing conditions array to three totals to avoid shuffling the array."""
    totals = {
        "listed_cost": _sum_conditions(COST_CONDITIONS, "kwert"),
        "cost_probe": _sum_conditions(COST_CONDITIONS, "kwert_k"),
        "discount": _sum_conditions(DISCOUNT_CONDITIONS, "kwert"),
    }
    return items.withColumns(totals).drop("conditions")


def read_billing_items(raw: RawTables, *sources: str) -> DataFrame:
    """Read billing lines with their condition totals, without deduplicating."""
    return with_condition_totals(raw.live("billing_lines", *sources))


def join_billing_lines(
    items: DataFrame,
    headers: DataFrame,
    order_lookup: Transform | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate billing lines and inner join them to their headers.

    Usually a single shuffle by document key serves both the join and the deduplication. A document with
    very many lines or duplicates would overload one task. In that case, lines are deduplicated first,
    mostly map-side, and the join for that document is spread across many tasks.

    `order_lookup` adds columns from each line's order. Most lines are POS sales with no order reference;
    they bypass its joins and get nulls. `partitions` sets the partition count of the single shuffle.
    """

    def deduplicate(lines: DataFrame) -> DataFrame:
        return deduplicate_by_key(lines, LINE_KEY)

    def with_orders(prepare: Transform) -> DataFrame:
        if order_lookup is None:
            return prepare(items)
        has_order = F.isnotnull("vgbel") | F.isnotnull("aubel")
        return union_by_name(
            order_lookup(prepare(items.filter(has_order))),
            prepare(items.filter(~has_order)),
        )

    if fits_broadcast(headers):
        return with_orders(deduplicate).join(F.broadcast(headers), DOCUMENT_KEY)
    if (hot_documents := hot_keys(items.select("vbeln"))) is not None:
        return lookup(
            with_orders(deduplicate),
            headers,
            DOCUMENT_KEY,
            spread=["posnr"],
            hot=hot_documents,
            how="inner",
        )
    lines = with_orders(lambda lines: lines)
    repartitioned = (
        lines.repartition(partitions, *DOCUMENT_KEY)
        if partitions
        else lines.repartition(*DOCUMENT_KEY)
    )
    return deduplicate(repartitioned).join(headers, DOCUMENT_KEY)


def aggregate_billing_lines(
    items: DataFrame, headers: DataFrame, group_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Aggregate billing lines by document and the given header or line columns, without an extra shuffle."""
    grouped = join_billing_lines(items, headers).groupBy(*DOCUMENT_KEY, *group_by)
    return grouped.agg(*(expr.alias(name) for name, expr in aggs.items()))


def read_invoice_headers(
    raw: RawTables, *sources: str, window: DateWindow | None = None
) -> DataFrame:
    """Read invoice headers, excluding credit notes, cancellations and reinstatements."""
    return billing_headers(raw, *sources, window=window).filter(
        F.col("vbtyp") == INVOICE
    )


def billed_units() -> Column:
    """Return a billing line's absolute quantity, treating null as zero."""
    return null_as_zero(F.abs("fkimg"))


def order_lines(
    raw: RawTables, *sources: str, where: Column | None = None
) -> DataFrame:
    """Read deduplicated order lines. The `where` filter is applied at the scan, before deduplication."""
    lines = raw.live("order_lines", *sources)
    return deduplicate_by_key(lines if where is None else lines.filter(where), LINE_KEY)
