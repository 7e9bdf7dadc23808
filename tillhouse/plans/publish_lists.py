"""Table lists for each publishing run, grouped into waves that run sequentially."""

from dataclasses import dataclass


@dataclass(frozen=True)
class PublishSpec:
    """Publishing configuration for one table.

    The table gets a full load if `initial` is set or there is no date column. Otherwise only the run's date window
    is overwritten, restricted to its last day if `snapshot` is set and to one source's rows if `source` is set.
    """

    table: str
    date_column: str | None = None
    initial: bool = False
    snapshot: bool = False
    source: str | None = None


_CATALOGS = (
    PublishSpec("store_catalog"),
    PublishSpec("rate_catalog"),
    PublishSpec("country_catalog"),
    PublishSpec("city_catalog"),
    PublishSpec("shipping_catalog"),
    PublishSpec("order_addresses"),
    PublishSpec("document_catalog", "doc_date"),
    PublishSpec("payment_collections"),
)
_PARTIES = (
    PublishSpec("customer_catalog"),
    PublishSpec("centre_catalog"),
    PublishSpec("seller_catalog"),
    PublishSpec("rejected_reports"),
)
_SALES = (
    PublishSpec("sales_fact", "sale_date"),
    PublishSpec("sales_by_concept"),
    PublishSpec("web_costs", "cost_date", snapshot=True),
)
_ORDERS = (
    PublishSpec("floor_area", "area_date"),
    PublishSpec("order_fact", "order_created_on"),
)
_PRODUCTS = (PublishSpec("product_catalog"),)
_STOCK = (
    PublishSpec("stock_movements", "posted_on"),
    PublishSpec("stock_counts", "stock_date", snapshot=True),
)

# Runs that publish mart tables.
MART_RUNS = {
    "daily": (_CATALOGS + _PARTIES, _SALES + _ORDERS, _STOCK + _PRODUCTS),
    "sales": (_CATALOGS + _PARTIES, _SALES + _ORDERS, _PRODUCTS),
    "star": (_PARTIES, _SALES, _PRODUCTS),
    "stock": (_STOCK,),
}

# The run that publishes raw tables directly to analysts.
RAW_EXTRACT = (
    (
        PublishSpec("partners", initial=True),
        PublishSpec("card_payments", initial=True),
        PublishSpec("order_lines", "bstdk"),
    ),
    (
        PublishSpec("billing_headers", "fkdat"),
        PublishSpec("goods_movements", "budat_mkpf", source="EC"),
        PublishSpec("web_orders", "*"),
    ),
    (
        PublishSpec("cost_feeds", "fecha", snapshot=True),
        PublishSpec("products", initial=True),
    ),
)

# Published tables covered by the retention policy, mapped to their date columns.
RETENTION_DATE_COLUMNS = {"sales_fact": "sale_date", "order_fact": "order_created_on"}
