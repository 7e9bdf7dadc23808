"""Data mart table layouts and the run context that jobs use to load the tables."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cipher import Cipher
from tillhouse.settings import DateWindow, RunSettings
from tillhouse.sources.raw import RawTables
from tillhouse.storage.area import TableArea
from tillhouse.storage.layout import Layout, PartitionFilter

log = logging.getLogger(__name__)

# Source system codes.
ERP = "SAP"
LEGACY_ERP = "JDE"
WEB_SHOP = "HYB"

BY_SOURCE = ("src",)

# Tables not listed here are small or append-only, and are unpartitioned.
LAYOUTS = {
    "store_catalog": Layout(BY_SOURCE, cluster_by=("lgort",)),
    "rate_catalog": Layout(BY_SOURCE, cluster_by=("land1", "valid_on")),
    "country_catalog": Layout(BY_SOURCE, cluster_by=("land1",)),
    "city_catalog": Layout(BY_SOURCE, cluster_by=("city_code",)),
    "customer_catalog": Layout(BY_SOURCE),
    "seller_catalog": Layout(BY_SOURCE),
    "centre_catalog": Layout(BY_SOURCE),
    "product_catalog": Layout(BY_SOURCE),
    "order_addresses": Layout(BY_SOURCE),
    "floor_area": Layout(BY_SOURCE),
    "web_costs": Layout(BY_SOURCE, date_column="cost_date"),
    "document_catalog": Layout(BY_SOURCE, date_column="doc_date"),
    "shipping_catalog": Layout(("source_system", "src"), cluster_by=("code",)),
    "sales_fact": Layout(BY_SOURCE, date_column="sale_date"),
    "order_fact": Layout(BY_SOURCE, date_column="order_created_on"),
    "billed_lines": Layout(BY_SOURCE, date_column="sale_date"),
    "payment_collections": Layout(("src", "feed")),
    "stock_movements": Layout(("src", "posted_on"), cluster_by=("matnr",)),
    "stock_counts": Layout(BY_SOURCE, date_column="stock_date"),
    "billing_findings": Layout(("check_name",)),
    "order_costs": Layout(date_column="erdat"),
    "gateway_reports": Layout(date_column="created"),
    "counted_lines": Layout(date_column="sale_date"),
    "best_payment_reports": Layout(date_column="created"),
    "order_payments": Layout(date_column="created_ts"),
    "approved_payments": Layout(date_column="created"),
    "card_attempts": Layout(date_column="created"),
    "card_sessions": Layout(("verdict",), date_column="ended_at"),
}


class Mart(TableArea):
    """The raw tables, mart tables and settings for a single run.

    Without `mart_dir` this is a trial run: tables go to a temporary directory that is removed on application exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        mart_dir: str | None = None,
        settings: RunSettings | None = None,
    ):
        super().__init__(spark, mart_dir, LAYOUTS)
        self.settings = (settings or RunSettings()).completed(self.is_trial)
        self.raw = RawTables(spark, raw_dir, self.settings.tenants)

    @cached_property
    def cipher(self) -> Cipher:
        return Cipher(self.spark, self.settings.cipher_key)

    def stamp(self, df: DataFrame, system: str = ERP) -> DataFrame:
        """Add the `source_system` and `run_ts` audit columns."""
        return df.withColumns(
            {"source_system": F.lit(system), "run_ts": F.lit(self.settings.run_ts)}
        )

    def load(
        self,
        name: str,
        df: DataFrame,
        *sources: str,
        system: str = ERP,
        share: PartitionFilter | None = None,
        window: DateWindow | None = None,
    ) -> DataFrame:
        """Overwrite a table's rows for `sources`, optionally limited by a partition filter (`share`) and date window.

        Returns the same subset, read back from the table after the write.
        """
        if not sources or not set(sources) <= set(self.settings.sources):
            raise ValueError(
                f"this run is for {self.settings.sources}, but the load of {name} is for {sources}"
            )
        table = self.table(name)
        share = {"src": sources, **(share or {})}
        rows_written = table.replace(self.stamp(df, system), share, window)
        log.info("%s: stored %d rows of %s", name, rows_written, " and ".join(sources))
        return table.read(share, window)
