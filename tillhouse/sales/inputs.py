"""Inputs to the sales pipeline: in-scope billing lines and the dimension tables used to enrich them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalogs.rates import daily_rates, rate_catalog
from tillhouse.catalogs.stores import store_catalog
from tillhouse.functions.dates import erp_text_in_window
from tillhouse.functions.text import UNDEFINED_LABEL, null_if
from tillhouse.mart import Mart
from tillhouse.operators.joins import as_master, materialize_dimension, semi_join
from tillhouse.operators.narrowing import KeyFilter, prefilter_by_keys, should_prefilter
from tillhouse.operators.shapes import Transform, union_by_name
from tillhouse.settings import PE, SOURCES, DateWindow, Mode
from tillhouse.sources.documents import (
    DOCUMENT_KEY,
    LINE_KEY,
    join_billing_lines,
    billing_headers,
    read_billing_items,
)
from tillhouse.sources.raw import RawTables
from tillhouse.stock.valuation import web_costs

# Country codes. The PE source also bills for other countries, which aren't part of the mart.
ECUADOR = "EC"
PERU = "PE"
BOLIVIA = "BO"

Step = Callable[[DataFrame, "SalesInputs"], DataFrame]


@dataclass(frozen=True)
class SalesInputs:
    """Input tables for the sales transformations. Catalogs that aren't provided are derived from the raw tables.

    `window` filters the headers. If it is selective, lines are prefiltered by document number and order lookups
    by the orders those lines reference. `only` further restricts the window to the given line keys.
    """

    raw: RawTables
    sources: tuple[str, ...] = SOURCES
    window: DateWindow | None = None
    mode: Mode = Mode.REPROCESS
    catalogs: Mapping[str, DataFrame] = field(default_factory=dict)
    only: DataFrame | None = None

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, *sources: str) -> SalesInputs:
        """Create inputs for the given sources (all by default) with no date filter."""
        return cls(RawTables(spark, raw_dir), sources or SOURCES)

    @classmethod
    def from_mart(cls, mart: Mart, *sources: str) -> SalesInputs:
        """Create inputs for the given sources with the run's window and mode, reusing catalogs stored in the mart."""
        stored_catalogs = {
            name: mart.table(name).read({"src": required_sources})
            for name, required_sources in (
                ("store_catalog", sources),
                ("rate_catalog", (PE,)),
            )
            if all(
                mart.table(name).has_rows({"src": source})
                for source in required_sources
            )
        }
        return cls(
            mart.raw, sources, mart.settings.window, mart.settings.mode, stored_catalogs
        )

    @cached_property
    def is_narrow(self) -> bool:
        """Whether related tables are prefiltered to the selected sales. This does not affect join results."""
        if not self.window:
            return False
        headers = self.raw.live("billing_headers", *self.sources)
        return self.only is not None or should_prefilter(
            headers, erp_text_in_window("fkdat", self.window)
        )

    @cached_property
    def headers(self) -> DataFrame:
        headers = billing_headers(self.raw, *self.sources, window=self.window)
        if self.only is not None:
            headers = self._listed(headers, DOCUMENT_KEY)
        return headers.filter((F.col("src") != PE) | F.col("land1").isin(PERU, BOLIVIA))

    @cached_property
    def items(self) -> DataFrame:
        """Raw billing lines for the selected headers. May also include lines from other documents."""
        items = read_billing_items(self.raw, *self.sources)
        if self.only is not None:
            return self._listed(items, LINE_KEY)
        return (
            prefilter_by_keys(items, self.headers, "vbeln") if self.is_narrow else items
        )

    def _listed(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Semi-join `df` with `only` and materialize the result, since many steps reuse it."""
        return materialize_dimension(
            semi_join(self._listed_documents.narrow(df, "vbeln"), self.only, join_keys)
        )

    @cached_property
    def _listed_documents(self) -> KeyFilter:
        return KeyFilter(self.only.select("vbeln"))

    @cached_property
    def order_items(self) -> DataFrame:
        """Raw order lines for the orders referenced by the sales. May also include lines from other orders."""
        return self.of_named_orders(
            self.raw.live("order_lines", *self.sources), "vbeln"
        )

    def of_named_orders(self, df: DataFrame, order_column: str) -> DataFrame:
        """Prefilter `df` to the orders referenced by the sales, regardless of order date. May return a superset."""
        return self._named_orders.narrow(df, order_column) if self.is_narrow else df

    @cached_property
    def _named_orders(self) -> KeyFilter:
        return KeyFilter(self.items.select(F.explode(F.array("vgbel", "aubel"))))

    def lines(
        self, headers: DataFrame | None = None, by_order: Sequence[Step] = ()
    ) -> DataFrame:
        """Return deduplicated sales lines joined to their headers. Pass `headers` to filter them or add columns.

        The steps in `by_order` are order lookups, applied only to lines that reference an order.
        """

        def apply_order_lookups(lines: DataFrame) -> DataFrame:
            for step in by_order:
                lines = step(lines, self)
            return lines

        return join_billing_lines(
            self.items,
            self.headers if headers is None else headers,
            apply_order_lookups if by_order else None,
        )

    @cached_property
    def sign_rules(self) -> DataFrame:
        return as_master(self.raw.lookup("sign_rule", *self.sources))

    @cached_property
    def centres(self) -> DataFrame:
        renames = {
            "name": "centre_name",
            "land1": "centre_country",
            "vtweg": "centre_channel",
            "bukrs": "company",
        }
        return as_master(
            self.raw.lookup("centre", *self.sources)
            .withColumnsRenamed(renames)
            .drop("origin")
        )

    @cached_property
    def products(self) -> DataFrame:
        renames = {"name": "product_name", "microsite": "product_microsite"}
        products = self.raw.live("products", *self.sources).withColumnsRenamed(renames)
        return products.withColumns(
            {"product_group": F.coalesce("grp", "grp1"), "known_product": F.lit(True)}
        )

    @cached_property
    def stores(self) -> DataFrame:
        """Stores deduplicated by storage location, since the catalog may list several names and types for each."""
        catalog = self.catalogs.get("store_catalog")
        if catalog is None:
            catalog = union_by_name(
                *(store_catalog(self.raw, source) for source in self.sources)
            )
        locations = catalog.filter(F.isnotnull("werks")).groupBy(
            "src", "werks", "lgort"
        )
        return locations.agg(
            F.max("name").alias("store_name"),
            F.max(null_if("store_type", UNDEFINED_LABEL)).alias("store_type"),
            F.lit(True).alias("store_listed"),
        ).transform(as_master)

    @cached_property
    def rates(self) -> DataFrame:
        """USD exchange rates, one per country and day."""
        catalog = self.catalogs.get("rate_catalog")
        return as_master(
            daily_rates(rate_catalog(self.raw) if catalog is None else catalog)
        )

    def web_costs(self, narrow: Transform | None = None) -> DataFrame:
        """Return daily web unit costs by country and product, including historical feeds in reprocess mode."""
        return web_costs(
            self.raw,
            *self.sources,
            with_history=self.mode == Mode.REPROCESS,
            narrow=narrow,
        )
