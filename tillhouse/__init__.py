"""A retail sales mart on Spark: catalogs, facts, publishing and reports from ERP, shop and card data."""

from tillhouse.mart import Mart
from tillhouse.publishing.warehouse import Warehouse
from tillhouse.session import apply_defaults, build_session
from tillhouse.settings import DateWindow, Mode, RunSettings
from tillhouse.sources.raw import RawTables
from tillhouse.storage.area import TableArea
from tillhouse.storage.layout import Layout
from tillhouse.storage.table import StoredTable

__all__ = [
    "DateWindow",
    "Layout",
    "Mart",
    "Mode",
    "RawTables",
    "RunSettings",
    "StoredTable",
    "TableArea",
    "Warehouse",
    "apply_defaults",
    "build_session",
]
