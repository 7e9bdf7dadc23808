"""The daily build of the whole mart."""

import dataclasses
import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalogs.documents import document_catalog_load
from tillhouse.catalogs.floor_area import floor_area_ec_load, floor_area_pe_load
from tillhouse.catalogs.geography import city_catalog_load, country_catalog_load
from tillhouse.catalogs.rates import rate_catalog_load
from tillhouse.catalogs.shipping import shipping_catalog_load
from tillhouse.catalogs.stores import store_catalog_load
from tillhouse.concurrency import run_concurrently
from tillhouse.mart import Mart
from tillhouse.operators.shapes import union_by_name
from tillhouse.payments.collections_fact import payment_collections_load
from tillhouse.sales.fact import sales_fact_ec_load, sales_fact_pe_load
from tillhouse.sales.open_orders import open_orders_refresh
from tillhouse.settings import EC, PE, SOURCES, RunSettings, check_cipher_key
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.stock.movements import stock_movements_load
from tillhouse.storage.files import Folder

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class TableLoad:
    """A table, the sources whose rows are loaded into it, and the jobs that do so one after the other."""

    table: str
    sources: tuple[str, ...]
    jobs: Sequence[Callable[..., DataFrame]]


# The tables of a stage are loaded side by side, and the loads of one table in turn. The facts read the catalogs,
# so these are stored first.
STAGES = (
    (
        TableLoad("store_catalog", SOURCES, [store_catalog_load]),
        TableLoad("rate_catalog", (PE,), [rate_catalog_load]),
        TableLoad("country_catalog", SOURCES, [country_catalog_load]),
        TableLoad("city_catalog", (EC,), [city_catalog_load]),
    ),
    (
        TableLoad("sales_fact", (EC,), [sales_fact_ec_load]),
        TableLoad("sales_fact", (PE,), [sales_fact_pe_load, open_orders_refresh]),
        TableLoad("floor_area", (EC,), [floor_area_ec_load]),
        TableLoad("floor_area", (PE,), [floor_area_pe_load]),
        TableLoad("document_catalog", (EC,), [document_catalog_load]),
        TableLoad("shipping_catalog", (EC,), [shipping_catalog_load]),
        TableLoad("payment_collections", (EC,), [payment_collections_load]),
        TableLoad("stock_movements", (EC,), [stock_movements_load]),
    ),
)


class RunJournal:
    """The record of one run's completed jobs, kept in the mart.

    An unfinished run with the same parameters is continued under its own timestamp; otherwise a new run
    begins.
    """

    def __init__(self, mart: Mart):
        settings = mart.settings
        parameters = {
            "sources": sorted(settings.sources),
            "window": str(settings.window),
            "mode": settings.mode,
            "tenants": mart.raw.tenants,
        }
        digest = hashlib.sha256(
            json.dumps(parameters, sort_keys=True).encode()
        ).hexdigest()[:16]
        self._folder = Folder(mart.spark, f"{mart.folder}/_runs/{digest}")
        self._number = len(self._folder.find("*.end.json"))
        self.record("start", run_ts=settings.run_ts.isoformat(), **parameters)
        self.run_ts = datetime.fromisoformat(
            self._folder.read_json(self._file("start"))["run_ts"]
        )

    def _file(self, event: str) -> str:
        return f"{self._number:06d}.{event}.json"

    def has(self, event: str) -> bool:
        return self._folder.has(self._file(event))

    def record(self, event: str, **details: object) -> None:
        """Note an event, unless it has been noted before."""
        if not self.has(event):
            self._folder.write_json(
                self._file(event),
                {"at": datetime.now().astimezone().isoformat(), **details},
            )


def mart_daily_run(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Load every catalog and fact of the chosen sources, and give the rows stored per table and source.

    After a stop, start it again with the same parameters: the jobs that were completed are skipped.
    """
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check(*SCHEMAS)
    check_cipher_key(mart.settings.cipher_key)
    journal = RunJournal(mart)
    settings = dataclasses.replace(mart.settings, run_ts=journal.run_ts)

    def run(jobs: Sequence[Callable[..., DataFrame]]) -> None:
        for job in jobs:
            if journal.has(job.__name__):
                log.info("%s was already completed", job.__name__)
            else:
                job(spark, raw_dir, mart.folder, settings)
                journal.record(job.__name__)

    tables = set()
    for stage in STAGES:
        jobs_by_table = defaultdict(list)
        for load in stage:
            if set(load.sources) & set(settings.sources):
                jobs_by_table[load.table] += load.jobs
        run_concurrently(
            spark, {table: partial(run, jobs) for table, jobs in jobs_by_table.items()}
        )
        tables.update(jobs_by_table)
    journal.record("end")
    stored = union_by_name(
        *(
            mart.read(table).select(F.lit(table).alias("table_name"), "src")
            for table in tables
        )
    )
    return stored.groupBy("table_name", "src").agg(F.count("*").alias("row_count"))
