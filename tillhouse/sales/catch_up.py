"""Incrementally load the sales fact to match a full rebuild, recomputing only lines affected by late-arriving data.

A fixed lookback window misses data delayed by more than the window's length, so this load uses ingestion time
regardless of sale date. The watermark is committed atomically with the fact rows.
"""

import dataclasses
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.mart import Mart
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.narrowing import KeyFilter
from tillhouse.operators.shapes import union_by_name
from tillhouse.sales.fact import FACT_BUILDERS, INPUTS
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sources.documents import DOCUMENT_KEY, LINE_KEY
from tillhouse.sources.raw import RawTables
from tillhouse.storage.scratch import materialize, materialize_and_count
from tillhouse.streaming.increments import get_date_window

TRACKED_TABLES = ("billing_lines", "billing_headers", "order_lines")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclasses.dataclass(frozen=True)
class _PendingLoad:
    """Fact rows to write for one source, with its new watermark. `count` is set for upserts and None for initial loads."""

    source: str
    rows: DataFrame
    until: int
    count: int | None = None


def find_affected_lines(raw: RawTables, source: str, is_new: Column) -> DataFrame:
    """Return the keys of billing lines that are new, have a new header, or reference an order with a new line."""
    lines_df, headers_df, orders_df = (
        raw.live(table, source) for table in TRACKED_TABLES
    )
    affected_dfs = [lines_df.filter(is_new)]
    for documents_df, join_columns in (
        (headers_df, ["vbeln"]),
        (orders_df, ["vgbel", "aubel"]),
    ):
        new_documents_df = documents_df.filter(is_new).select(*DOCUMENT_KEY)
        key_filter = KeyFilter(new_documents_df.select("vbeln"))
        for column in join_columns:
            join_keys_df = new_documents_df.toDF(column, "src").distinct()
            affected_dfs.append(
                key_filter.narrow(lines_df, column).join(
                    join_keys_df, [column, "src"], "left_semi"
                )
            )
    return union_by_name(*(df.select(*LINE_KEY) for df in affected_dfs)).distinct()


def load_sales_incrementally(mart: Mart, until: datetime | None = None) -> int:
    """Update the sales fact for the run's sources and date window with data ingested before `until` (default: all).

    The first run is a full load. Returns the number of rows recomputed; a run with no new data changes nothing.
    """
    mart.raw.check(*INPUTS)
    until_micros = until and (until - EPOCH) // timedelta(microseconds=1)
    jobs = {
        source: partial(_get_pending_load, mart, source, until_micros)
        for source in mart.settings.sources
    }
    pending_loads = [load for load in run_concurrently(mart.spark, jobs) if load]
    initial_row_count = _run_initial_load(
        mart, [load for load in pending_loads if load.count is None]
    )
    return initial_row_count + sum(
        _replace_lines(mart, load) for load in pending_loads if load.count is not None
    )


def _watermark_key(source: str) -> str:
    return f"{source} arrivals before"


def _loaded_since(micros: int) -> Column:
    return F.col("loaded_at") >= F.timestamp_micros(F.lit(micros))


def _get_pending_load(
    mart: Mart, source: str, until: int | None
) -> _PendingLoad | None:
    watermark = mart.table("sales_fact").position(_watermark_key(source))
    is_new = F.lit(True) if watermark is None else _loaded_since(watermark)
    if until is None:
        ingestion_times_df = union_by_name(
            *(
                mart.raw.live(table, source).filter(is_new).select("loaded_at")
                for table in TRACKED_TABLES
            )
        )
        until = (
            ingestion_times_df.agg(F.unix_micros(F.max("loaded_at")) + 1).first()[0]
            or 0
        )
    if watermark is not None and until <= watermark:
        return None

    raw = RawTables(
        mart.spark,
        mart.raw.folder,
        mart.raw.tenants,
        dict.fromkeys(TRACKED_TABLES, ~_loaded_since(until)),
    )
    affected_keys_df = (
        None
        if watermark is None
        else materialize(find_affected_lines(raw, source, is_new))
    )
    fact_df = mart.stamp(
        FACT_BUILDERS[source](
            dataclasses.replace(
                SalesInputs.from_mart(mart, source), raw=raw, only=affected_keys_df
            )
        )
    )
    if watermark is None:
        return _PendingLoad(source, fact_df, until)
    fact_df, row_count = materialize_and_count(fact_df)
    return _PendingLoad(source, fact_df, until, row_count)


def _run_initial_load(mart: Mart, loads: list[_PendingLoad]) -> int:
    """Fully load the given sources in a single write, so that their Spark stages run in parallel."""
    if not loads:
        return 0
    fact_df = union_by_name(*(load.rows for load in loads))
    partition_filter = {"src": [load.source for load in loads]}
    watermarks = {_watermark_key(load.source): load.until for load in loads}
    return mart.table("sales_fact").replace(
        fact_df, partition_filter, mart.settings.window, progress=watermarks
    )


def _replace_lines(mart: Mart, load: _PendingLoad) -> int:
    # A line uses its header's date, which never changes, so its old and new rows are in the same month partitions.
    mart.table("sales_fact").rewrite(
        affected=lambda existing_df: semi_join(existing_df, load.rows, LINE_KEY),
        change=lambda existing_df: union_by_name(
            anti_join(existing_df, load.rows, LINE_KEY), load.rows
        ),
        share={"src": load.source},
        window=get_date_window(load.rows, "sale_date"),
        progress={_watermark_key(load.source): load.until},
    )
    return load.count
