"""Publish a list of tables in sequential waves of concurrent loads."""

from collections.abc import Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.plans.publish_lists import RAW_EXTRACT, PublishSpec
from tillhouse.publishing.warehouse import (
    DEFAULT_REPROCESS_DAYS,
    DayParameter,
    PublishReport,
    TableReader,
    Warehouse,
    resolve_run_window,
)
from tillhouse.settings import DateWindow, resolve_run_date
from tillhouse.sources.raw import RawTables

TABLE_TIMEOUT_SECONDS = 3600

REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "wave": pa.int32(),
        "load_mode": pa.string(),
        "range_start": pa.date32(),
        "range_end": pa.date32(),
        "rows_written": pa.int64(),
        "unreadable_values": pa.int64(),
    }
)


def _publish(
    tables: TableReader,
    warehouse: Warehouse,
    entry: PublishSpec,
    window: DateWindow,
    initial: bool,
) -> PublishReport:
    window = window.last_day() if entry.snapshot else window
    return warehouse.publish(
        tables,
        entry.table,
        initial=initial or entry.initial,
        start=window.start,
        end=window.end,
        date_column=entry.date_column,
        source=entry.source,
    )


def publish_waves(
    tables: TableReader,
    warehouse: Warehouse,
    waves: Sequence[Sequence[PublishSpec]],
    window: DateWindow,
    *,
    initial: bool = False,
    seconds_per_table: float = TABLE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Publish each wave's tables concurrently and return a report of what was written.

    If a table fails or times out, its partial output is removed and the run aborts before the next wave.
    Loads are idempotent overwrites, so the run is safe to retry. Setting `initial` forces a full load of
    every table.
    """
    report_rows = []
    for wave_number, wave in enumerate(waves, start=1):
        jobs = {
            entry.table: partial(_publish, tables, warehouse, entry, window, initial)
            for entry in wave
        }
        if len(jobs) < len(wave):
            raise ValueError(f"wave {wave_number} names a table twice")
        for report in run_concurrently(warehouse.spark, jobs, seconds_per_table):
            date_range = (
                {"range_start": report.window.start, "range_end": report.window.end}
                if report.window
                else {}
            )
            report_rows.append(
                {
                    **vars(report),
                    "wave": wave_number,
                    "load_mode": report.load_mode,
                    **date_range,
                }
            )
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(report_rows, REPORT_SCHEMA)
    )


def publish_run(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str | None = None,
    *,
    waves: Sequence[Sequence[PublishSpec]] = RAW_EXTRACT,
    start: DayParameter = None,
    end: DayParameter = None,
    today: date | None = None,
    days: int = DEFAULT_REPROCESS_DAYS,
    cipher_key: str | None = None,
) -> DataFrame:
    """Publish raw tables for the given date range, defaulting to a lookback window of `days` ending today."""
    warehouse = Warehouse(spark, warehouse_dir, cipher_key)
    window = resolve_run_window(
        start, end, resolve_run_date(today, warehouse.is_trial), days
    )
    return publish_waves(RawTables(spark, raw_dir), warehouse, waves, window).drop(
        "unreadable_values"
    )
