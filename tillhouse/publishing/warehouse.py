"""Publish a single table as a full load or incrementally by date window."""

import logging
import time
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InvalidBatchError
from tillhouse.functions.cipher import BLOCK_BYTES, Cipher, get_encrypted_columns
from tillhouse.functions.columns import null_as_false, named
from tillhouse.functions.dates import date_column_in_window
from tillhouse.settings import DateWindow, resolve_cipher_key
from tillhouse.storage.area import TableArea
from tillhouse.storage.layout import Layout
from tillhouse.storage.table import StoredTable

log = logging.getLogger(__name__)

DEFAULT_REPROCESS_DAYS = 30

# A wrong key decrypts almost nothing, whereas a few failures on their own may just be corrupt values.
MIN_DECRYPTED_RATIO = 0.01
MIN_VALUES_FOR_KEY_CHECK = 5

# A date, an ISO date string, or an unset job parameter (None, blank or '*').
DayParameter = date | str | None


class TableReader(Protocol):
    """Interface for reading tables by name, e.g. from the raw layer or the mart."""

    def read(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class PublishReport:
    table_name: str
    window: DateWindow | None
    rows_written: int
    unreadable_values: int
    seconds: float

    @property
    def load_mode(self) -> str:
        return "INCREMENTAL" if self.window else "FULL"


def normalize_parameter(parameter: str | None) -> str | None:
    """Trim a job parameter, returning None if it is blank or '*'."""
    text = (parameter or "").strip()
    return None if text in ("", "*") else text


def parse_window(start: DayParameter, end: DayParameter) -> DateWindow | None:
    """Parse two job parameters into a date window, returning None if either is unset."""
    bounds = [normalize_parameter(str(bound or "")) for bound in (start, end)]
    return DateWindow(*map(date.fromisoformat, bounds)) if all(bounds) else None


def resolve_run_window(
    start: DayParameter,
    end: DayParameter,
    today: date,
    days: int = DEFAULT_REPROCESS_DAYS,
) -> DateWindow:
    """Return the given date range, defaulting to a lookback window of `days` ending today."""
    return parse_window(start, end) or DateWindow.trailing(today, days)


def _read_window(
    tables: TableReader,
    name: str,
    date_column: str,
    window: DateWindow,
    source: str | None,
) -> DataFrame:
    """Read rows in a date window, optionally filtered by source. Stored tables are read with partition pruning."""
    if isinstance(tables, TableArea):
        table = tables.table(name)
        layout = table.version().layout
        partition_filter = (
            {"src": source} if source and "src" in layout.partition_by else None
        )
        df = table.read(
            partition_filter, window if layout.date_column == date_column else None
        )
    else:
        df = tables.read(name)
    df = df.filter(date_column_in_window(df, date_column, window))
    return df.filter(F.col("src") == source) if source else df


class Decryption:
    """A decrypted DataFrame with decryption metrics that are collected as it is written."""

    def __init__(self, rows: DataFrame, warehouse: "Warehouse"):
        self.rows = rows
        self.unreadable = 0
        self._strict = not warehouse.is_trial
        self._seen = None
        if encrypted_columns := [named(name) for name in get_encrypted_columns(rows)]:
            non_null_count = sum(
                column.isNotNull().cast("int") for column in encrypted_columns
            )
            sizes = map(F.length, encrypted_columns)
            block_aligned_count = sum(
                null_as_false((size > 0) & (size % BLOCK_BYTES == 0)).cast("int")
                for size in sizes
            )
            self._seen = Observation()
            metrics = (
                F.sum("_given").alias("given"),
                F.sum("_whole").alias("whole"),
                F.sum(non_null_count).alias("readable"),
            )
            decrypted_df = warehouse.cipher.decrypt_all(
                rows.withColumns(
                    {"_given": non_null_count, "_whole": block_aligned_count}
                )
            )
            self.rows = decrypted_df.observe(self._seen, *metrics).drop(
                "_given", "_whole"
            )

    def check(self, rows_written: int) -> None:
        """Count decryption failures and raise if they indicate a wrong key. Call only after an action on `rows`."""
        if self._seen is None or not rows_written:
            return
        non_null_count, block_aligned_count, decrypted_count = (
            self._seen.get[name] for name in ("given", "whole", "readable")
        )
        self.unreadable = non_null_count - decrypted_count
        if (
            self._strict
            and block_aligned_count >= MIN_VALUES_FOR_KEY_CHECK
            and decrypted_count < MIN_DECRYPTED_RATIO * block_aligned_count
        ):
            raise InvalidBatchError(
                f"the cipher key reads only {decrypted_count} of {non_null_count} values"
            )


class Warehouse(TableArea):
    """The published tables that analysts query. A cipher key is required except in trial runs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        cipher_key: str | None = None,
    ):
        super().__init__(spark, folder)
        self.cipher = Cipher(spark, resolve_cipher_key(cipher_key, self.is_trial))

    def publish(
        self,
        tables: TableReader,
        name: str,
        *,
        target: str | None = None,
        initial: bool = False,
        start: DayParameter = None,
        end: DayParameter = None,
        date_column: str | None = None,
        source: str | None = None,
    ) -> PublishReport:
        """Decrypt a table's encrypted columns and publish it under its own name or as `target`.

        If a date range and date column are given and `initial` is false, only that window is overwritten,
        optionally for a single source. Otherwise the entire target is overwritten. Both writes are atomic
        for readers. Corrupt values are set to null and counted. If almost nothing decrypts, the key is
        assumed to be wrong and, except in trial runs, the load fails and leaves the target unchanged.
        """
        start_time = time.monotonic()
        target = target or name
        date_column = normalize_parameter(date_column)
        window = None if initial or not date_column else parse_window(start, end)
        df = (
            _read_window(tables, name, date_column, window, source)
            if window
            else tables.read(name)
        )
        decryption = Decryption(df, self)
        layout = Layout(
            ("src",) if "src" in df.columns else (), date_column, whole_rows=True
        )
        table = StoredTable(
            self.spark, f"{self.folder}/{target}", layout, decryption.check
        )
        if window is None:
            rows_written = table.overwrite(decryption.rows)
        else:
            rows_written = table.replace(
                decryption.rows, {"src": source} if source else {}, window, date_column
            )
        report = PublishReport(
            target,
            window,
            rows_written,
            decryption.unreadable,
            time.monotonic() - start_time,
        )
        log.info(
            "%s: published %d rows (%s) in %.1f s",
            target,
            rows_written,
            window or "all dates",
            report.seconds,
        )
        if decryption.unreadable:
            log.warning(
                "%s: %d values couldn't be decrypted and were published as null",
                target,
                decryption.unreadable,
            )
        return report

    def publish_snapshot(
        self,
        tables: TableReader,
        name: str,
        date_column: str,
        window: DateWindow,
        source: str | None = None,
    ) -> PublishReport:
        """Publish a daily snapshot table for the last day of the window only."""
        return self.publish(
            tables,
            name,
            start=window.end,
            end=window.end,
            date_column=date_column,
            source=source,
        )
