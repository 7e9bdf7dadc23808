"""Purge expired data or explicit date ranges from published tables. Upstream tables are not modified."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from tillhouse.publishing.warehouse import (
    DayParameter,
    normalize_parameter,
    parse_window,
)
from tillhouse.settings import DateWindow, local_today
from tillhouse.storage.area import TableArea

log = logging.getLogger(__name__)

# Includes the current calendar year.
RETENTION_CALENDAR_YEARS = 3


@dataclass(frozen=True)
class PurgeReport:
    """Result of a purge. Purged rows remain on disk until the superseded folders in `left_on_disk` are deleted."""

    table_name: str
    deleted: DateWindow
    left_on_disk: list[str]


def expired_window(now: datetime) -> DateWindow:
    """Return the window covering all dates before the retention period."""
    retention_start = date(local_today(now).year - RETENTION_CALENDAR_YEARS + 1, 1, 1)
    return DateWindow(date.min, retention_start - timedelta(days=1))


def purge(
    warehouse: TableArea,
    table_name: str,
    date_column: str,
    now: datetime,
    start: DayParameter = None,
    end: DayParameter = None,
) -> PurgeReport:
    """Delete rows in a date range, or expired rows if either bound is missing. Rows without a date are kept.

    Fully covered month partitions are dropped without a scan; only partially covered months are rewritten.
    """
    window = parse_window(start, end) or expired_window(now)
    table = warehouse.table(table_name)
    table.delete_window(window, normalize_parameter(date_column))
    report = PurgeReport(table_name, window, table.superseded())
    log.info("%s: deleted the rows dated %s", table_name, window)
    if report.left_on_disk:
        log.warning(
            "%s: %d unused folders of earlier runs await removal",
            table_name,
            len(report.left_on_disk),
        )
    return report


def purge_expired(
    warehouse: TableArea, date_columns: Mapping[str, str], now: datetime
) -> list[PurgeReport]:
    """Apply the retention policy to each table in `date_columns`, a mapping of table name to date column."""
    return [
        purge(warehouse, table_name, date_column, now)
        for table_name, date_column in date_columns.items()
    ]
