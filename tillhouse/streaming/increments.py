"""Helpers for incrementally merging micro-batches into stored tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import column_as_date
from tillhouse.operators.joins import anti_join
from tillhouse.operators.shapes import union_by_name
from tillhouse.settings import DateWindow
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import StoredTable


def get_date_window(df: DataFrame, column: str, margin_days: int = 0) -> DateWindow:
    """Return the date range of `column`, padded by `margin_days` on each side.

    If there are no non-null dates, both bounds are `date.min`.
    """
    date_col = column_as_date(df, column)
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    if min_date is None:
        return DateWindow(date.min, date.min)
    margin = timedelta(days=margin_days)
    return DateWindow(
        max(min_date, date.min + margin) - margin,
        min(max_date, date.max - margin) + margin,
    )


def filter_new_rows(
    df: DataFrame, table: StoredTable, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not already in `table`.

    A key must always have the same date, because only the date range of `df` is read from the table.
    """
    if not table.has_rows():
        return df
    stored_rows = table.read(
        window=get_date_window(df, table.version().layout.date_column)
    )
    return materialize(anti_join(df, stored_rows, keys))


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, which must be additive."""
    measures = (field for field in df.schema if field.name not in keys)
    return df.groupBy(*keys).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )


def merge_totals(
    totals_table: StoredTable, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the per-key sum of `deltas` and any stored totals."""
    return sum_by_key(
        union_by_name(totals_table.read(), deltas) if totals_table.exists() else deltas,
        keys,
    )
