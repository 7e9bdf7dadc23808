"""Partitioning and clustering of stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import has_values, named
from tillhouse.functions.dates import column_as_date, month_start
from tillhouse.settings import DateWindow

MONTH_COLUMN = "_month"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Selects partitions by mapping a subset of the partition columns to one or more values each.
PartitionFilter = Mapping[str, object]


@dataclass
class Layout:
    """The physical layout of a table.

    partition_by: partition columns, so that a partition can be overwritten without reading the others.
    date_column: adds monthly partitions, so that replacing a date window rewrites only its two boundary months.
    cluster_by: files cover narrow ranges of these columns, so that filters on them skip most files.
    whole_rows: keep the partition columns in the data files and partition by copies of them. Other tools then
        need no partition discovery, and empty strings, which partition paths can't distinguish from null, are preserved.
    """

    partition_by: Sequence[str] = ()
    date_column: str | None = None
    cluster_by: Sequence[str] = ()
    whole_rows: bool = False

    def __post_init__(self) -> None:
        self.partition_by, self.cluster_by = tuple(self.partition_by), tuple(
            self.cluster_by
        )

    @property
    def folder_columns(self) -> list[str]:
        return [
            *map(self._folder_column, self.partition_by),
            *([MONTH_COLUMN] if self.date_column else []),
        ]

    def _folder_column(self, name: str) -> str:
        return f"_{name}" if self.whole_rows else name

    def select_folders(
        self,
        folders: Sequence[str],
        partition_filter: PartitionFilter,
        window: DateWindow | None,
    ) -> list[str]:
        """Prune folders to those that match the partition filter and whose month overlaps the date window, if given."""
        if unknown_columns := set(partition_filter) - set(self.partition_by):
            raise ValueError(
                f"the table isn't partitioned by {', '.join(sorted(unknown_columns))}"
            )
        for name, values in _normalize_partition_filter(partition_filter).items():
            string_values = set(map(str, values))
            folders = [
                folder
                for folder in folders
                if _parse_partition_values(folder).get(self._folder_column(name))
                in string_values
            ]
        if window and self.date_column:
            return [
                folder
                for folder in folders
                if (month := parse_partition_month(folder)) and window.overlaps(month)
            ]
        return list(folders)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows for writing, splitting skewed partitions or keys across tasks.

        Date partitioning creates many folders, and every task would write a small file to each, so rows are
        rebalanced by partition first. Source and feed partitions are too few to justify that shuffle.
        """
        if self.whole_rows:
            df = df.withColumns(
                {self._folder_column(name): named(name) for name in self.partition_by}
            )
        if self.date_column:
            df = df.withColumn(
                MONTH_COLUMN, month_start(column_as_date(df, self.date_column))
            )
        if not self.cluster_by:
            is_date_partitioned = any(
                dtype == "date"
                for name, dtype in df.dtypes
                if name in self.folder_columns
            )
            return (
                df.hint("rebalance", *self.folder_columns)
                if is_date_partitioned
                else df
            )
        sort_columns = [*self.folder_columns, *self.cluster_by]
        # Salt with a hash of the row and its partition ID so range partitioning can split equal keys and duplicate rows.
        hashable_columns = [
            named(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        salted_df = df.withColumn(
            "_spread", F.xxhash64(*hashable_columns, F.spark_partition_id())
        )
        return (
            salted_df.repartitionByRange(*sort_columns, "_spread")
            .drop("_spread")
            .sortWithinPartitions(*sort_columns)
        )


def _normalize_partition_filter(partition_filter: PartitionFilter) -> dict[str, list]:
    return {
        name: list(value) if isinstance(value, list | tuple) else [value]
        for name, value in partition_filter.items()
    }


def _parse_partition_values(folder: str) -> dict[str, str]:
    """Parse the non-null partition values from a folder path."""
    segments = (segment.split("=", 1) for segment in folder.split("/"))
    return {
        unquote(name): unquote(value)
        for name, value in segments
        if value != NULL_PARTITION
    }


def matches_partition_filter(partition_filter: PartitionFilter) -> Column:
    return has_values(_normalize_partition_filter(partition_filter))


def parse_partition_month(folder: str) -> DateWindow | None:
    """Return the date window covered by a monthly partition, or None for the null-date partition."""
    month_value = _parse_partition_values(folder).get(MONTH_COLUMN)
    if month_value is None:
        return None
    first_day = date.fromisoformat(month_value)
    return DateWindow(first_day, first_day).whole_months()
