"""Merge-on-read upserts: changed rows are appended and resolved at read time, so write cost scales with batch size."""

from pyspark.sql import DataFrame

from tillhouse.operators.shapes import Transform, union_by_name
from tillhouse.settings import DateWindow
from tillhouse.storage.layout import PartitionFilter
from tillhouse.storage.table import StreamProgress, StoredTable

MAX_BATCHES = 200


class ChangeLog:
    """A stored table that may contain outdated rows, plus a transform that reduces any subset to its current rows.

    The table is compacted whenever it doubles in size, at an amortized cost of about two extra writes per
    appended row. It is also compacted at `MAX_BATCHES` batches to keep file listing fast.
    """

    def __init__(self, table: StoredTable, resolve_current: Transform):
        self.table = table
        self._current = resolve_current

    def read(
        self,
        partition_filter: PartitionFilter | None = None,
        window: DateWindow | None = None,
    ) -> DataFrame:
        return self._current(self.table.read(partition_filter, window))

    def add(self, changes_df: DataFrame, progress: StreamProgress | None = None) -> int:
        """Append changed rows, compacting the table if needed, and return the number of rows written."""
        batch_sizes = (
            [batch["rows"] for batch in self.table.version().batches.values()]
            if self.table.exists()
            else []
        )
        if len(batch_sizes) >= MAX_BATCHES or sum(batch_sizes) > 2 * max(
            batch_sizes, default=0
        ):
            return self.table.overwrite(
                self._current(union_by_name(self.table.read(), changes_df)), progress
            )
        return self.table.append(changes_df, progress)
