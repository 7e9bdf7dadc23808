"""Administrative operations on stored tables."""

import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.errors import InvalidBatchError
from tillhouse.storage.layout import PartitionFilter
from tillhouse.storage.table import StoredTable

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class ReloadReport:
    rows_written: int
    refusal: str | None = None


def reload_subset(
    table: StoredTable, batch: DataFrame, partition_filter: PartitionFilter
) -> ReloadReport:
    """Overwrite the matching partitions with `batch`. An invalid batch is reported and leaves the table unchanged."""
    try:
        return ReloadReport(table.replace(batch, partition_filter))
    except InvalidBatchError as exc:
        log.warning(
            "%s: refused the batch for %s: %s", table.path, partition_filter, exc
        )
        return ReloadReport(0, str(exc))


def recluster(table: StoredTable, columns: Sequence[str]) -> int:
    """Compact a table into files clustered by `columns` and return its row count.

    Partitioning is unchanged, and later writes preserve the clustering.
    """
    layout = dataclasses.replace(table.version().layout, cluster_by=tuple(columns))
    return StoredTable(table.spark, table.path, layout).overwrite(table.read())
