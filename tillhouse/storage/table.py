"""Partitioned Parquet tables with atomic commits.

Spark overwrites Parquet by deleting and renaming one folder at a time, so an interrupted job leaves a mix of old
and new data. Here each change is written as a new batch of folders under `_data`. A small pointer file,
`_current.json`, is then atomically replaced to list the table's active folders. There is no version history, and
a table supports one writer at a time.

Superseded folders are deleted immediately if this run wrote them. The library never deletes data from other
runs; `superseded` lists those folders for external clean-up.
"""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.errors import InvalidBatchError, ConcurrentWriteError
from tillhouse.functions.columns import ColumnOrName, null_as_false, quoted
from tillhouse.functions.dates import date_column_in_window
from tillhouse.operators.joins import semi_join
from tillhouse.operators.mutations import delete_where
from tillhouse.operators.picks import first_per_key
from tillhouse.operators.shapes import (
    Transform,
    align_to_schema,
    empty_frame,
    union_by_name,
)
from tillhouse.session import tune_shuffle_partitions
from tillhouse.settings import DateWindow
from tillhouse.storage.files import Folder, OwnedFolder
from tillhouse.storage.layout import (
    Layout,
    PartitionFilter,
    parse_partition_month,
    matches_partition_filter,
)

POINTER_FILE = "_current.json"
DATA_FOLDER = "_data"
BATCH_COLUMN = "_batch"
MAX_ROWS_PER_FILE = 5_000_000

# The last applied offset for each feed. It is committed with the data, so a replayed batch can be skipped.
StreamProgress = Mapping[str, int]


# Batches written by this run, keyed by name, each with its folders that are still on disk.
_OWN_BATCHES: dict[str, tuple[OwnedFolder, set[str]]] = {}


def _get_batch_folder(folder: str) -> str:
    return folder.partition("/")[0]


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """Metadata in the pointer file, including the commit count and each batch's original folder and row counts."""

    number: int
    schema: StructType
    layout: Layout
    folders: Sequence[str] = ()
    progress: StreamProgress = dataclasses.field(default_factory=dict)
    batches: Mapping[str, Mapping[str, int]] = dataclasses.field(default_factory=dict)

    def to_json(self) -> dict:
        return vars(self) | {
            "schema": self.schema.jsonValue(),
            "layout": vars(self.layout),
        }

    @classmethod
    def from_json(cls, metadata: dict) -> TableVersion:
        return cls(
            **metadata
            | {
                "schema": StructType.fromJson(metadata["schema"]),
                "layout": Layout(**metadata["layout"]),
            }
        )

    def folders_of(
        self, share: PartitionFilter | None, window: DateWindow | None = None
    ) -> list[str]:
        return self.layout.select_folders(self.folders, share or {}, window)

    def roots_of(self, folders: Sequence[str]) -> list[str]:
        """Shorten the path list by using a batch's root folder when all of its folders are selected."""
        folder_counts = Counter(map(_get_batch_folder, folders))
        complete_batches = {
            batch
            for batch, count in folder_counts.items()
            if count == self.batches[batch]["folders"]
        }
        return sorted(
            complete_batches.union(
                folder
                for folder in folders
                if _get_batch_folder(folder) not in complete_batches
            )
        )


class StoredTable:
    """A table at a path, created on first write. `layout` applies on creation and on overwrite.

    `overwrite`, `append` and `replace` return the number of incoming rows written. `before_commit` is called
    with that count before each commit and can abort it by raising an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        before_commit: Callable[[int], None] = lambda row_count: None,
    ):
        self.spark = spark
        self.path = path
        self._layout = layout
        self._before_commit = before_commit
        self._root = Folder(spark, path)
        self._data = Folder(spark, f"{path}/{DATA_FOLDER}")

    def exists(self) -> bool:
        return self._root.has(POINTER_FILE)

    def version(self) -> TableVersion:
        """Return the table's current version."""
        if latest := self._latest():
            return latest
        raise FileNotFoundError(f"there is no table at {self.path}")

    def has_rows(self, share: PartitionFilter | None = None) -> bool:
        latest = self._latest()
        return bool(latest and latest.folders_of(share))

    def position(self, feed: str) -> int | None:
        """Return the feed's last applied offset, or None if it has never been applied."""
        latest = self._latest()
        return latest.progress.get(feed) if latest else None

    def has_applied(self, progress: StreamProgress) -> bool:
        """Return whether every feed in `progress` has been applied up to its given offset."""
        latest = self._latest()
        return bool(latest) and all(
            latest.progress.get(feed, -1) >= offset for feed, offset in progress.items()
        )

    def read(
        self, share: PartitionFilter | None = None, window: DateWindow | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by partition and by a window on the layout's date column."""
        version = self.version()
        df = self._read(version, version.folders_of(share, window))
        return (
            df.filter(date_column_in_window(df, version.layout.date_column, window))
            if window
            else df
        )

    def superseded(self) -> list[str]:
        """List unreferenced folders on disk, left by replaced or purged data and incomplete writes."""
        version = self.version()
        referenced = {*version.batches, *version.folders}
        partitions = (
            folder
            for batch in version.batches
            for folder in self._folders_in(batch, version.layout)
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in sorted(
                {*self._data.find(f"{BATCH_COLUMN}=*"), *partitions} - referenced
            )
        ]

    def overwrite(self, df: DataFrame, progress: StreamProgress | None = None) -> int:
        """Overwrite the table's data and schema."""
        base_version = self._version_for(df)
        version = dataclasses.replace(
            base_version,
            schema=df.schema.toNullable(),
            layout=self._layout or base_version.layout,
        )
        return self._swap(version, version.folders, df, progress=progress)

    def append(self, df: DataFrame, progress: StreamProgress | None = None) -> int:
        return self._swap(self._version_for(df), [], df, progress=progress)

    def replace(
        self,
        df: DataFrame,
        share: PartitionFilter,
        window: DateWindow | None = None,
        date_column: str | None = None,
        progress: StreamProgress | None = None,
    ) -> int:
        """Overwrite the partitions matching `share`, or only their rows dated within `window` if given.

        Columns are matched by name, and missing ones become null. The entire batch is rejected if it has an
        unknown column or a row outside the overwrite scope. `date_column` defaults to the layout's.
        """
        version = self._version_for(df)
        df = align_to_schema(df, version.schema)
        if window is None:
            return self._swap(
                version,
                version.folders_of(share),
                df,
                allowed=matches_partition_filter(share),
                progress=progress,
            )

        date_column = date_column or version.layout.date_column
        in_window = date_column_in_window(df, date_column, window)
        if date_column == version.layout.date_column:
            stale_folders = version.folders_of(share, window)
            partial_folders = [
                folder
                for folder in stale_folders
                if not window.covers(parse_partition_month(folder))
            ]
        else:
            stale_folders = partial_folders = version.folders_of(share)
        kept = (
            delete_where(self._read(version, partial_folders), in_window)
            if partial_folders
            else None
        )
        return self._swap(
            version,
            stale_folders,
            df,
            kept=kept,
            allowed=matches_partition_filter(share) & in_window,
            progress=progress,
        )

    def delete_window(self, window: DateWindow, date_column: str | None = None) -> None:
        """Delete the rows within a date window. Rows with a null date are retained."""
        self.replace(
            empty_frame(self.spark, self.version().schema), {}, window, date_column
        )

    def rewrite(
        self,
        affected: Transform,
        change: Transform,
        *,
        share: PartitionFilter | None = None,
        window: DateWindow | None = None,
        progress: StreamProgress | None = None,
    ) -> None:
        """Apply a copy-on-write update, rewriting only the folders that contain affected rows.

        `affected` filters the table to the rows that may change. `change` receives all rows in their
        folders and returns the replacement rows, which may include new ones. Pass `share` or `window`
        to prune the scan when the affected partitions or dates are known.
        """
        version = self.version()
        stale_folders = self._folders_holding(
            version, version.folders_of(share, window), affected
        )
        updated_df = change(self._read(version, stale_folders))
        self._swap(
            version,
            stale_folders,
            updated_df,
            allowed=matches_partition_filter(share or {}),
            progress=progress,
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName] = (),
        progress: StreamProgress | None = None,
        window: DateWindow | None = None,
    ) -> None:
        """Upsert rows, keeping the first per key by `order_by`. Incoming rows win ties, and key matching is null-safe.

        Without `order_by`, the incoming rows must have unique keys.
        """

        def merge_incoming(existing_df: DataFrame) -> DataFrame:
            combined_df = union_by_name(
                existing_df, df.withColumn("_offered", F.lit(True))
            )
            return first_per_key(
                combined_df, keys, [*order_by, F.desc("_offered")]
            ).drop("_offered")

        if self.has_rows():
            self.rewrite(
                lambda existing_df: semi_join(existing_df, df, keys),
                merge_incoming,
                window=window,
                progress=progress,
            )
        else:
            self.append(first_per_key(df, keys, order_by) if order_by else df, progress)

    def _latest(self) -> TableVersion | None:
        return (
            TableVersion.from_json(self._root.read_json(POINTER_FILE))
            if self.exists()
            else None
        )

    def _version_for(self, df: DataFrame) -> TableVersion:
        return self._latest() or TableVersion(
            0, df.schema.toNullable(), self._layout or Layout()
        )

    def _read(
        self, version: TableVersion, folders: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, version.schema)
        helper_columns = [
            name
            for name in (BATCH_COLUMN, *version.layout.folder_columns)
            if name not in version.schema.names
        ]
        schema = StructType(
            [
                *version.schema,
                *(StructField(name, StringType()) for name in helper_columns),
            ]
        )
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = tune_shuffle_partitions(
            reader.parquet(
                *(f"{self._data.path}/{root}" for root in version.roots_of(folders))
            )
        )
        return df.selectExpr(*map(quoted, version.schema.names), *extra_exprs)

    def _folders_in(self, batch: str, layout: Layout) -> list[str]:
        return self._data.find("/".join([batch, *["*=*"] * len(layout.folder_columns)]))

    def _folders_holding(
        self,
        version: TableVersion,
        candidate_folders: Sequence[str],
        affected: Transform,
    ) -> list[str]:
        if not candidate_folders:
            return []
        with_path_df = self._read(
            version, candidate_folders, "_metadata.file_path AS _file"
        )
        depth = len(version.layout.folder_columns) + 1
        folder = F.substring_index(
            F.substring_index("_file", "/", -depth - 1), "/", depth
        )
        return [
            unquote(row[0])
            for row in affected(with_path_df).select(folder).distinct().collect()
        ]

    def _swap(
        self,
        version: TableVersion,
        stale_folders: Sequence[str],
        df: DataFrame,
        *,
        kept: DataFrame | None = None,
        allowed: Column | None = None,
        progress: StreamProgress | None = None,
    ) -> int:
        """Write `df` and the retained rows in `kept` as a new batch, and commit it in place of the stale folders."""
        batch = OwnedFolder(self.spark, self._data.path, f"{BATCH_COLUMN}=")
        try:
            incoming_count, total_count = self._write(version, batch, df, kept, allowed)
            self._before_commit(incoming_count)
            if self._version_for(df).number != version.number:
                raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        except Exception:
            batch.remove()
            raise
        new_folders = (
            self._folders_in(batch.name, version.layout) if total_count else []
        )
        _OWN_BATCHES[batch.name] = batch, set(new_folders)
        active_folders = sorted(
            set(version.folders).difference(stale_folders).union(new_folders)
        )
        batch_stats = {
            **version.batches,
            batch.name: {"folders": len(new_folders), "rows": total_count},
        }
        active_batches = {
            name: batch_stats[name] for name in map(_get_batch_folder, active_folders)
        }
        merged_progress = {**version.progress, **(progress or {})}
        self._commit(
            TableVersion(
                version.number + 1,
                version.schema,
                version.layout,
                active_folders,
                merged_progress,
                active_batches,
            )
        )
        for name in batch_stats.keys() & _OWN_BATCHES.keys():
            _remove_unused_folders(name, active_folders)
        return incoming_count

    def _write(
        self,
        version: TableVersion,
        batch: OwnedFolder,
        df: DataFrame,
        kept: DataFrame | None,
        allowed: Column | None,
    ) -> tuple[int, int]:
        """Write a batch, validating incoming rows in the same pass, and return the incoming and total row counts."""
        df = align_to_schema(df, version.schema).withColumn(
            "_fits", F.lit(True) if allowed is None else null_as_false(allowed)
        )
        observation = Observation()
        output_df = version.layout.arrange(
            df if kept is None else union_by_name(df, kept)
        ).observe(
            observation,
            F.count("*").alias("stored"),
            F.count("_fits").alias("offered"),
            F.count_if(~F.col("_fits")).alias("foreign"),
        )
        partition_columns = version.layout.folder_columns
        writer = output_df.drop("_fits").write.option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.partitionBy(*partition_columns).parquet(batch.path)
        counts = observation.get
        if counts["foreign"]:
            raise InvalidBatchError(
                f"{counts['foreign']} rows lie outside the part of the table to be replaced"
            )
        return counts["offered"], counts["stored"]

    def _commit(self, version: TableVersion) -> None:
        self._root.write_json(POINTER_FILE, version.to_json())


def _remove_unused_folders(batch_name: str, active_folders: Sequence[str]) -> None:
    batch, folders_on_disk = _OWN_BATCHES[batch_name]
    if folders_on_disk.isdisjoint(active_folders):
        batch.remove()
        del _OWN_BATCHES[batch_name]
        return
    for folder in folders_on_disk.difference(active_folders):
        batch.remove(folder.partition("/")[2])
        folders_on_disk.remove(folder)
