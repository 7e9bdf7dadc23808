"""A folder of stored tables, accessed by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import Folder
from tillhouse.storage.layout import Layout
from tillhouse.storage.scratch import create_scratch_path
from tillhouse.storage.table import POINTER_FILE, StoredTable


class TableArea:
    """The tables in a folder. Without a folder, it runs in trial mode and its tables are deleted on application exit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        layouts: Mapping[str, Layout] | None = None,
    ):
        self.spark = spark
        self.is_trial = not folder
        self.folder = folder or create_scratch_path(spark, "trial")
        self._layouts = layouts or {}

    def table(self, name: str, layout: Layout | None = None) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", layout or self._layouts.get(name)
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def names(self) -> list[str]:
        """List the names of the tables that have been written."""
        return [
            path.split("/")[0]
            for path in Folder(self.spark, self.folder).find(f"*/{POINTER_FILE}")
        ]

    def register_views(self) -> None:
        """Register each table's current version as a temporary view of the same name for `spark.sql`."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)
