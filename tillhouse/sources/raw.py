"""Read raw tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.columns import any_of
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.picks import first_per_key
from tillhouse.session import tune_shuffle_partitions
from tillhouse.settings import LIVE_LANGUAGE, LIVE_TENANTS, SOURCES
from tillhouse.sources.schemas import LOOKUP_KEYS, SCHEMAS, check_schema


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, batch_bytes: int
) -> DataStreamReader:
    """Create a reader that processes each file once, in micro-batches of about `batch_bytes` (at least one file)."""
    # By default the file source skips files that are a week older than the newest one it has seen.
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


class RawTables:
    """Reads raw tables with their declared schemas. Methods that take `sources` default to both sources.

    `row_filters` maps table names to predicates that restrict which rows are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tenants: Mapping[str, str] | None = None,
        row_filters: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.tenants = LIVE_TENANTS | dict(tenants or {})
        self._visible = row_filters or {}
        # List files once per reader so that all steps of a job see the same snapshot of a table.
        self.read = cache(self.read)
        self.live = cache(self.live)
        self.lookup_rows = cache(self.lookup_rows)
        self._live_lookups = cache(self._live_lookups)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def check(self, *tables: str) -> None:
        """Validate stored schemas against the declared ones; a dropped column would otherwise read as all null."""

        def validate_table(table: str) -> None:
            check_schema(table, self.spark.read.parquet(self.path(table)).schema)

        run_concurrently(
            self.spark, {table: partial(validate_table, table) for table in tables}
        )

    def read(self, table: str) -> DataFrame:
        """Read a table across all tenants, applying its row filter if it has one."""
        df = tune_shuffle_partitions(
            self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        )
        return df.filter(self._visible[table]) if table in self._visible else df

    def stream(self, table: str, batch_bytes: int) -> DataFrame:
        """Read a table as a file stream."""
        # A glob pattern allows the path to be either a single file or a directory.
        return create_file_stream_reader(
            self.spark, SCHEMAS[table], batch_bytes
        ).parquet(self.path("{" + table + "}"))

    def is_live(self, *sources: str) -> Column:
        """Return a predicate matching rows from each source's live tenant; other tenants are test copies."""
        src, tenant = F.col("src"), F.col("mandt")
        return any_of(
            (src == source) & (tenant == self.tenants[source])
            for source in sources or SOURCES
        )

    def live(self, table: str, *sources: str) -> DataFrame:
        """Read a table's live rows for the given sources."""
        if "mandt" in SCHEMAS[table].names:
            return self.read(table).filter(self.is_live(*sources)).drop("mandt")
        return self.read(table).filter(F.col("src").isin(*(sources or SOURCES)))

    def partners(self, kind: str, *sources: str) -> DataFrame:
        """Read live partners of the given kind: CUSTOMER, STAFF or CARRIER."""
        return self.live("partners", *sources).filter(F.col("kind") == kind)

    def cost_feed(self, feeds: list[str], *sources: str) -> DataFrame:
        """Read the given stock and cost extracts."""
        return self.live("cost_feeds", *sources).filter(F.col("feed").isin(feeds))

    def lookup_rows(self, kind: str, *sources: str) -> DataFrame:
        """Return src, row_id and the lookup fields for all live rows of one kind, including duplicates."""
        return (
            self._live_lookups(*sources)
            .filter(F.col("kind") == kind)
            .select("src", "row_id", f"{kind}.*")
        )

    def lookup(self, kind: str, *sources: str) -> DataFrame:
        """Return the most recently loaded row per source and key for one kind of lookup."""
        df = self.lookup_rows(kind, *sources)
        return first_per_key(df, [*LOOKUP_KEYS[kind], "src"], [F.desc("row_id")]).drop(
            "row_id"
        )

    def _live_lookups(self, *sources: str) -> DataFrame:
        """Read live lookups, coalescing broadcast-sized data to one partition so that grouping needs no shuffle."""
        df = self.live("lookups", *sources).filter(F.col("spras") == LIVE_LANGUAGE)
        return df.coalesce(1) if fits_broadcast(df) else df
