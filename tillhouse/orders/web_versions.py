"""Maintain the current state of each web order from versions that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.mart import Mart
from tillhouse.operators.picks import first_per_key
from tillhouse.storage.changes import ChangeLog
from tillhouse.storage.table import StreamProgress

ORDER_KEY = ("code", "src")
COLUMNS = ("src", "code", "pk", "modified_ts", "status", "total_price", "ticket_number")


def newest_first() -> list[Column]:
    return [F.desc("modified_ts"), F.desc("pk")]


def newest_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ORDER_KEY, newest_first())


def upsert_versions(
    orders: ChangeLog, versions: DataFrame, progress: StreamProgress | None = None
) -> None:
    """Upsert a batch, keeping the latest version per order. Batches are idempotent and may arrive out of order."""
    updates = versions.select(*COLUMNS).withColumn(
        "total_price", F.col("total_price").cast(MONEY_TYPE)
    )
    orders.add(newest_versions(updates), progress)


def web_order_upsert(
    spark: SparkSession, raw_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Incrementally update the current web orders table, with one batch per load year, oldest first.

    The table checkpoints each year's version count and `loaded_at` high watermark. A run applies only the versions
    loaded at or after the watermark, unless the counts reveal late-arriving data, in which case it reapplies the year.
    """
    mart = Mart(spark, raw_dir, mart_dir)
    table = mart.table("current_web_orders")
    versions = mart.raw.read("web_orders")
    orders = ChangeLog(table, newest_versions)

    def loaded_between(start: int, end: int) -> DataFrame:
        return versions.filter(
            F.col("loaded_at").between(
                *(F.timestamp_micros(F.lit(ts)) for ts in (start, end))
            )
        )

    yearly_stats = versions.groupBy(F.year(utc_date("loaded_at"))).agg(
        F.count("*"),
        F.unix_micros(F.min("loaded_at")),
        F.unix_micros(F.max("loaded_at")),
    )
    for year, count, min_ts, max_ts in sorted(yearly_stats.collect()):
        progress_keys = [
            f"{metric} of {year}"
            for metric in ("arrivals", "last arrival", "arrivals before the last")
        ]
        applied_count, watermark, count_before = map(table.position, progress_keys)
        if applied_count != count:
            can_resume = (
                applied_count is not None
                and loaded_between(min_ts, watermark - 1).count() == count_before
            )
            progress = dict(
                zip(
                    progress_keys,
                    (count, max_ts, count - loaded_between(max_ts, max_ts).count()),
                )
            )
            upsert_versions(
                orders,
                loaded_between(watermark if can_resume else min_ts, max_ts),
                progress,
            )
    if not table.exists():
        upsert_versions(orders, versions)
    return orders.read()
