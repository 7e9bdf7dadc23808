"""Signed EC sales per centre and day, updated incrementally from billing lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import QUANTITY_TYPE, total
from tillhouse.mart import Mart
from tillhouse.operators.joins import lookup
from tillhouse.operators.narrowing import prefilter_by_keys
from tillhouse.operators.picks import deduplicate_by_key
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.measures import with_signed_measures
from tillhouse.settings import EC, RunSettings
from tillhouse.sources.documents import DOCUMENT_KEY, LINE_KEY, with_condition_totals
from tillhouse.storage.changes import ChangeLog
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import StreamProgress
from tillhouse.streaming.increments import sum_by_key, filter_new_rows
from tillhouse.streaming.runner import BATCH_BYTES, process_available_batches

DAY_KEY = ("sale_date", "werks")


def _build_signed_lines(billing_lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Deduplicate a batch's lines, then add signed measures and a rejection reason for invalid lines."""
    lines = materialize(
        deduplicate_by_key(with_condition_totals(billing_lines), LINE_KEY),
        inputs.raw.spark,
    )
    lines = lookup(
        lines, prefilter_by_keys(inputs.headers, lines, "vbeln"), DOCUMENT_KEY
    )
    reason = F.when(F.isnull("header_loaded_at"), "NO_HEADER").when(
        F.isnull("sale_date"), "BAD_DATE"
    )
    return with_signed_measures(lines, inputs).select(
        *LINE_KEY, *DAY_KEY, "qty", "net", "tax", reason.alias("reason")
    )


def stream_daily_sales(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate new billing lines into daily sales, deduplicating redelivered lines.

    Each batch appends its deltas to daily_sales, so a day's totals are the sum of its rows. Lines without a
    header or a valid date are quarantined in uncounted_lines.
    """
    mart = Mart(spark, raw_dir, mart_dir, settings)
    inputs = SalesInputs(mart.raw, (EC,))
    counted_lines_table = mart.table("counted_lines")
    quarantine_table = mart.table("uncounted_lines")
    daily_sales = ChangeLog(
        mart.table("daily_sales"), lambda deltas: sum_by_key(deltas, DAY_KEY)
    )

    def process_batch(billing_lines: DataFrame, progress: StreamProgress) -> None:
        # Lines are deduplicated against `counted_lines_table`, so it must be written last.
        if counted_lines_table.has_applied(progress):
            return
        lines = materialize(_build_signed_lines(billing_lines, inputs))
        quarantine_table.upsert(
            lines.filter(F.isnotnull("reason")).select(*LINE_KEY, "reason"), LINE_KEY
        )
        new_lines = filter_new_rows(
            lines.filter(F.isnull("reason")), counted_lines_table, LINE_KEY
        )
        if not daily_sales.table.has_applied(progress):
            deltas = new_lines.groupBy(*DAY_KEY).agg(
                F.count("*").alias("line_count"),
                total("qty", QUANTITY_TYPE).alias("qty"),
                total("net").alias("net"),
                total("tax").alias("tax"),
            )
            daily_sales.add(deltas, progress)
        counted_lines_table.append(new_lines.select(*LINE_KEY, "sale_date"), progress)

    source_stream = mart.raw.stream("billing_lines", batch_bytes).filter(
        mart.raw.is_live(EC)
    )
    process_available_batches(
        mart,
        "daily_sales",
        source_stream.select(
            *LINE_KEY, "werks", "fkimg", "netwr", "mwsbp", "conditions"
        ),
        process_batch,
    )
    return daily_sales.read()
