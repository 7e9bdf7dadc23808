"""Daily card payment totals by status, counting each transaction once using its highest-priority report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import null_as_false
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.mart import Mart
from tillhouse.operators.joins import semi_join
from tillhouse.operators.narrowing import prefilter_by_keys
from tillhouse.operators.picks import first_per_key
from tillhouse.operators.shapes import union_by_name
from tillhouse.payments.reports import INITIALIZED, charged_amount
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import StreamProgress, StoredTable
from tillhouse.streaming.increments import merge_totals, get_date_window
from tillhouse.streaming.runner import BATCH_BYTES, process_available_batches

TRANSACTION_KEY = ("transaction_id",)
TOTAL_KEY = ("pay_date", "transaction_status")


def _report_priority_order() -> list[Column]:
    """Rank final reports above provisional ones regardless of arrival order. Other columns are tie-breakers."""
    is_final = null_as_false(F.col("transaction_status") != INITIALIZED)
    return [
        is_final.desc(),
        *(
            F.desc(name)
            for name in ("loaded_at", "transaction_status", "created", "amount")
        ),
    ]


def _build_signed_entries(reports: DataFrame, sign: int) -> DataFrame:
    return reports.select(
        utc_date("created").alias("pay_date"),
        "transaction_status",
        F.lit(sign).cast("long").alias("transactions"),
        (F.col("amount") * sign).cast(MONEY_TYPE).alias("amount"),
    )


def _get_stored_reports(
    best_reports_table: StoredTable, incoming_reports: DataFrame
) -> DataFrame:
    """Return the stored reports for the transactions in the incoming batch."""
    return materialize(
        semi_join(
            prefilter_by_keys(
                best_reports_table.read(), incoming_reports, *TRANSACTION_KEY
            ),
            incoming_reports,
            TRANSACTION_KEY,
        )
    )


def _compute_deltas(
    incoming_reports: DataFrame, stored_reports: DataFrame
) -> DataFrame:
    """Return deltas that retract each transaction's stored report and add its highest-priority report."""
    best_reports = first_per_key(
        union_by_name(stored_reports, incoming_reports),
        TRANSACTION_KEY,
        _report_priority_order(),
    )
    return union_by_name(
        _build_signed_entries(best_reports, 1),
        _build_signed_entries(stored_reports, -1),
    )


def stream_payment_totals(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update daily totals from new gateway reports and upsert each transaction's highest-priority report."""
    mart = Mart(spark, raw_dir, mart_dir)
    totals_table = mart.table("payment_totals")
    best_reports_table = mart.table("best_payment_reports")

    def process_batch(reports: DataFrame, progress: StreamProgress) -> None:
        # Deltas are computed against `best_reports_table`, so it must be written last.
        if best_reports_table.has_applied(progress):
            return
        incoming_reports = materialize(
            first_per_key(reports, TRANSACTION_KEY, _report_priority_order()), spark
        )
        deltas = _build_signed_entries(incoming_reports, 1)
        stored_date_window = None
        if best_reports_table.has_rows():
            stored_reports = _get_stored_reports(best_reports_table, incoming_reports)
            deltas = _compute_deltas(incoming_reports, stored_reports)
            stored_date_window = get_date_window(stored_reports, "created")
        if not totals_table.has_applied(progress):
            totals_table.overwrite(
                merge_totals(totals_table, deltas, TOTAL_KEY).filter(
                    "transactions > 0"
                ),
                progress,
            )
        best_reports_table.upsert(
            incoming_reports,
            TRANSACTION_KEY,
            _report_priority_order(),
            progress,
            stored_date_window,
        )

    source_stream = mart.raw.stream("card_payments", batch_bytes).filter(
        F.isnotnull("created")
    )
    columns = (
        *TRANSACTION_KEY,
        "transaction_status",
        "created",
        "loaded_at",
        charged_amount().alias("amount"),
    )
    process_available_batches(
        mart, "payment_totals", source_stream.select(*columns), process_batch
    )
    return totals_table.read()
