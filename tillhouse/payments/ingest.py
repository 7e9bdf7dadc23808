"""Ingest gateway reports from delimited files, loading each file exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, parse_amount
from tillhouse.functions.text import null_if_blank
from tillhouse.mart import LAYOUTS
from tillhouse.sources.delimited import MALFORMED, stream_delimited
from tillhouse.storage.area import TableArea
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import StreamProgress
from tillhouse.streaming.runner import BATCH_BYTES, process_available_batches

# The fields of a gateway file, in order.
FILE_COLUMNS = (
    "transaction_id ticket_number created transaction_type transaction_status response_text payment_brand "
    "masked_credit_card currency_code subtotal_iva iva_value ice_value ip metadata loaded_at"
).split()


def rejection_reason() -> Column:
    """Return the first validation failure for a record of raw strings, or null if it is valid."""
    return (
        F.when(
            F.isnotnull(MALFORMED) | F.col("transaction_id").try_cast("long").isNull(),
            "MALFORMED",
        )
        .when(F.col("created").try_cast("timestamp").isNull(), "NO_TIME")
        .when(null_if_blank("ticket_number").isNull(), "NO_TICKET")
        .when(
            parse_amount("subtotal_iva").isNull() | parse_amount("iva_value").isNull(),
            "BAD_AMOUNT",
        )
        .when(
            F.isnull("currency_code") | ~F.col("currency_code").rlike(r"^[A-Z]{3}\z"),
            "BAD_CURRENCY",
        )
    )


def cast_report_fields(records: DataFrame) -> DataFrame:
    """Cast string fields to their target types and add the total charged. Unparseable values become null."""
    typed = records.withColumns(
        {
            "transaction_id": F.col("transaction_id").try_cast("long"),
            **{
                name: F.col(name).try_cast("timestamp")
                for name in ("created", "loaded_at")
            },
            **{
                name: parse_amount(name)
                for name in ("subtotal_iva", "iva_value", "ice_value")
            },
        }
    )
    return typed.withColumn(
        "total", (F.col("subtotal_iva") + F.col("iva_value")).cast(MONEY_TYPE)
    )


def ingest_payment_files(
    spark: SparkSession, files_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Ingest new files from a directory and return the outcome of every record ingested so far.

    Valid records are cast and appended to gateway_reports. Invalid records are quarantined unchanged in
    rejected_reports, with the rejection reason and source file, so they can be corrected and resubmitted.
    """
    mart = TableArea(spark, mart_dir, LAYOUTS)
    accepted = mart.table("gateway_reports")
    rejected = mart.table("rejected_reports")

    def write_batch(records: DataFrame, progress: StreamProgress) -> None:
        validated = materialize(records.withColumn("reason", rejection_reason()), spark)
        if not accepted.has_applied(progress):
            accepted.append(
                cast_report_fields(
                    validated.filter(F.isnull("reason")).drop("reason", MALFORMED)
                ),
                progress,
            )
        if not rejected.has_applied(progress):
            rejected.append(validated.filter(F.isnotnull("reason")), progress)

    process_available_batches(
        mart,
        "payment_files",
        stream_delimited(spark, files_dir, FILE_COLUMNS, BATCH_BYTES),
        write_batch,
    )
    outcomes = accepted.read().unionByName(
        cast_report_fields(rejected.read()).drop("total"), allowMissingColumns=True
    )
    metadata_chars = F.coalesce(F.char_length("metadata"), F.lit(0)).cast("long")
    return outcomes.select(
        "transaction_id",
        "created",
        "reason",
        "total",
        metadata_chars.alias("metadata_chars"),
    )
