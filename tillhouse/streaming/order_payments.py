"""Match EC web orders to card payments made within an hour. Either side may arrive first or months late."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import has_values
from tillhouse.functions.dates import time_bucket
from tillhouse.functions.money import null_as_zero
from tillhouse.mart import Mart
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.operators.shapes import union_by_name
from tillhouse.operators.skew import hot_keys
from tillhouse.payments.reports import APPROVED, SALE, is_ticket
from tillhouse.settings import EC
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import StreamProgress
from tillhouse.streaming.increments import get_date_window
from tillhouse.streaming.runner import BATCH_BYTES, process_available_batches

PAYMENT_WINDOW_SECONDS = 3600

ORDER_COLUMNS = ("code", "ticket_number", "created_ts")
PAYMENT_COLUMNS = ("transaction_id", "ticket_number", "created")
EVENT_TIME_KEY = ("ticket_number", "hour", "at")


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count distinct transactions on each order's ticket in the following hour and find the first payment time.

    Joining orders directly to payments would be quadratic for a hot ticket number. Instead, both are unioned
    into one timeline per ticket and hour bucket and scanned in reverse time order. A payment increments a
    running count at its timestamp and decrements it just over an hour earlier, or at the same transaction's
    previous report if that is later, so that each transaction is counted once.
    """
    hour_bucket = time_bucket("created", PAYMENT_WINDOW_SECONDS)
    previous_report_at = F.lag("at").over(
        Window.partitionBy("transaction_id", "ticket_number", "hour").orderBy("at")
    )
    decrement_at = F.greatest(
        F.col("at") - PAYMENT_WINDOW_SECONDS * 1_000_000 - 1, "previous"
    )
    increment_event = F.struct("at", F.lit(1).alias("change"))
    decrement_event = F.struct(decrement_at.alias("at"), F.lit(-1).alias("change"))
    events = (
        payments.withColumn("at", F.unix_micros("created"))
        .withColumn("hour", F.explode(F.array(hour_bucket, hour_bucket - 1)))
        .withColumn("previous", previous_report_at)
        .select(
            "ticket_number", "hour", F.inline(F.array(increment_event, decrement_event))
        )
    )

    keyed_orders = orders.withColumns(
        {
            "hour": time_bucket("created_ts", PAYMENT_WINDOW_SECONDS),
            "at": F.unix_micros("created_ts"),
        }
    )
    running_totals = _compute_reverse_running_totals(
        union_by_name(keyed_orders.select(*EVENT_TIME_KEY), events)
    )
    hot_tickets = hot_keys(orders.select("ticket_number"))
    payment_count = null_as_zero("payments")
    match_columns = {
        "payments": payment_count,
        "paid_at": F.when(payment_count > 0, F.timestamp_micros("next_payment")),
    }
    return (
        lookup(
            keyed_orders,
            running_totals,
            EVENT_TIME_KEY,
            spread=["code"],
            hot=hot_tickets,
        )
        .withColumns(match_columns)
        .select(*ORDER_COLUMNS, *match_columns)
    )


def _compute_reverse_running_totals(events: DataFrame) -> DataFrame:
    """For each distinct timestamp, sum the deltas at or after it and find the next payment time.

    Totals are computed in two levels, within each second and then across seconds, to mitigate skew:
    no single task has to process all events for a hot ticket number.
    """
    paid_at = F.when(F.col("change") == 1, F.col("at"))
    timestamp_totals = events.groupBy(*EVENT_TIME_KEY).agg(
        F.sum("change").alias("change"), F.min(paid_at).alias("paid")
    )
    timestamp_totals = timestamp_totals.withColumn("second", F.expr("at div 1000000"))
    per_second_key = ["ticket_number", "hour", "second"]
    hour_window = Window.partitionBy("ticket_number", "hour").orderBy(F.desc("second"))
    later_seconds_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    later_seconds_totals = (
        timestamp_totals.groupBy(*per_second_key)
        .agg(F.sum("change").alias("change"), F.min("paid").alias("paid"))
        .select(
            *per_second_key,
            F.sum("change").over(later_seconds_window).alias("later_change"),
            F.min("paid").over(later_seconds_window).alias("later_paid"),
        )
    )
    within_second_window = Window.partitionBy(*per_second_key).orderBy(F.desc("at"))
    return lookup(timestamp_totals, later_seconds_totals, per_second_key).select(
        *EVENT_TIME_KEY,
        (
            null_as_zero(F.sum("change").over(within_second_window))
            + null_as_zero("later_change")
        ).alias("payments"),
        F.least(F.min("paid").over(within_second_window), "later_paid").alias(
            "next_payment"
        ),
    )


def stream_payment_order_match(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally match orders to approved payments, updating stored matches for late-arriving payments."""
    mart = Mart(spark, raw_dir, mart_dir)
    matches_table = mart.table("order_payments")
    payments_table = mart.table("approved_payments")

    def process_batch(batch_df: DataFrame, progress: StreamProgress) -> None:
        if matches_table.has_applied(progress):
            return
        batch_df = materialize(batch_df.distinct(), spark)
        orders = batch_df.filter(F.isnotnull("code")).select(*ORDER_COLUMNS)
        payments = batch_df.filter(F.isnull("code")).select(*PAYMENT_COLUMNS)
        if not payments_table.has_applied(progress):
            payments_table.append(payments, progress)
        date_window = get_date_window(
            batch_df.select(F.coalesce("created_ts", "created").alias("at")),
            "at",
            margin_days=1,
        )
        if matches_table.has_rows():
            affected_orders = semi_join(
                matches_table.read(window=date_window), payments, ["ticket_number"]
            )
            orders = union_by_name(
                orders, affected_orders.select(*ORDER_COLUMNS)
            ).distinct()
        matches = materialize(
            match_payments(orders, payments_table.read(window=date_window))
        )
        matches_table.upsert(
            matches, ORDER_COLUMNS, progress=progress, window=date_window
        )

    web_orders = mart.raw.stream("web_orders", batch_bytes).filter(F.col("src") == EC)
    card_payments = mart.raw.stream("card_payments", batch_bytes).filter(
        has_values({"transaction_type": [SALE], "transaction_status": [APPROVED]})
        & is_ticket("ticket_number")
        & F.isnotnull("created")
    )
    process_available_batches(
        mart,
        "order_payments",
        union_by_name(
            web_orders.select(*ORDER_COLUMNS), card_payments.select(*PAYMENT_COLUMNS)
        ),
        process_batch,
    )
    return matches_table.read()
