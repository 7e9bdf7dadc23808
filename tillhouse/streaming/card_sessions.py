"""Detect bursts of declined attempts on a card, a common sign of card testing fraud."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import null_as_false
from tillhouse.functions.dates import date_literal, time_bucket, utc_date
from tillhouse.mart import Mart
from tillhouse.operators.joins import semi_join
from tillhouse.operators.shapes import union_by_name
from tillhouse.payments.reports import DECLINED, is_decided_sale
from tillhouse.settings import DateWindow
from tillhouse.storage.changes import ChangeLog
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import StreamProgress
from tillhouse.streaming.increments import get_date_window, filter_new_rows
from tillhouse.streaming.runner import BATCH_BYTES, process_available_batches

# Maximum inactivity gap within a session, and minimum declined attempts to flag a session as a burst.
SESSION_GAP_SECONDS = 600
BURST_DECLINES = 3

ATTEMPT_COLUMNS = ("transaction_id", "card_mask", "created", "transaction_status")
COLUMNS = ("card_mask", "started_at", "ended_at", "attempts", "declined")


def aggregate_attempt_spans(attempts: DataFrame) -> DataFrame:
    """Pre-aggregate attempts by card and time bucket.

    Buckets are one session gap wide, so a card's attempts in a bucket always belong to the same session.
    """
    spans = attempts.groupBy(
        "card_mask", time_bucket("created", SESSION_GAP_SECONDS)
    ).agg(
        F.min("created").alias("started_at"),
        F.max("created").alias("ended_at"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("transaction_status") == DECLINED).alias("declined"),
    )
    return spans.select(*COLUMNS)


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each card's spans that overlap or fall within the session gap, and flag bursts.

    The number of spans per card is bounded by elapsed time, which limits the window partition size.
    """
    card_window = Window.partitionBy("card_mask").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("started_at") - F.unix_micros(max_previous_end)
        > SESSION_GAP_SECONDS * 1_000_000
    )
    sessions = (
        spans.withColumn("after_gap", is_new_session)
        .withColumn("session", F.count_if("after_gap").over(card_window))
        .groupBy("card_mask", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("declined").alias("declined"),
        )
    )
    verdict = F.when(F.col("declined") >= BURST_DECLINES, "BURST").otherwise("NORMAL")
    return sessions.select(*COLUMNS, verdict.alias("verdict"))


def current_sessions(sessions: DataFrame) -> DataFrame:
    """Return the latest version of each session.

    Sessions only grow, so an outdated version's time range is contained in that of a later version.
    """
    card_window = Window.partitionBy("card_mask").orderBy(
        "started_at", F.desc("ended_at"), F.desc("attempts")
    )
    max_previous_end = F.max("ended_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_sessions = sessions.withColumn(
        "_outdated", null_as_false(F.col("ended_at") <= max_previous_end)
    )
    return flagged_sessions.filter(~F.col("_outdated")).drop("_outdated")


def _upsert_sessions(
    sessions: ChangeLog, attempts: DataFrame, progress: StreamProgress
) -> None:
    """Write the sessions created, extended or merged by new attempts. Other cards' sessions are unchanged."""
    spans = aggregate_attempt_spans(attempts)
    if sessions.table.has_rows():
        date_window = get_date_window(attempts, "created", margin_days=1)
        stored_sessions = sessions.table.read(
            window=DateWindow(date_window.start, date.max)
        )
        merge_candidates = semi_join(
            stored_sessions.filter(
                utc_date("started_at") <= date_literal(date_window.end)
            ),
            attempts,
            ["card_mask"],
        )
        spans = union_by_name(current_sessions(merge_candidates), spans)
    sessions.add(merge_sessions(spans), progress)


def stream_card_sessions(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally sessionize attempts by card and return the sessions flagged as bursts.

    All sessions are stored, since a late-arriving attempt can turn any of them into a burst. Bursts are
    stored in separate partitions.
    """
    mart = Mart(spark, raw_dir, mart_dir)
    sessions = ChangeLog(mart.table("card_sessions"), current_sessions)
    attempts_table = mart.table("card_attempts")

    def process_batch(reports: DataFrame, progress: StreamProgress) -> None:
        # Attempts are deduplicated against `attempts_table`, so it must be written last.
        if attempts_table.has_applied(progress):
            return
        new_attempts = filter_new_rows(
            materialize(reports.distinct(), spark), attempts_table, ATTEMPT_COLUMNS
        )
        if not sessions.table.has_applied(progress):
            _upsert_sessions(sessions, new_attempts, progress)
        attempts_table.append(new_attempts, progress)

    source_stream = mart.raw.stream("card_payments", batch_bytes).withColumnRenamed(
        "masked_credit_card", "card_mask"
    )
    process_available_batches(
        mart,
        "card_sessions",
        source_stream.filter(is_decided_sale() & F.isnotnull("card_mask")).select(
            *ATTEMPT_COLUMNS
        ),
        process_batch,
    )
    return sessions.read({"verdict": "BURST"}).select(*COLUMNS)
