"""Reconcile card payments with orders and detect duplicate charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import has_values
from tillhouse.functions.money import MONEY_TYPE, null_as_zero
from tillhouse.operators.shapes import union_by_name
from tillhouse.payments.reports import (
    APPROVED,
    REFUND,
    SALE,
    VOID,
    charged_amount,
    is_ticket,
)
from tillhouse.settings import EC
from tillhouse.sources.documents import order_lines
from tillhouse.sources.raw import RawTables


def approved_transactions(raw: RawTables) -> DataFrame:
    """Return approved sales, voids and refunds that have a ticket, deduplicated to the maximum reported amount."""
    is_approved = has_values(
        {"transaction_status": [APPROVED], "transaction_type": [SALE, VOID, REFUND]}
    )
    return (
        raw.read("card_payments")
        .filter(is_approved & is_ticket("ticket_number"))
        .groupBy(
            "transaction_id", F.col("ticket_number").alias("ticket"), "transaction_type"
        )
        .agg(F.max(charged_amount()).alias("amount"), F.min("created").alias("created"))
    )


def payment_order_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare the EC order value with the card amount, net of voids and refunds, for each payment ticket.

    A union and a single aggregation replace two separate aggregations and a full outer join.
    """
    raw = RawTables(spark, raw_dir)
    ordered = order_lines(raw, EC, where=is_ticket("zzidpago")).select(
        F.col("zzidpago").alias("ticket"),
        (null_as_zero("netwr") + null_as_zero("mwsbp")).alias("ordered"),
    )
    sign = F.when(F.col("transaction_type") == SALE, 1).otherwise(-1)
    collected = approved_transactions(raw).select(
        "ticket", (F.col("amount") * sign).alias("collected")
    )
    outcome = (
        F.when(F.isnull("collected"), "NO_PAYMENT")
        .when(F.isnull("ordered"), "NO_ORDER")
        .when(F.col("ordered") == F.col("collected"), "MATCHED")
        .otherwise("DIFFERENT")
    )
    totals = (
        F.sum(name).cast(MONEY_TYPE).alias(name) for name in ("ordered", "collected")
    )
    return (
        union_by_name(ordered, collected)
        .groupBy("ticket")
        .agg(*totals)
        .withColumn("outcome", outcome)
    )


def duplicate_charges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find tickets charged the same amount more than once, with the balance still owed to the customer.

    Each void or refund of exactly that amount offsets one duplicate charge.
    """
    is_sale = F.col("transaction_type") == SALE
    charged_at = F.when(is_sale, F.col("created"))
    unreversed_duplicates = F.greatest(
        F.col("charges") - 1 - F.col("reversals"), F.lit(0)
    )
    return (
        approved_transactions(RawTables(spark, raw_dir))
        .groupBy("ticket", F.col("amount").cast(MONEY_TYPE).alias("amount"))
        .agg(
            F.count_if(is_sale).alias("charges"),
            F.count_if(~is_sale).alias("reversals"),
            F.min(charged_at).alias("first_charged_at"),
            F.max(charged_at).alias("last_charged_at"),
        )
        .filter((F.col("charges") > 1) & (F.col("amount") > 0))
        .withColumn("owed", (F.col("amount") * unreversed_duplicates).cast(MONEY_TYPE))
    )
