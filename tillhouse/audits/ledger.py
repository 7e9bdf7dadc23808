"""Reconciliation of the real cost reported for web sales against the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, null_as_zero
from tillhouse.functions.signs import negate_credits
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.picks import deduplicate_by_key
from tillhouse.operators.shapes import union_by_name
from tillhouse.sales.costs import COST_ACCOUNT_PREFIX, sales_at_real_cost
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sources.documents import WEB_CHANNEL

LEDGER_KEY = ("belnr", "src", "bukrs", "gjahr", "buzei")
ORDER_LINE_KEY = ("src", "order_no", "order_posnr")


def cost_ledger_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile each order line's web cost with its ledger postings to find duplicated, unposted or unbilled costs."""
    inputs = SalesInputs.from_raw(spark, raw_dir)
    sales = sales_at_real_cost(
        inputs, inputs.headers.filter(F.col("vtweg") == WEB_CHANNEL)
    )
    postings = inputs.raw.live("ledger_lines").filter(
        F.col("hkont").startswith(COST_ACCOUNT_PREFIX)
    )
    combined_costs = union_by_name(
        sales.select("src", "vgbel", "vgpos", "real_cost").toDF(
            *ORDER_LINE_KEY, "billed"
        ),
        deduplicate_by_key(postings, LEDGER_KEY)
        .select("src", "vbel2", "posn2", null_as_zero(negate_credits("dmbtr")))
        .toDF(*ORDER_LINE_KEY, "posted"),
    )
    outcome = (
        F.when(F.col("billed_lines") == 0, "NOT_BILLED")
        .when(F.col("postings") == 0, "NOT_POSTED")
        .when(F.col("difference") == 0, "MATCHED")
        .otherwise("DIFFERENT")
    )
    return (
        combined_costs.filter(is_non_empty("order_no") & is_non_empty("order_posnr"))
        .groupBy(*ORDER_LINE_KEY)
        .agg(
            F.count("billed").alias("billed_lines"),
            F.sum("billed").cast(MONEY_TYPE).alias("sales_cost"),
            F.count("posted").alias("postings"),
            F.sum("posted").cast(MONEY_TYPE).alias("ledger_cost"),
        )
        .withColumn(
            "difference",
            (null_as_zero("sales_cost") - null_as_zero("ledger_cost")).cast(MONEY_TYPE),
        )
        .withColumn("outcome", outcome)
    )
