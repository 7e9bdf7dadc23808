"""Data quality audits for billing data that the sales load would drop, miss or fail to enrich."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalogs.rates import DOLLAR
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import total
from tillhouse.mart import Mart
from tillhouse.operators.joins import flag_members, lookup, lookup_as_of
from tillhouse.operators.shapes import union_by_name
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.measures import signed_sales
from tillhouse.settings import PE
from tillhouse.sources.documents import (
    DOCUMENT_KEY,
    LINE_KEY,
    join_billing_lines,
    billing_headers,
    read_billing_items,
)
from tillhouse.sources.raw import RawTables

# Reprocessing window lengths to compare, in days.
WINDOW_LENGTHS = (0, 1, 3, 7, 15, 30, 60, 90, 180)

DUPLICATE_CHECK = "repeated"


def _checks() -> dict[str, Column]:
    """Map each check name to its failure condition."""
    has_header = F.isnotnull("header_loaded_at")
    return {
        DUPLICATE_CHECK: F.col("copies") > 1,
        "no_header": ~has_header,
        "bad_date": has_header & F.isnull("sale_date"),
        "no_sign_rule": has_header & ~F.col("has_rule"),
        "unknown_product": ~F.col("has_product"),
        "unknown_centre": ~F.col("has_centre"),
        "dangling_order": F.isnotnull("vgbel") & ~F.col("has_order"),
        "no_cost": F.isnull("listed_cost"),
        "null_measure": F.isnull("fkimg") | F.isnull("netwr"),
    }


def find_billing_violations(raw: RawTables) -> DataFrame:
    """Return one row per billing line and failed check, with the line's key and occurrence count."""
    lines = (
        read_billing_items(raw)
        .groupBy(
            *LINE_KEY,
            "matnr",
            "werks",
            "vgbel",
            "vgpos",
            "listed_cost",
            "fkimg",
            "netwr"
        )
        .agg(F.count("*").alias("copies"))
        .transform(lookup, billing_headers(raw), DOCUMENT_KEY)
    )
    reference_tables = {
        "has_rule": (raw.lookup_rows("sign_rule"), ["fkart", "src"]),
        "has_centre": (raw.lookup_rows("centre"), ["werks", "src"]),
        "has_product": (raw.live("products"), ["matnr", "src"]),
        "has_order": (
            raw.live("order_lines"),
            {"vbeln": "vgbel", "posnr": "vgpos", "src": "src"},
        ),
    }
    for flag, (reference_table, join_keys) in reference_tables.items():
        lines = flag_members(lines, reference_table, join_keys, flag, spread=LINE_KEY)
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in _checks().items())
    )
    return lines.select(
        *LINE_KEY, "copies", F.explode(failed_checks).alias("check_name")
    ).filter(F.isnotnull("check_name"))


def billing_quality_audit(
    spark: SparkSession, raw_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Write failing billing lines to billing_findings and return counts per source and check."""
    mart = Mart(spark, raw_dir, mart_dir)
    violations = mart.table("billing_findings")
    violations.overwrite(find_billing_violations(mart.raw))
    # Subtract the duplicates already found from the raw row count to count distinct lines without a shuffle.
    raw_lines = mart.raw.live("billing_lines").select("src", F.lit(1).alias("lines"))
    duplicate_offsets = violations.read({"check_name": DUPLICATE_CHECK}).select(
        "src", (1 - F.col("copies")).alias("lines")
    )
    line_counts = (
        union_by_name(raw_lines, duplicate_offsets)
        .groupBy("src")
        .agg(F.sum("lines").alias("checked"))
    )
    return (
        union_by_name(
            line_counts.withColumn("check_name", F.explode(F.lit(list(_checks())))),
            violations.read(),
        )
        .groupBy("src", "check_name")
        .agg(F.max("checked").alias("checked"), F.count("copies").alias("failed"))
    )


def missing_rate_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report Peru and Bolivia sale dates that have no exchange rate, along with the affected USD sales."""
    inputs = SalesInputs.from_raw(spark, raw_dir, PE)
    headers = flag_members(
        inputs.headers,
        inputs.rates,
        {"land1": "land1", "valid_on": "sale_date"},
        "quoted",
    )
    is_usd = F.col("waerk") == DOLLAR
    missing_rate_days = (
        signed_sales(
            inputs, headers.filter(F.isnotnull("sale_date") & ~F.col("quoted"))
        )
        .groupBy("land1", "sale_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_usd).alias("usd_lines"),
            total(F.when(is_usd, F.col("net"))).alias("usd_net"),
        )
    )
    rate_dates = inputs.rates.select("land1", F.col("valid_on").alias("last_quote_on"))
    return lookup_as_of(
        missing_rate_days, rate_dates, {"land1": "land1"}, "sale_date", "last_quote_on"
    )


def late_arrival_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the late-arriving billing lines that each reprocessing window length would miss."""
    raw = RawTables(spark, raw_dir)
    lines = join_billing_lines(
        raw.live("billing_lines"), billing_headers(raw).filter(F.isnotnull("sale_date"))
    )
    delay = F.datediff(
        utc_date(F.greatest("loaded_at", "header_loaded_at")), "sale_date"
    )
    histogram = lines.groupBy("src", delay.alias("delay")).agg(
        F.count("*").alias("lines")
    )
    missed_count = F.when(
        F.col("delay") > F.col("window_days"), F.col("lines")
    ).otherwise(0)
    return (
        histogram.withColumn("window_days", F.explode(F.lit(list(WINDOW_LENGTHS))))
        .groupBy("src", "window_days")
        .agg(F.sum("lines").alias("line_count"), F.sum(missed_count).alias("missed"))
        .withColumn("missed_share", F.col("missed") / F.col("line_count"))
    )
