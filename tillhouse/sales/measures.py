"""Signed sales measures. The ERP stores credits with inconsistent signs, so they are normalized by billing type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    LINE_MONEY_TYPE,
    LINE_QUANTITY_TYPE,
    MONEY_TYPE,
    QUANTITY_TYPE,
    divide_half_up,
    null_as_zero,
    safe_divide,
    truncate,
    zero_as_one,
)
from tillhouse.functions.signs import force_sign, multiply_sign
from tillhouse.operators.joins import lookup
from tillhouse.operators.shapes import cast_columns
from tillhouse.sales.inputs import BOLIVIA, PERU, SalesInputs
from tillhouse.settings import EC, PE

# Billing type for EC POS receipts. The net value is already signed because a receipt can mix sales and returns.
TILL_TICKET = "ZTKF"


def _ec_signed_measures() -> dict[str, Column]:
    return {
        "qty": force_sign("fkimg", "qty_sign"),
        "net": F.when(F.col("fkart") == TILL_TICKET, F.col("netwr")).otherwise(
            force_sign("netwr", "value_sign")
        ),
        "tax": force_sign("mwsbp", "tax_sign"),
        "cost": force_sign("listed_cost", "value_sign"),
    }


def _pe_signed_measures() -> dict[str, Column]:
    """Return PE measure expressions. If the sign is null, Bolivia keeps all raw values and Peru only net and cost."""
    in_bolivia = F.col("land1") == BOLIVIA

    def apply_sign(
        col_name: str, fallback: Column, probe: Column | None = None
    ) -> Column:
        return F.when(F.isnull("value_sign"), fallback).otherwise(
            multiply_sign(col_name, "value_sign", "tipo", probe)
        )

    truncated_qty = multiply_sign(truncate("fkimg"), "qty_sign", "tipo")
    cost_probe = F.when(F.col("land1") == PERU, F.col("cost_probe")).otherwise(
        F.col("listed_cost")
    )
    return {
        "qty": F.when(
            F.isnull("qty_sign"), F.when(in_bolivia, F.col("fkimg"))
        ).otherwise(truncated_qty),
        "net": apply_sign("netwr", F.col("netwr")),
        "tax": apply_sign("mwsbp", F.when(in_bolivia, F.col("mwsbp"))),
        "cost": apply_sign("listed_cost", F.col("listed_cost"), cost_probe),
        "gross": apply_sign("kzwi1", F.when(in_bolivia, F.col("kzwi1"))),
        "discounted": apply_sign("kzwi2", F.when(in_bolivia, F.col("kzwi2"))),
    }


def with_signed_measures(lines: DataFrame, inputs: SalesInputs) -> DataFrame:
    """Add qty, net, tax and cost (plus gross and discounted for PE) using each source's sign convention."""
    measure_builders = {EC: _ec_signed_measures, PE: _pe_signed_measures}
    exprs_by_measure: dict[str, list[Column]] = {}
    for source in inputs.sources:
        for name, expr in measure_builders[source]().items():
            exprs_by_measure.setdefault(name, []).append(
                F.when(F.col("src") == source, expr)
            )
    measures = {
        name: F.coalesce(*exprs).cast(
            LINE_QUANTITY_TYPE if name == "qty" else LINE_MONEY_TYPE
        )
        for name, exprs in exprs_by_measure.items()
    }
    signed_lines = lookup(lines, inputs.sign_rules, ["fkart", "src"]).withColumns(
        measures
    )
    return signed_lines.withColumn("invoice_value", F.col("net") + F.col("tax"))


def with_ec_unit_figures(lines: DataFrame) -> DataFrame:
    """Add unit_cost, unit_value and discount_rate to signed EC lines."""
    unit_cost = F.when(F.col("fkimg") == 0, 0).otherwise(
        divide_half_up("listed_cost", "fkimg")
    )
    return lines.withColumns(
        {
            "unit_cost": force_sign(unit_cost, "value_sign"),
            "unit_value": safe_divide("netwr", zero_as_one("fkimg")),
            "discount_rate": null_as_zero(divide_half_up(F.abs("discount"), "kzwi1")),
        }
    )


def with_pe_unit_figures(lines: DataFrame) -> DataFrame:
    """Add unit_value and discount_ratio to signed PE lines."""
    return lines.withColumns(
        {
            "unit_value": safe_divide("invoice_value", zero_as_one("qty")),
            "discount_ratio": safe_divide(
                F.col("gross") - F.col("discounted"), "gross"
            ),
        }
    )


def signed_sales(inputs: SalesInputs, headers: DataFrame | None = None) -> DataFrame:
    """Return deduplicated sales lines with header columns and signed measures."""
    return with_signed_measures(inputs.lines(headers), inputs)


def dated_sales(inputs: SalesInputs) -> DataFrame:
    """Return signed sales lines with a valid billing date. This is the input to most reports."""
    return signed_sales(inputs, inputs.headers.filter(F.isnotnull("sale_date")))


def sales_base_ec(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the signed measures, unit measures and discount rate for each EC billing line."""
    lines = with_ec_unit_figures(signed_sales(SalesInputs.from_raw(spark, raw_dir, EC)))
    lines = cast_columns(
        lines, MONEY_TYPE, "net", "tax", "cost", "unit_cost", "discount_rate"
    )
    return cast_columns(lines, QUANTITY_TYPE, "qty").select(
        "vbeln",
        "posnr",
        "sale_date",
        "qty",
        "net",
        "tax",
        "cost",
        "unit_cost",
        "unit_value",
        "discount_rate",
    )


def sales_base_pe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the signed measures and discount ratio for each billing line in Peru and Bolivia."""
    amount_columns = ("net", "gross", "discounted", "tax", "cost", "invoice_value")
    lines = with_pe_unit_figures(signed_sales(SalesInputs.from_raw(spark, raw_dir, PE)))
    lines = cast_columns(
        cast_columns(lines, MONEY_TYPE, *amount_columns), QUANTITY_TYPE, "qty"
    )
    return lines.select(
        "vbeln", "posnr", "sale_date", "land1", "qty", *amount_columns, "discount_ratio"
    )


def invoice_totals_pe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate Peru and Bolivia sales by billing document.

    Two discount metrics are returned: summed_ratios is the sum of the line-level ratios, which matches
    historical reporting and may exceed 1, and overall_ratio is the ratio of the document totals.
    """
    lines = with_pe_unit_figures(signed_sales(SalesInputs.from_raw(spark, raw_dir, PE)))
    discount = F.col("gross") - F.col("discounted")
    return (
        lines.groupBy("vbeln", "src", "sale_date", "land1")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("qty").cast(QUANTITY_TYPE).alias("qty"),
            *(
                F.sum(name).cast(MONEY_TYPE).alias(name)
                for name in ("net", "gross", "tax", "cost", "invoice_value")
            ),
            safe_divide(
                F.sum("invoice_value"), F.sum(zero_as_one(null_as_zero("qty")))
            ).alias("unit_value"),
            F.sum("discount_ratio").alias("summed_ratios"),
            safe_divide(
                F.sum(discount), F.sum(F.when(discount.isNotNull(), F.col("gross")))
            ).alias("overall_ratio"),
        )
        .drop("src")
    )
