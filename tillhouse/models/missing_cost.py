"""Impute the cost of EC lines that were billed without one.

Cost is modelled as a ratio of the gross value. The log of that ratio is the brand median, plus a linear
time drift, plus a product effect that is shrunk towards zero for products with few observations.
The fitted model is a regular table, so it scales with the product catalog and scoring takes two joins.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import MONEY_TYPE, null_as_zero, safe_divide
from tillhouse.mart import Mart
from tillhouse.models.quality import record_absolute_error
from tillhouse.operators.joins import lookup
from tillhouse.operators.shapes import cast_columns, union_by_name
from tillhouse.sales.inputs import SalesInputs
from tillhouse.sales.labels import with_product
from tillhouse.settings import EC, month_start_before, resolve_run_date
from tillhouse.storage.scratch import materialize

# If no cutoff is given, the test set covers the current month and this many preceding months.
TEST_MONTHS = 3

# Clip each line's deviation from its brand median, so that placeholder costs can't distort a product effect.
MAX_DEVIATION = 0.25

# Shrinkage strength: a product effect gets half its full weight at this many lines.
PRIOR_LINES = 3


def _costed_lines(inputs: SalesInputs, cutoff: date) -> DataFrame:
    lines = inputs.lines(inputs.headers.filter(F.isnotnull("sale_date"))).filter(
        F.col("kzwi1") != 0
    )
    return with_product(lines, inputs).select(
        "vbeln",
        "posnr",
        "matnr",
        F.upper(F.trim("brand")).alias("brand"),
        (F.datediff("sale_date", date_literal(cutoff)) / 365).alias("years"),
        F.abs("kzwi1").alias("gross"),
        F.when(F.col("listed_cost") != 0, F.abs("listed_cost")).alias("known_cost"),
    )


def fit_cost_model(training: DataFrame) -> DataFrame:
    """Fit the model on lines with matnr, brand, years, gross and known_cost. Returns term, key and weight."""
    lines = training.withColumn("log_share", F.log(safe_divide("known_cost", "gross")))
    medians = materialize(
        lines.rollup("brand").agg(
            F.when(F.grouping("brand") == 1, "overall")
            .otherwise("brand")
            .alias("term"),
            F.percentile_approx("log_share", 0.5, 1000).alias("weight"),
        )
    ).withColumnRenamed("brand", "key")
    deviation = F.greatest(
        F.lit(-MAX_DEVIATION),
        F.least(F.lit(MAX_DEVIATION), F.col("log_share") - F.col("base")),
    )
    years = F.col("years")
    product_stats = materialize(
        _with_base_weight(lines, medians)
        .groupBy(F.col("matnr").alias("key"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(years).alias("years"),
            F.sum(deviation).alias("deviation"),
            F.regr_sxx(deviation, years).alias("spread"),
            F.regr_sxy(deviation, years).alias("trend"),
        )
    )
    drift = product_stats.agg((F.sum("trend") / (F.sum("spread") + 1)).alias("weight"))
    product_effect = (F.col("deviation") - drift.scalar() * years) / (
        F.col("lines") + PRIOR_LINES
    )
    return union_by_name(
        medians,
        drift.withColumn("term", F.lit("drift")),
        product_stats.select(
            F.lit("product").alias("term"), "key", product_effect.alias("weight")
        ),
    )


def _weights(model: DataFrame, term: str) -> DataFrame:
    return model.filter(F.col("term") == term).select(
        "key", F.col("weight").alias(f"{term}_weight")
    )


def _with_base_weight(lines: DataFrame, model: DataFrame) -> DataFrame:
    overall_weight = _weights(model, "overall").drop("key").scalar()
    lines = lookup(lines, _weights(model, "brand"), {"key": "brand"})
    return lines.withColumn("base", F.coalesce("brand_weight", overall_weight)).drop(
        "brand_weight"
    )


def with_cost_estimate(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add a cost estimate to lines with matnr, brand, years and gross. It is 0 if the training set was empty."""
    drift = _weights(model, "drift").drop("key").scalar() * F.greatest(
        F.least("years", F.lit(1)), F.lit(-10)
    )
    lines = lookup(
        _with_base_weight(lines, model), _weights(model, "product"), {"key": "matnr"}
    )
    cost_ratio = F.exp(
        F.col("base") + null_as_zero(drift) + null_as_zero("product_weight")
    )
    return lines.withColumn("estimate", null_as_zero(F.col("gross") * cost_ratio)).drop(
        "base", "product_weight"
    )


def missing_cost_model(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    cutoff: date | None = None,
    today: date | None = None,
) -> DataFrame:
    """Train on lines with a known cost before the cutoff, save the model to cost_model, and score all other lines.

    Lines with a known cost on or after the cutoff form the test set. The baseline is one cost ratio for all products.
    """
    mart = Mart(spark, raw_dir, mart_dir)
    cutoff = cutoff or month_start_before(
        resolve_run_date(today, mart.is_trial), TEST_MONTHS
    )
    lines = materialize(_costed_lines(SalesInputs(mart.raw, (EC,)), cutoff))
    is_training = F.isnotnull("known_cost") & (F.col("years") < 0)
    model_table = mart.table("cost_model")
    estimates_table = mart.table("cost_estimates")
    model_table.overwrite(fit_cost_model(lines.filter(is_training)))

    row_use = F.when(F.isnull("known_cost"), "IMPUTE").otherwise("TEST")
    scored = cast_columns(
        with_cost_estimate(lines.filter(~is_training), model_table.read()),
        MONEY_TYPE,
        "gross",
        "known_cost",
    )
    estimates_table.overwrite(
        scored.select(
            "vbeln",
            "posnr",
            row_use.alias("row_use"),
            "gross",
            "known_cost",
            "estimate",
        )
    )
    baseline_ratio = (
        lines.filter(is_training)
        .agg(safe_divide(F.sum("known_cost"), F.sum("gross")))
        .scalar()
    )
    estimates = estimates_table.read()
    record_absolute_error(
        mart,
        "missing_cost",
        estimates,
        "known_cost",
        F.col("estimate"),
        F.col("gross") * baseline_ratio,
    )
    return estimates
