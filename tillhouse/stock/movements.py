"""The EC stock movement fact table: goods movements and ledger-only value adjustments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import erp_date
from tillhouse.functions.money import null_as_zero, truncate
from tillhouse.functions.signs import negate_credits
from tillhouse.functions.text import null_if
from tillhouse.mart import Mart
from tillhouse.operators.shapes import cast_columns, union_by_name
from tillhouse.settings import EC, RunSettings
from tillhouse.sources.raw import RawTables

# The storage location that adjustments are booked under.
ADJUSTMENT_STORAGE = "AJUS"

# Ledger origin codes for revaluations (invoice verifications and price changes) and material documents.
REVALUATION_ORIGINS = ("RMRP", "PRCHG")
MATERIAL_ORIGIN = "MKPF"

MEASURES = ("cost", "qty", "unit_cost", "stock_value")
COLUMNS = "posted_on werks lgort matnr lifnr doc_no doc_year doc_item movement currency".split() + list(
    MEASURES
)


def _read_goods_movements(raw: RawTables) -> DataFrame:
    unit_cost = F.when(null_as_zero("menge") == 0, 0).otherwise(
        truncate(F.try_divide("dmbtr", "menge"), 3)
    )
    return raw.live("goods_movements", EC).select(
        "src",
        erp_date("budat_mkpf").alias("posted_on"),
        "werks",
        *(null_if(name, "").alias(name) for name in ("lgort", "matnr", "lifnr")),
        null_if("mblnr", "").alias("doc_no"),
        F.col("mjahr").alias("doc_year"),
        F.col("zeile").alias("doc_item"),
        F.col("bwart").alias("movement"),
        F.col("waers").alias("currency"),
        negate_credits("dmbtr").alias("cost"),
        negate_credits("menge").alias("qty"),
        unit_cost.alias("unit_cost"),
        negate_credits("salk3").alias("stock_value"),
    )


def _read_adjustments(raw: RawTables) -> DataFrame:
    origin = F.col("awtyp")
    item_class = F.col("buzid")
    is_revaluation = origin.isin(*REVALUATION_ORIGINS) & (item_class == "M")
    is_repricing = (
        (origin == MATERIAL_ORIGIN)
        & (F.col("h_blart") == "PR")
        & item_class.isin("M", "U")
    )
    adjustments_df = (
        raw.live("ledger_lines", EC)
        .filter(is_revaluation | is_repricing)
        .groupBy(
            "belnr",
            "src",
            "bukrs",
            "gjahr",
            "buzei",
            "h_budat",
            "werks",
            "matnr",
            "lifnr",
            "pswsl",
        )
        .agg(F.sum(negate_credits("dmbtr")).alias("cost"))
    )
    return adjustments_df.select(
        "src",
        erp_date("h_budat").alias("posted_on"),
        "werks",
        F.lit(ADJUSTMENT_STORAGE).alias("lgort"),
        "matnr",
        null_if("lifnr", "").alias("lifnr"),
        F.col("belnr").alias("doc_no"),
        F.col("gjahr").alias("doc_year"),
        F.col("buzei").alias("doc_item"),
        F.concat("bukrs", "gjahr", "buzei").alias("movement"),
        F.col("pswsl").alias("currency"),
        "cost",
        *(F.lit(0).alias(name) for name in ("qty", "unit_cost", "stock_value")),
    )


def stock_movements(raw: RawTables) -> DataFrame:
    """Read all EC movements and adjustments with exact measures. Issues and credits are negative."""
    return union_by_name(_read_goods_movements(raw), _read_adjustments(raw))


def stock_movements_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Fully refresh the stock movement fact table, which covers only the EC source."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("goods_movements", "ledger_lines")
    table = mart.table("stock_movements")
    table.overwrite(
        mart.stamp(cast_columns(stock_movements(mart.raw), "double", *MEASURES))
    )
    return table.read().select(*COLUMNS)
