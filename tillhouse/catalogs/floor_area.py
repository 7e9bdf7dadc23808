"""Floor area per centre and day, expanded from manually maintained monthly files to match the grain of daily sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, parse_numeric_date
from tillhouse.functions.money import MONEY_TYPE, null_as_zero
from tillhouse.mart import ERP, LEGACY_ERP, Mart
from tillhouse.operators.months import explode_month_days, find_missing_months
from tillhouse.operators.shapes import union_by_name
from tillhouse.settings import EC, PE, RunSettings
from tillhouse.sources.raw import RawTables

# Total, display and stockroom area in square metres.
AREA_COLUMNS = ("metros", "metros_ex", "metros_bo")
COLUMNS = ("src", "land1", "werks", "area_date", *AREA_COLUMNS)


def monthly_area_ec(raw: RawTables) -> DataFrame:
    """Return the distinct monthly floor areas of known EC centres.

    The country feed (OWN) overrides the group feed (ALL) for the same centre and month. The legacy daily
    feed (HIST) contributes its rows for the first day of each month, regardless of the other two.
    """
    feed = F.col("feed")
    year = F.col("anio")
    month = F.col("mes")
    first_of_month = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    record_date = F.when(feed.isin("OWN", "ALL"), first_of_month).when(
        feed == "HIST", parse_numeric_date("id_tiempo")
    )
    centres = raw.lookup_rows("centre").filter(F.col("origin").isin(ERP, LEGACY_ERP))
    return (
        raw.lookup_rows("area", EC)
        .withColumn("month_start", record_date)
        .filter(F.dayofmonth("month_start") == 1)
        .withColumn(
            "overridden",
            F.bool_or(feed == "OWN").over(Window.partitionBy("werks", "month_start")),
        )
        .filter((feed != "ALL") | ~F.col("overridden"))
        .join(centres, "werks", "left_semi")
        .select(
            "src",
            "werks",
            "month_start",
            *(null_as_zero(name).cast(MONEY_TYPE).alias(name) for name in AREA_COLUMNS)
        )
        .distinct()
    )


def monthly_area_pe(raw: RawTables) -> DataFrame:
    """Return the distinct monthly floor areas of PE centres with a matching company code and a known country."""
    countries = raw.lookup_rows("country", PE)
    centres = raw.lookup_rows("centre", PE).join(countries, "land1", "left_semi")
    areas = (
        raw.lookup_rows("area", PE)
        .withColumn("month_start", month_start(parse_numeric_date("id_tiempo")))
        .filter((F.col("feed") == "PE") & F.isnotnull("month_start"))
    )
    return (
        areas.join(
            centres.select("werks", "bukrs", "land1").distinct(), ["werks", "bukrs"]
        )
        .select(
            "src", "werks", "land1", "month_start", F.col("metros").cast(MONEY_TYPE)
        )
        .distinct()
    )


def floor_area_ec_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite the EC rows of the daily floor area. Each day of a missing month gets a row with null areas."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("lookups")
    monthly = monthly_area_ec(mart.raw)
    daily = explode_month_days(
        union_by_name(monthly, find_missing_months(monthly, "month_start")),
        "month_start",
        "area_date",
    )
    rows = daily.withColumns({"src": F.lit(EC), "land1": F.lit(EC)}).select(*COLUMNS)
    return mart.load("floor_area", rows, EC).select("werks", "area_date", *AREA_COLUMNS)


def floor_area_pe_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite the PE rows of the daily floor area. The PE feed only provides the total area."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("lookups")
    daily = explode_month_days(monthly_area_pe(mart.raw), "month_start", "area_date")
    null_area = F.lit(None).cast(MONEY_TYPE)
    rows = daily.withColumns({"metros_ex": null_area, "metros_bo": null_area}).select(
        *COLUMNS
    )
    return mart.load("floor_area", rows, PE).select(
        "werks", "land1", "area_date", "metros"
    )
