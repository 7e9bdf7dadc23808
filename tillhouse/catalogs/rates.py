"""The catalog of daily USD exchange rates. Only the PE source provides rates, since EC trades in USD."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_numeric_date
from tillhouse.mart import Mart
from tillhouse.settings import PE, RunSettings
from tillhouse.sources.raw import RawTables

DOLLAR = "USD"

# The ERP's rate type for the standard average rate, and the local currencies that USD is quoted in.
AVERAGE_RATE_TYPE = "M"
LOCAL_CURRENCIES = ("BOB", "PEN", "CLP")


def rate_catalog(raw: RawTables) -> DataFrame:
    """Return each valid USD exchange rate, with one row per country that uses the target currency."""
    rates = raw.lookup_rows("rate", PE).filter(
        (F.col("kurst") == AVERAGE_RATE_TYPE)
        & (F.col("fcurr") == DOLLAR)
        & F.col("tcurr").isin(*LOCAL_CURRENCIES)
        & (F.col("ukurs") > 0)
    )
    countries = raw.lookup_rows("country", PE).select(
        "land1", F.col("waers").alias("tcurr")
    )
    # The ERP stores the nines' complement of the date, so that the latest rate sorts first.
    inverted_date = F.when(
        F.col("gdatu").rlike(r"^[0-9]{8}\z"), F.col("gdatu").try_cast("int")
    )
    return rates.join(countries, "tcurr", "left").select(
        "src",
        "land1",
        parse_numeric_date(99_999_999 - inverted_date).alias("valid_on"),
        F.col("fcurr").alias("from_currency"),
        F.col("tcurr").alias("to_currency"),
        F.col("ukurs").alias("rate"),
    )


def daily_rates(rates: DataFrame, by: str = "land1") -> DataFrame:
    """Return the maximum rate per day and `by` column (country or currency)."""
    return rates.groupBy(by, "valid_on").agg(F.max("rate").alias("rate"))


def rate_catalog_load(
    spark: SparkSession,
    raw_dir: str,
    mart_dir: str | None = None,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Overwrite the PE rows of the exchange rate catalog."""
    mart = Mart(spark, raw_dir, mart_dir, settings)
    mart.raw.check("lookups")
    stored = mart.load("rate_catalog", rate_catalog(mart.raw), PE)
    return stored.select(
        "land1",
        "valid_on",
        "from_currency",
        "to_currency",
        F.col("rate").cast("double"),
    )
