"""Peru's wholesale measures, kept in separate columns so that retail can be derived as total minus wholesale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import null_as_false
from tillhouse.functions.money import MONEY_TYPE, QUANTITY_TYPE
from tillhouse.sales.costs import sales_at_real_cost
from tillhouse.sales.inputs import PERU, SalesInputs
from tillhouse.settings import PE

# Centre code prefixes and billing types that identify wholesale sales.
WHOLESALE_CENTRE_PREFIXES = ("CP", "CF", "CT", "CV")
WHOLESALE_BILLING_TYPES = "ZNCD ZNCL ZNCP ZNCB ZFMY ZNCQ ZFIN ZNDV S1 ZFRG ZANF S2 ZFVG ZNCV ZFXT ZFXI ZFXX ZINT ZNCI".split()


def with_wholesale(lines: DataFrame) -> DataFrame:
    """Add the wholesale flag and measures to PE lines, which must already have real and billed costs."""
    is_wholesale = null_as_false(
        (F.col("land1") == PERU)
        & F.substring("werks", 1, 2).isin(*WHOLESALE_CENTRE_PREFIXES)
        & F.col("fkart").isin(*WHOLESALE_BILLING_TYPES)
    )
    return lines.withColumn("wholesale", is_wholesale).withColumns(
        {
            f"wholesale_{measure}": F.when(
                F.col("wholesale"), F.col(measure)
            ).otherwise(0)
            for measure in ("qty", "net", "cost", "real_cost")
        }
    )


def wholesale_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the wholesale measures of each Peru and Bolivia billing line; they are 0 for retail lines."""
    return with_wholesale(
        sales_at_real_cost(SalesInputs.from_raw(spark, raw_dir, PE))
    ).select(
        "vbeln",
        "posnr",
        "wholesale",
        F.col("wholesale_qty").cast(QUANTITY_TYPE),
        *(
            F.col(f"wholesale_{measure}").cast(MONEY_TYPE)
            for measure in ("net", "cost", "real_cost")
        ),
    )
