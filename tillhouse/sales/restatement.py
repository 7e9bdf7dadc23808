"""Currency restatement for Peru, which bills some sales in USD but reports all of them in PEN."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.catalogs.rates import DOLLAR
from tillhouse.functions.dates import in_date_window
from tillhouse.operators.joins import lookup
from tillhouse.operators.mutations import update_where
from tillhouse.sales.inputs import PERU
from tillhouse.settings import DateWindow
from tillhouse.storage.table import StoredTable

log = logging.getLogger(__name__)

SOL = "PEN"


@dataclass(frozen=True)
class RestatementReport:
    restated: int
    without_rate: int


def is_peru_usd_sale() -> Column:
    return (F.col("land1") == PERU) & (F.col("waerk") == DOLLAR)


def restate(
    sales: DataFrame, amounts: Sequence[str], due: Column, rate: str = "rate"
) -> DataFrame:
    """Convert amounts to PEN, without rounding, for rows matching `due`. A missing rate yields null amounts."""
    factor = F.when(due, F.col(rate)).otherwise(F.lit(Decimal(1)))
    converted_cols = {name: F.col(name) * F.col("_factor") for name in amounts}
    sales = (
        sales.withColumn("_factor", factor).withColumns(converted_cols).drop("_factor")
    )
    return update_where(sales, due, {"waerk": F.lit(SOL)})


def restate_stored_sales(
    table: StoredTable, rates: DataFrame, window: DateWindow, amounts: Sequence[str]
) -> RestatementReport:
    """Restate a date window of a stored table, using one exchange rate per country and day.

    The table must have land1 and waerk and be partitioned on sale_date. The operation is idempotent,
    because restated rows are no longer in USD.
    """
    needs_restatement = is_peru_usd_sale() & in_date_window("sale_date", window)
    daily_rates = rates.select(
        "land1", F.col("valid_on").alias("sale_date"), F.col("rate").alias("_rate")
    )

    def convert_to_pen(sales: DataFrame) -> DataFrame:
        restated = restate(
            lookup(sales, daily_rates, ["land1", "sale_date"]),
            amounts,
            needs_restatement,
            "_rate",
        )
        return restated.select(
            *(F.col(field.name).cast(field.dataType) for field in sales.schema)
        )

    pending_sales = lookup(
        table.read(window=window).filter(needs_restatement),
        daily_rates,
        ["land1", "sale_date"],
    )
    report = RestatementReport(
        *pending_sales.agg(F.count("*"), F.count_if(F.isnull("_rate"))).first()
    )
    if report.restated:
        table.rewrite(
            lambda sales: sales.filter(needs_restatement), convert_to_pen, window=window
        )
    level = logging.WARNING if report.without_rate else logging.INFO
    log.log(
        level,
        "restated %d rows from %s; %d had no rate",
        report.restated,
        window,
        report.without_rate,
    )
    return report
