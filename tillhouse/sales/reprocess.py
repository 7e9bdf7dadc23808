"""Keep a plain table of billed lines up to date by reprocessing date windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import erp_date, erp_date_in_window
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.narrowing import prefilter_by_keys
from tillhouse.settings import DateWindow
from tillhouse.sources.documents import join_billing_lines
from tillhouse.storage.table import StoredTable


def reprocess_billed_lines(
    table: StoredTable,
    items: DataFrame,
    headers: DataFrame,
    sources: Sequence[str],
    window: DateWindow,
    run_no: int,
) -> int:
    """Overwrite a date window for the given sources from live billing lines and headers.

    Late-arriving lines are included if they are dated within the window. All other stored rows are
    unchanged and keep their original run_no. Returns the number of rows written.
    """
    in_scope = F.col("src").isin(*sources) & erp_date_in_window("fkdat", window)
    scoped_headers = headers.filter(in_scope).select(
        "src", "vbeln", erp_date("fkdat").alias("sale_date")
    )
    billed_lines = join_billing_lines(
        prefilter_by_keys(items, scoped_headers, "vbeln"), scoped_headers
    ).select(
        "src",
        "vbeln",
        "posnr",
        "sale_date",
        "matnr",
        F.col("netwr").cast(MONEY_TYPE),
        F.lit(run_no).alias("run_no"),
    )
    return table.replace(billed_lines, {"src": list(sources)}, window)
